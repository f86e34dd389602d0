"""Quality rules whose thresholds follow the data, in DataFrame functions only.

Word and line measures are taken from each text. For each language and source, a mergeable quantile
sketch of every measure says what is usual there, and a text goes if it lies far outside. What is usual in
a group's language, and in all texts, counts as some more texts of the group: it decides for a group of
few texts and fades as the group grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramfit.sources.written import saved


BLANK = r"[\x20\x09-\x0D]+"
#: Words in the windows whose repetition counts.
RUN = 8
#: A measure may lie this many times the middle half's width outside of it.
REACH = 6.0
#: That width counts as this share of the measure at least, as a group of copies has none of its own.
LEAST_WIDTH = 0.05
#: Most texts have no symbols and no repeated lines, so that their middle half has no width. Such a
#: measure may be so large besides.
SLACK = {"symbols": 0.25, "dup_lines": 0.3}
#: The language weighs as much as so many texts of the group, and all texts as so many of the language.
PRIOR = 20


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value worked out once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of RUN words that are found twice or more in the array."""
    count = F.size(words)
    windows = F.when(count > RUN, F.transform(F.sequence(F.lit(1), count - RUN + 1), lambda i: F.xxhash64(F.slice(words, i, RUN))))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
        twice = let(
            placed,
            lambda rows: F.filter(
                rows,
                lambda row, at: F.coalesce(F.get(rows, at - 1)["value"] == row["value"], F.lit(False))
                | F.coalesce(F.get(rows, at + 1)["value"] == row["value"], F.lit(False)),
            ),
        )
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda row: row["at"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum")),
            lambda seen, at: F.struct(
                (at + RUN).alias("end"), (seen["sum"] + at + RUN - F.greatest(seen["end"], at)).alias("sum")
            ),
            lambda seen: seen["sum"],
        )

    # Most texts repeat nothing, which is cheap to see.
    return F.coalesce(let(windows, lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), covered(x))), F.lit(0))


def measured(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines (those with a word), n_dup_lines and n_repeat_words
    (BIGINT), replacing columns of these names."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANK), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rtrim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
    measures = let(
        words,
        lambda x: F.struct(
            F.size(x).cast("bigint").alias("n_words"),
            F.length(F.array_join(x, "")).cast("bigint").alias("word_chars"),
            repeated_words(x).cast("bigint").alias("n_repeat_words"),
        ),
    )
    return docs.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"),
            "line_measures": let(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("bigint").alias("n_lines"),
                    (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                ),
            ),
            "measures": measures,
        }
    ).withColumns(
        {name: F.col(f"line_measures.{name}") for name in ("n_dup_lines", "n_lines")}
        | {name: F.col(f"measures.{name}") for name in ("n_words", "word_chars", "n_repeat_words")}
    ).drop("measures", "line_measures")


def judged(docs: DataFrame) -> DataFrame:
    """Decide which texts to keep.

    `docs` has text, lang and source (STRING); its other columns are kept, without the text. Added
    columns, which replace others of the same names: those of `measured` but n_lines, base_failed (fewer than 20
    words, or over 30 % of them repeated) and kept. Texts that pass the base rules form the groups
    that set the thresholds. Null text fails; null languages and sources are groups of their own;
    repeated rows count each time; an empty table gives an empty table.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = saved(measured(docs).drop("text", "kept").withColumn("base_failed", base_failed))
    shares = {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols": F.try_divide("n_symbols", "n_words"),
        "dup_lines": F.try_divide("n_dup_lines", "n_lines"),
    }
    groups = saved(
        measures.where("not base_failed")
        .groupBy(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"))
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(share).alias(name) for name, share in shares.items()))
    )
    langs = groups.groupBy(F.col("group_lang").alias("of_lang")).agg(
        F.sum("n").alias("n_lang"), *(F.kll_merge_agg_double(name).alias(f"{name}_lang") for name in shares)
    )
    every = langs.agg(*(F.kll_merge_agg_double(f"{name}_lang").alias(f"{name}_all") for name in shares))
    sketches = groups.join(langs, F.col("group_lang").eqNullSafe(F.col("of_lang"))).crossJoin(every)

    def usual_range(name: str) -> Column:
        def blended(own: Column, n: str, other: Column) -> Column:
            return (F.col(n) * own + PRIOR * other) / (F.col(n) + PRIOR)

        def quantile(rank: float) -> Column:
            own, lang, every = (F.kll_sketch_get_quantile_double(f"{name}{of}", F.lit(rank)) for of in ("", "_lang", "_all"))
            return blended(own, "n", blended(lang, "n_lang", every))

        low, high = quantile(0.25), quantile(0.75)
        margin = REACH * F.greatest(high - low, LEAST_WIDTH * high) + SLACK.get(name, 0.0)
        return F.struct((low - margin).alias("low"), (high + margin).alias("high")).alias(f"limits_{name}")

    limited = saved(sketches.select("group_lang", "group_source", *map(usual_range, shares)))
    usual = F.lit(True)
    for name, share in shares.items():
        usual &= share.between(F.col(f"limits_{name}.low"), F.col(f"limits_{name}.high"))
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return (
        measures.join(limited, same_group, "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
        .drop("n_lines", *limited.columns)
    )
