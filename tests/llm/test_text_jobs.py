"""Extraction, chat windows, tokens, decontamination, language, quality and packing on small rows.
All texts, pages and chat turns are made up for these tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from gramfit.llm import chat, decontamination, language, packing, quality, tokens, wrappers


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_main_text_of_a_site(spark):
    page = (
        "<html><head><title>t</title><script>var x='</p><p>no';</script></head><body><div class='top'><nav>Home</nav></div>"
        "<div class=ad>Buy</div><div id=content><h1>Title {0}</h1><p>First &amp; <b>bo</b>ld {0}\n text<p>Second {0}{1}</div>"
        "<div class='comments'>Great post {0}</div><footer>&copy;</footer></body></html>"
    )
    rows = [(i, f"http://Site.example/{i}", page.format(i, "<ul><li>a<li>b</ul>" * (i % 2))) for i in range(6)]
    rows += [(6, None, None), (7, "http://other.example", ""), (8, "x", "just words"), (8, "x", "just words")]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id BIGINT, url STRING, html STRING, text STRING")
    got = [(r["page_id"], r["text"]) for r in wrappers.extract_main_text(pages).orderBy("page_id").collect()]
    want = [(i, f"Title {i} First & bold {i} text Second {i}" + " a b" * (i % 2)) for i in range(6)]
    assert got == [*want, (6, ""), (7, ""), (8, "just words"), (8, "just words")]
    assert wrappers.extract_main_text(pages.limit(0)).count() == 0


def test_conversations_come_back_from_their_windows(spark):
    trap = "\\<|end|> | \\| <|user|> \\\\"
    rows = [(1, 0, "system", "Be brief " + trap)]
    rows += [(1, k, "assistant" if k % 2 == 0 else "user", f"{trap} {k} " + "word " * (k % 7) * 9) for k in range(1, 60)]
    rows += [(2, 0, "assistant", None), (2, None, None, "x"), (3, 0, "user", "twice"), (3, 0, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING")
    windows = chat.format_windows(turns, budget=300, history=80).cache()
    longest = max(len(r[3] or "") for r in rows) // 4 + 10
    for row in windows.where("conv_id = 1").collect():
        assert row["text"].startswith("<|system|>")
        assert len(row["text"].encode()) / 4 < 300 + longest + 60
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where("repeated > 1").count() > 0
    got = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    for conv in (1, 2, 3):
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [tuple(x) for x in got[conv]["turns"]] == [(role, text) for _, role, text in own]
        assert got[conv]["loss_text"] == "".join(text for _, role, text in own if role == "assistant")
    assert chat.format_windows(turns.limit(0)).count() == 0


TEXTS = [None, "", " ", "  two  spaces ", "▁ piece", "one two one", "tab\tand\nline", "日本 é <|endoftext|> b", "a" * 3000]


def test_counts_come_from_the_tokenizer_or_the_cache(spark, tmp_out):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    pieces = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*TEXTS, *TEXTS])], "doc_id BIGINT, text STRING, n_tokens INT")
    want = [len(pieces.encode(t or "")) for t in [*TEXTS, *TEXTS]]
    for _ in range(2):
        got = tokens.count_tokens(docs, path, f"{tmp_out}/cache").orderBy("doc_id").collect()
        assert [r["n_tokens"] for r in got] == want
        stored = spark.read.parquet(f"{tmp_out}/cache")
        assert stored.count() == len(TEXTS) - 1  # null and empty are one text, and nothing is counted twice


def test_packing_fills_every_sequence_with_the_mixture(spark):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    texts = [*TEXTS, *(f"number {k} " * (k % 50) for k in range(300))]
    docs = spark.createDataFrame([(i, t, [None, "a", "b", "b"][i % 4]) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, source STRING")
    pieces = packing.pack(docs.repartition(5), path, size=256, quantum=32).collect()
    ids = {i: [*encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    by_doc: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        done = by_doc.setdefault(p["doc_id"], [])
        assert p["start"] == len(done) and p["length"] > 0
        done += np.frombuffer(p["ids"], "<u4").tolist()
    assert by_doc == ids
    used: dict[int, int] = {}
    share: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == used.get(p["sequence_id"], 0)
        used[p["sequence_id"]] = p["offset"] + p["length"]
        share[p["sequence_id"]] = share.get(p["sequence_id"], 0) + p["length"] * (p["doc_id"] % 4 >= 2)
    last = max(used)
    assert all(size == 256 for k, size in used.items() if k != last)
    part = sum(len(x) for i, x in ids.items() if i % 4 >= 2) / sum(map(len, ids.values()))
    assert all(abs(share[k] / 256 - part) <= 2 * 32 / 256 for k in range(last - 1))
    assert packing.pack(docs.limit(0), path).count() == 0


def test_packing_keeps_the_shares_of_thousands_of_sources(spark):
    path = tokenizer("byte_bpe_50k.json")
    rows = [(i, "word " * (3 + i % 7), f"site{i % 3_000}") for i in range(15_000)] + [(i, "large " * 500, "big") for i in range(15_000, 15_040)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING").repartition(4)
    pieces = packing.pack(docs, path, size=256, quantum=64).toPandas()
    pieces["at"] = pieces["sequence_id"] * 256 + pieces["offset"]
    pieces = pieces.sort_values("at")
    assert (pieces["at"].to_numpy()[1:] == (pieces["at"] + pieces["length"]).to_numpy()[:-1]).all() and pieces["at"].iloc[0] == 0
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()
    source = np.array([name for _, _, name in rows])[pieces["doc_id"]]
    total = pieces["length"].groupby(source).sum()
    for part in (0.25, 0.5, 0.75):
        early = (pieces["length"] * (pieces["at"] < part * pieces["length"].sum())).groupby(source).sum()
        longest = pieces["doc_tokens"].groupby(source).max().clip(upper=2 * 64)
        assert ((early - part * total).abs() <= longest + 2).all()


def test_contamination_is_exact(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([("b", item), ("a", "Short item"), ("c", None), ("a", "Short item"), ("d", "!")], "item_id STRING, text STRING")
    texts = [f"x {item.upper()}!", f"x {item[4:]} y", "ten eleven short-ITEM", None, "", "one two three four five six seven eight nine", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = [(r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).orderBy("doc_id").collect()]
    assert got == [(12, 11, ["b"]), (12, 10, ["b"]), (4, 2, ["a"]), (0, 0, []), (0, 0, []), (9, 0, []), (1, 0, [])]
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(docs.limit(0), items).count() == 0


def test_languages_are_told_apart_on_unseen_text(spark):
    rng = np.random.default_rng(4)
    parts = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ung", "ein", "ß"], "xc": ["ção", "lha", "os", "qu"]}
    def make(lang):
        return " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30))

    docs = spark.createDataFrame([(make(lang), lang) for lang in parts for _ in range(20)] + [(None, "xa"), ("ka", None)], "text STRING, lang STRING")
    learned = language.prototypes(docs)
    assert sorted(learned) == sorted(parts)
    new = [(make(lang), lang) for lang in parts for _ in range(30)] + [(None, "und"), ("", "und"), ("12 ?!", "und")]
    got = language.identify(spark.createDataFrame(new, "text STRING, want STRING"), learned).collect()
    assert all(r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1 for r in got)
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.prototypes(docs.limit(0)) == {}


def test_quality_thresholds_follow_the_group(spark):
    plain = [(k, f"{k} " + " ".join(f"word{j * (k + 1)}" for j in range(40)), "en", "web") for k in range(40)]
    odd = [
        (100, " ".join(f"word{j}###&&&" for j in range(40)), "en", "web"),
        (101, None, None, None),
        (102, "a b c d e f g h " * 5, "en", "web"),
        (103, "\n".join(["same line", " ", "same line", *(f"line {j} of text" for j in range(9))]), None, "web"),
    ]
    docs = spark.createDataFrame([*plain, *odd], "doc_id BIGINT, text STRING, lang STRING, source STRING")
    got = {r["doc_id"]: r for r in quality.judged(docs).collect()}
    assert all(got[k]["kept"] for k in range(40))
    assert not got[100]["base_failed"] and not got[100]["kept"] and got[100]["n_symbols"] == 240
    assert got[101]["base_failed"] and got[101]["n_words"] == 0
    assert got[102]["base_failed"] and got[102]["n_repeat_words"] == 40
    assert got[103]["n_dup_lines"] == 1
    assert quality.judged(docs.limit(0)).count() == 0


def test_duplicate_lines_and_lone_texts_are_judged(spark):
    plain = [(k, "\n".join(f"plain{k} line {j}" for j in range(20)), "en", "web") for k in range(60)]
    repeated = "\n".join(f"one same line\nother{j} short line" for j in range(10))
    symbols = " ".join(f"word{j}###&&&" for j in range(40))
    odd = [(100, repeated, "en", "web"), (101, repeated, "en", "alone"), (102, symbols, "xx", None), (103, plain[0][1], None, "alone")]
    docs = spark.createDataFrame([*plain, *odd], "doc_id BIGINT, text STRING, lang STRING, source STRING")
    got = {r["doc_id"]: r for r in quality.judged(docs).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert {k for k, r in got.items() if not r["kept"]} == {100, 101, 102}


def test_one_text_is_usual_in_one_group_and_not_in_another(spark):
    """Sources with short and with long words; a text with long words is judged in both, and in groups of one and two."""
    rng = np.random.default_rng(8)

    def text(letters: int) -> str:
        return " ".join("".join(rng.choice([*"abcdefgh"], rng.integers(letters - 1, letters + 2))) for _ in range(60))

    rows = [(k, text(4), "en", "chat") for k in range(300)] + [(1000 + k, text(12), "en", "law") for k in range(300)]
    long = text(12)
    rows += [(2000, long, "en", "chat"), (2001, long, "en", "law"), (2002, text(4), "en", "new"), (2003, text(200), "en", "new")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    kept = {r["doc_id"]: r["kept"] for r in quality.judged(docs).collect()}
    assert not kept[2000] and kept[2001]
    assert kept[2002] and not kept[2003]
    assert sum(kept.values()) == len(rows) - 2
