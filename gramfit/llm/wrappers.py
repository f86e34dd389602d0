"""Main text of web pages by union-free regular expressions, inferred from each site's pages.

Pages of a site come from templates. A page is a stream of tags and texts. Aligned with another page
of the same host, its mismatches tell what varies: other text at a place is a text slot, a part that
only one page has is optional, and a part that follows itself is repeated. Page by page this makes
a wrapper: an expression of tags, slots, optional and repeated groups, without unions. What all pages
have alike is template. The smallest section that holds all other text is where the site keeps its articles.
Blocks in it that nearly all pages of the site repeat are template too. Element and class names only help:
they never remove an element that holds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramfit.llm import spans
from gramfit.llm.tables import with_arrays, with_fields
from gramfit.sources.written import saved

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
OUTSIDE = frozenset(
    "head script style noscript template iframe object svg nav header footer aside form button select dialog menu".split()
)
#: Words in class, id and role that mark page furniture.
FURNITURE = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|related|share|sharing|social|comments?|replies|disqus|"
    r"login|search|pagination|pager"
)
#: A class or role with such a word. "no-sidebar" and "has-comments" describe the layout around them.
FURNITURE_CLASS = re.compile(
    rf"(?:^|\s)(?!(?:no|not|non|has|have|with|without|hide|hides)[_-])(?:[^\s_-]*[_-]+)*(?:{FURNITURE})(?=$|[\s_-])", re.IGNORECASE
)
#: An id with nothing but such words and words for boxes. Other ids name chapters, like "related-work" or "market-share".
FURNITURE_ID = re.compile(
    rf"(?=.*(?:^|[_-])(?:{FURNITURE})(?:$|[_-]))(?:(?:^|[_-]+)(?:{FURNITURE}|\d+|[a-z]|site|page|post|article|main|top|bottom|left|right|"
    r"primary|secondary|user|box|area|bar|block|section|wrap|wrapper|container|inner|outer|content|list|links?|buttons?|icons?|media|"
    r"form|posts|articles|stories|items|thread|slot|unit|text))+[_-]*",
    re.IGNORECASE,
)
#: Names of elements that hold a site's title, which is a heading but not that of an article.
SITE_TITLE = re.compile(r"header|masthead|banner|nav|menu", re.IGNORECASE)
#: A block on more than this share of a site's pages is template.
REPEATED = 0.9
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split()
)
#: Elements that hold text, not sections of a page.
TEXTUAL = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table tbody thead tr td th figure figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open element of the same group.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Levels of elements in a wrapper; what lies deeper counts as text of the last one.
DEEPEST = 200


class Page(HTMLParser):
    """A page as nested [label, children]; a text is a plain string, and furniture has no label."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root: list = ["", []]
        # Each open element, its tag, and the place of the open paragraph that a new block in it ends.
        self.open: list[tuple[list, str, int]] = [(self.root, "", 0)]
        self.tags: Counter[str] = Counter()
        # Elements taken for furniture by their names, and forms: (element, label, names).
        self.doubtful: list[tuple[list, str, str]] = []
        self.feed(html)
        self.close()
        self.keep_forms_around_articles()

    def keep_holders(self, tag: str) -> None:
        """A main element or a main heading shows that what is open around it holds the article."""
        held = {id(node) for node, _, _ in self.open}
        for node, label, names in self.doubtful:
            if id(node) in held and (tag == "main" or not SITE_TITLE.search(names)):
                node[0] = label

    def keep_forms_around_articles(self) -> None:
        """Some sites write the whole page into one form: it has paragraphs, and more text than all the rest."""
        for node, label, _ in self.doubtful:
            if node[0] is None and label.split(" ")[0] == "form" and "p" in tags_in(node[1]):
                if text_length(node[1]) > text_length(self.root[1]):
                    node[0] = label

    def leave(self, depth: int) -> None:
        self.tags.subtract(tag for _, tag, _ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][1] in CLOSED_BY_NEXT.get(tag, ()):
            self.leave(len(self.open) - 1)
        elif tag not in INLINE and tag not in VOID and self.open[-1][2]:
            # A new block ends a paragraph, whatever is still open inside it.
            self.leave(self.open[-1][2])
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        label = label_of(tag, attrs)
        node: list = [None if is_furniture(tag, attrs) else label, []]
        if node[0] is None and (tag == "form" or tag not in OUTSIDE):
            self.doubtful.append((node, label, names))
        if self.doubtful and tag in ("main", "h1"):
            self.keep_holders(tag)
        outer, _, paragraph = self.open[-1]
        outer[1].append(node)
        if tag not in VOID:
            self.open.append((node, tag, len(self.open) if tag == "p" else paragraph if tag in INLINE else 0))
            self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.open[-1][0][1].append([tag, []])

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            self.leave(next(depth for depth in range(len(self.open) - 1, 0, -1) if self.open[depth][1] == tag))

    def handle_data(self, data: str) -> None:
        self.open[-1][0][1].append(data)


def label_of(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """An element's tag, classes and role, by which pages are aligned.

    Ids and numbers are left out, as they often differ from page to page, and so are the classes of the
    whole page, which tell its kind.
    """
    if tag in ("html", "body"):
        return tag
    kinds = re.sub(r"\d+", "0", " ".join(value for name, value in attrs if name in ("class", "role") and value))
    return " ".join([tag, *kinds.split()])


def is_furniture(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element looks like page furniture by its tag and names alone."""
    if tag in OUTSIDE:
        return True
    if tag in ("body", "html", "article", "main"):
        return False
    return any(
        FURNITURE_CLASS.search(value) if name != "id" else tag not in HEADINGS and FURNITURE_ID.fullmatch(value.strip())
        for name, value in attrs
        if name in ("class", "id", "role") and value
    )


def texts_in(nodes: list) -> Iterator[str]:
    """All texts inside the nodes, in order, without furniture."""
    waiting = nodes[::-1]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            yield node
        elif node[0] is not None:
            waiting += reversed(node[1])


def text_length(nodes: list) -> int:
    return sum(len("".join(text.split())) for text in texts_in(nodes))


def tags_in(nodes: list) -> set[str]:
    """The tags of all elements inside the nodes, without furniture."""
    found, waiting = set(), [*nodes]
    while waiting:
        node = waiting.pop()
        if not isinstance(node, str) and node[0] is not None:
            found.add(node[0].split(" ")[0])
            waiting += node[1]
    return found


def digest(*values: object) -> int:
    return xxhash.xxh64_intdigest(repr(values).encode("utf-8", "surrogatepass")) >> 1


def wrapper_of(node: list, depth: int = 1) -> dict:
    """The wrapper of a single page: repeated parts folded, texts measured."""
    label, children = node
    parts: list[dict] = []
    for child in children if depth < DEEPEST else texts_in(children):
        if isinstance(child, str):
            if text := " ".join(child.split()):
                parts.append({"tag": "#", "text": digest(text), "chars": len(text), "parts": []})
        elif child[0] is not None and child[0].split(" ")[0] not in VOID:
            parts.append(wrapper_of(child, depth + 1))
    return {"tag": label, "chars": sum(part["chars"] for part in parts), "parts": folded(parts)}


def folded(parts: list[dict]) -> list[dict]:
    """Merge groups of up to three parts that follow themselves into one repeated group."""
    out: list[dict] = []
    for part in parts:
        out.append(part)
        for size in (1, 2, 3):
            last, before = out[-size:], out[-2 * size : -size]
            if len(before) == size and [x["tag"] for x in last] == [x["tag"] for x in before]:
                out[-2 * size :] = [{**aligned(a, b, "some"), "many": True} for a, b in zip(before, last, strict=True)]
                break
    return out


def aligned(one: dict, other: dict, missing: str = "maybe") -> dict:
    """Generalise two wrappers of the same element so that the result matches what either matches.

    A part that only one of them has is marked with `missing`: "maybe" if they come from different
    pages, "some" if they follow each other in one. Texts of one page stay constant together.
    """
    out = {"tag": one["tag"], "chars": one["chars"] + other["chars"]}
    out |= {key: True for key in ("many", "maybe", "some") if one.get(key) or other.get(key)}
    texts = one.get("text"), other.get("text")
    if None not in texts and (missing == "some" or texts[0] == texts[1]):
        out["text"] = digest(*texts) if missing == "some" else texts[0]
    left, right, parts = one["parts"], other["parts"], []
    tags = [part["tag"] for part in left]
    at = 0
    for part in right:
        found = tags.index(part["tag"], at) if part["tag"] in tags[at:] else None
        if found is None:
            parts.append({**part, missing: True})
            continue
        parts += [{**skipped, missing: True} for skipped in left[at:found]]
        parts.append(aligned(left[found], part, missing))
        at = found + 1
    parts += [{**skipped, missing: True} for skipped in left[at:]]
    return out | {"parts": folded(parts)}


def measured_paths(wrapper: dict) -> dict[tuple[str, ...], tuple[int, int | None]]:
    """For each section with text of its own: characters, and a digest if all pages have the same there."""
    found: dict[tuple[str, ...], tuple[int, int | None]] = {}
    waiting: list[tuple[dict, tuple[str, ...], bool, bool]] = [(part, (), True, False) for part in reversed(wrapper["parts"])]
    while waiting:
        part, path, section, maybe = waiting.pop()
        maybe = maybe or part.get("maybe", False)
        if part["tag"] == "#":
            chars, before = found.get(path, (0, 0))
            text = None if maybe or before is None or part.get("text") is None else digest(before, part["text"])
            found[path] = chars + part["chars"], text
            continue
        section = section and part["tag"].split(" ")[0] not in TEXTUAL
        path = (*path, part["tag"]) if section else path
        waiting += [(inner, path, section, maybe) for inner in reversed(part["parts"])]
    return found


def blocks_in(nodes: list) -> list[str]:
    """The texts of the blocks inside the nodes, in order, white space made single; furniture has none."""
    blocks: list[str] = []
    line: list[str] = []
    # (node or text, whether it closes a block); a stack, as pages may be nested deeply
    waiting: list = [(x, False) for x in reversed(nodes)]
    while waiting:
        node, ends = waiting.pop()
        if isinstance(node, str):
            line.append(node)
        elif ends:
            blocks.append("".join(line))
            line = []
        elif node[0] is not None:
            if node[0].split(" ")[0] not in INLINE:
                blocks.append("".join(line))
                line = []
                waiting.append((node, True))
            waiting += [(x, False) for x in reversed(node[1])]
    blocks.append("".join(line))
    return [text for block in blocks if (text := " ".join(block.split()))]


def main_text(html: str | None, path: list[str], template: frozenset[int] = frozenset()) -> str:
    """The text of all sections at `path`, or of the whole page where the page has no such section.

    Blocks whose digests are in `template` are left out, unless they are most of the text: then the page
    is one of many copies, and they are its article.
    """
    page = Page(html or "").root
    found = [page]
    for label in path:
        found = [x for outer in found for x in outer[1] if not isinstance(x, str) and x[0] == label]
    blocks = blocks_in(found or [page])
    own = [block for block in blocks if digest(block) not in template] if template else blocks
    return " ".join(own if 2 * sum(map(len, own)) > sum(map(len, blocks)) else blocks)


def site_sections(pages: DataFrame) -> DataFrame:
    """Find the section of each host's pages that holds their articles, and the template's blocks: host, path, template.

    Each task aligns the pages it reads and sends the text lengths of the wrapper's sections. Spark
    adds them up by host and path. Text that all pages of the host have alike is template. The
    section is the smallest one that holds all the rest, or all text if most of it is alike: then
    the pages are copies of each other. Blocks are counted by host and digest. Those on nearly all pages
    are the template's, so there are never many more of them than a page has blocks.
    """

    def infer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {}
        count: Counter[str] = Counter()
        for batch in spans.slices(batches, "html"):
            blocks: Counter[tuple[str, int]] = Counter()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page = Page(html or "").root
                wrapper = wrapper_of(page)
                found[host] = aligned(found[host], wrapper) if host in found else wrapper
                count[host] += 1
                blocks.update({(host, digest(block)) for block in blocks_in([page])})
            # Rows without a path that have a text count the pages with that block.
            hosts, texts = zip(*blocks, strict=True) if blocks else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hosts, pa.string()),
                    pa.nulls(len(hosts), pa.list_(pa.string())),
                    pa.array([*blocks.values()], pa.int64()),
                    pa.array([0] * len(hosts), pa.int64()),
                    pa.array(texts, pa.int64()),
                ],
                ["host", "path", "pages", "chars", "text"],
            )
        for host, wrapper in found.items():
            # The row without a path and a text counts the pages.
            rows = [(None, 0, None), *((path, *measures) for path, measures in measured_paths(wrapper).items())]
            paths, chars, texts = zip(*rows, strict=True)
            columns = [pa.array([host] * len(rows)), pa.array(paths, pa.list_(pa.string())), pa.array([count[host]] * len(rows), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(chars, pa.int64()), pa.array(texts, pa.int64())], ["host", "path", "pages", "chars", "text"]
            )

    schema = "host string, path array<string>, pages bigint, chars bigint, text bigint"
    parts = saved(pages.select("host", "html").mapInArrow(infer, schema))
    hosts = parts.where("path is null and text is null").groupBy("host").agg(F.sum("pages").alias("of_pages"))
    blocks = parts.where("path is null and text is not null").groupBy("host", "text").agg(F.sum("pages").alias("pages"))
    templates = (
        blocks.join(hosts, "host").where(F.col("pages") > REPEATED * F.col("of_pages")).groupBy("host").agg(F.collect_list("text").alias("template"))
    )
    alike = (F.count("text") == F.count("*")) & (F.min("text") == F.max("text"))
    paths = parts.where("path is not null").groupBy("host", "path").agg(
        F.sum("pages").alias("pages"), F.sum("chars").alias("chars"), F.coalesce(alike, F.lit(False)).alias("alike")
    )
    varies = ~F.col("alike") | (F.col("pages") < F.col("of_pages"))
    ends = paths.join(hosts, "host").groupBy("host").agg(
        shared_start(F.min("path"), F.max("path")).alias("all"),
        shared_start(F.min(F.when(varies, F.col("path"))), F.max(F.when(varies, F.col("path")))).alias("varying"),
        (2 * F.sum(F.when(varies, F.col("chars")).otherwise(0)) > F.sum("chars")).alias("mostly"),
    )
    sections = ends.select("host", F.when(F.col("mostly"), F.col("varying")).otherwise(F.col("all")).alias("path"))
    return saved(sections.join(templates, "host", "left"))


def shared_start(first: Column, last: Column) -> Column:
    """The labels with which the first and last of some sorted paths begin, and so all between them."""
    same = F.zip_with(first, last, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False)).cast("int")
    return F.when(differs == 0, first).otherwise(F.slice(first, F.lit(1), F.greatest(differs - 1, F.lit(0))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of each page without menus, adverts, forms, comments and other furniture.

    `pages` has url and html (STRING); other columns are kept. The added column text replaces one of
    that name. Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one. Null or empty html gives an empty text; pages without a host in their
    url are one site; repeated rows give the same text; an empty table gives an empty table.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    sections = site_sections(pages.select(host.alias("host"), "html"))
    hosted = pages.withColumn("site_of_page", host).join(
        sections.select(F.col("host").alias("site_of_page"), F.struct("path", "template").alias("wrapper_of_site")), "site_of_page", "left"
    )
    helpers = ("site_of_page", "wrapper_of_site")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "html"):
            sites = [site or {} for site in batch.column("wrapper_of_site").to_pylist()]
            texts = [
                main_text(html, site.get("path") or [], frozenset(site.get("template") or ()))
                for html, site in zip(batch.column("html").to_pylist(), sites, strict=True)
            ]
            yield with_arrays(batch, helpers, text=pa.array(texts, pa.string()))

    return hosted.mapInArrow(extract, with_fields(hosted.drop(*helpers).schema, text="string"))
