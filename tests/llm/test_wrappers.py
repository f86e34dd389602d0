"""Articles of sites whose templates are hard to tell from text. All pages are made up for these tests."""

from __future__ import annotations

from gramfit.llm import wrappers


def texts(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"http://site.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id INT, url STRING, html STRING").repartition(3)
    return [r["text"] for r in wrappers.extract_main_text(pages).orderBy("page_id").collect()]


def test_containers_with_an_id_for_each_page(spark):
    page = "<div class=top><a>Start</a><a>About</a></div><div class=main><div class=by>By {0}</div><article id=post-{0} class='post p-{0}'><p>Story {0} {1}</p></article></div>"
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus"]
    assert texts(spark, [page.format(i, name * 9) for i, name in enumerate(names)]) == [f"By {i} Story {i} {name * 9}" for i, name in enumerate(names)]


def test_everything_beside_the_longest_section(spark):
    page = "<div class=top>Our site</div><div class=main><h1>Title {0}</h1><div class=body>Part {0} {1}</div><figure>Figure {0}</figure><div class=body>End {0}</div></div>"
    other = "<div class=top>Our site</div><div class=main><div class=review>Another template</div></div>"
    want = [f"Title {i} Part {i} {'word ' * 20}Figure {i} End {i}" for i in range(6)]
    assert texts(spark, [*(page.format(i, "word " * 20) for i in range(6)), other]) == [*want, "Another template"]
    page = "<div class=top>Our site</div><div class=body>Part {0}</div><hr><div class=body>End {0}</div>"
    assert texts(spark, [page.format(i) for i in range(6)]) == [f"Part {i} End {i}" for i in range(6)]


def test_copies_that_differ_in_a_date_keep_their_text(spark):
    page = "<div class=date>Day {0}</div><div class=body>The same long article on each of the pages</div>"
    assert texts(spark, [page.format(i) for i in range(4)]) == [f"Day {i} The same long article on each of the pages" for i in range(4)]


def test_furniture_in_deeply_nested_pages(spark):
    deep = "<div>" * 3_000 + "<div>Inside {0}</div><script>var x</script><div class=comments><div>Reply</div></div>" + "</div>" * 3_000
    page = "<div class=main><p>Before {0}</p>" + deep + "<p>After {0}</p></div>"
    assert texts(spark, [page.format(i) for i in range(4)]) == [f"Before {i} Inside {i} After {i}" for i in range(4)]


def test_names_never_remove_what_holds_the_article(spark):
    story = "<h1>Story {0}</h1><p>Told {0} " + "in many words " * 9 + "</p>"
    want = [f"Story {i} Told {i} " + ("in many words " * 9).strip() for i in range(5)]
    for page in (
        '<div id="content" class="layout no-sidebar">' + story + "</div><div class=sidebar>Links {0}</div>",
        "<form action=/><div class=menu>Start</div>" + story + "</form>",
        '<div class="search widget"><main>' + story + "</main></div>",
        "<form><div>" + story.replace("h1", "h2") + "</div></form><form><p>Search {0}</p></form>",
    ):
        assert texts(spark, [page.format(i) for i in range(5)]) == want


def test_chapters_named_like_furniture(spark):
    page = (
        "<article><h1>Paper {0}</h1><section id=related-work><h2 id=related>Related</h2><p>Others {0} did this</p></section>"
        "<h2 id=market-share>Market share {0}</h2><p>It grew {0}</p><div id=related-posts>More {0}</div><div id=comments>Nice {0}</div></article>"
    )
    got = texts(spark, [page.format(i).replace("Related", f"Related {i}") for i in range(5)])
    assert got == [f"Paper {i} Related {i} Others {i} did this Market share {i} It grew {i}" for i in range(5)]


def test_lines_of_the_template_beside_and_inside_articles(spark):
    page = "<div class=top>News from the valley</div><div class=story><p>Story {0} {1}</p><p>It ends {0}</p><p>Follow us for more stories</p></div>"
    home = "<div class=top>News from the valley</div><ul class=latest><li>Read how it all began and went on</ul>"
    got = texts(spark, [*(page.format(i, f"told{i} " * 20) for i in range(11)), home])
    assert got == [*(f"Story {i} " + f"told{i} " * 20 + f"It ends {i}" for i in range(11)), "Read how it all began and went on"]
