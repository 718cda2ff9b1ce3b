import time

import pytest

from labelflow.llm import wrappers

SCHEMA = "page_id long, url string, html string"
RIGHTS = "All rights of Acme, call us"


def texts(spark, rows, schema=SCHEMA):
    return {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, schema)).collect()}


def test_streams_align_and_match():
    wrapper = wrappers.align(["head", "p+", "foot"], ["head", "note", "p", "foot"])
    assert wrapper == ["head", "note?", "p+", "foot"]
    assert wrappers.match(["head", "p+", "foot"], wrapper) == [0, 2, 3]
    streams = [list(s) for s in ("abc", "acb", "bca", "cab", "b")]
    merged = streams[0]
    for s in streams[1:]:
        merged = wrappers.align(merged, s)
    assert all([merged[k].rstrip("+?") for k in wrappers.match(s, merged)] == s for s in streams)


def test_host_with_and_without_article_elements(spark):
    """Made-up pages with known articles; half of them mark the article by an element."""
    frame = "<body><ul class='top-menu'><li>Home</ul>{}<div class='legal'>" + RIGHTS + "</div></body>"
    story = "<h1>Story {0}</h1><p>First part of {0}.<p>Second &amp; last part of {0}."
    rows = [
        (k, f"http://acme.example/{k}", frame.format(f"<article>{story.format(k)}</article>" if k % 2 else f"<div class='content'>{story.format(k)}</div>"))
        for k in range(10)
    ]
    assert texts(spark, rows) == {k: f"Story {k}\nFirst part of {k}.\nSecond & last part of {k}." for k in range(10)}


def test_template_text_in_a_repeated_slot(spark):
    rows = [(k, "http://p.example/", f"<div><p>Story {k}</p><p>More of {k}</p><p>{RIGHTS}</p></div>") for k in range(5)]
    assert texts(spark, rows) == {k: f"Story {k}\nMore of {k}" for k in range(5)}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<div class=sidebar><article>Teaser</article></div><article><p>The real story</article>", ["The real story"]),
        ("<aside><article>Teaser</article></aside><div><p>The real story</div>", ["The real story"]),
        ("<div class='ad'>buy<article><p>Story</p></article><footer>f</footer>", ["Story"]),
        ("<div class='widget'><article><p>Story</p></article></div>", ["Story"]),
        ("<article><section class='notice-period'>Three months</section><div class='cookie-notice'>ok?</div></article>", ["Three months"]),
        ("<article><p title=it's>a<!-- > <p>x -->b<script>'</p>'</script> c<br>d</article>", ["ab c d"]),
        ("a < b &lt; c", ["a < b < c"]),
    ],
)
def test_text_blocks(html, blocks):
    assert [text for _, text, _ in wrappers.text_blocks(html)] == blocks


@pytest.mark.parametrize("broken", ["<!--", "<script ", "<div", "<div>x", "<b>x", "<p><b>", "<article>", "<a b='", "</"])
def test_work_grows_with_the_page(broken):
    def seconds(size):
        began = time.process_time()
        wrappers.text_blocks(broken * (size // len(broken)))
        return time.process_time() - began

    assert seconds(800_000) < 20 * max(seconds(100_000), 0.02)


def test_odd_rows_and_columns(spark):
    assert texts(spark, []) == {}
    rows = [(None, None, "<p>x", "a"), (1, "http://h.example", None, "b"), (2, None, "", None)]
    assert texts(spark, rows, SCHEMA + ", text string") == {None: "x", 1: "", 2: ""}
    twice = [(1, "http://h.example", "<p>x")] * 2
    assert [r.text for r in wrappers.main_text(spark.createDataFrame(twice, SCHEMA)).collect()] == ["x", "x"]
