"""Main text of made-up pages: what surrounds an article is left out, and nothing of the article is lost."""

from __future__ import annotations

import pytest

from tidewater.llm.main_text import Lines, article_lines, main_text

BODY = [f"Paragraph {i} tells the story at some length, with enough words to look like prose." for i in range(6)]
TEXT = "".join(f"<p>{p}</p>" for p in BODY)
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(8)) + "</ul>"
LONG = "This passage is as long as those of the article and stands outside of it all the same. "


def extract(page: str) -> list[str]:
    return article_lines(Lines().read(page))


@pytest.mark.parametrize(
    "around",
    [
        "<nav>{menu}</nav><article>{text}</article><footer>{long}</footer>",
        "<header><p>{long}</header><main><div>{text}</div></main><aside>{long}</aside>",
        '<div class="site-header">{long}</div><div id="content">{text}</div><div class="sidebar-left"><p>{long}</p></div>',
        '<article class="post has-comments">{text}<section id="comments"><article class="comment"><p>{long}</p></article></section></article>',
        '<div class="cookie-notice">{long}</div><div class="page">{text}<div class="ad">{long}</div></div>',
        '<article>{text}<form><p>{long}<input name="q"></form><script>if (1 < 2) {{ say("</p>") }}</script><style>p {{}}</style></article>',
        '<form id="whole-page"><div id="body">{text}</div></form>',
        "<nav>{menu}<article>{text}</article>",
        "<div>{menu}</div><div>{text}</div>",
        "<!-- {long} --><table><tr><td>{menu}</td><td>{text}</td></tr></table>",
        "<article>{text}</article><p>{long} <!-- never ends",
        '<article>{text}</article><a href="/cut',
    ],
)
def test_only_the_article_is_kept(around):
    assert extract(f"<html><head><title>t</title></head><body>{around.format(menu=MENU, text=TEXT, long=LONG)}") == BODY


def test_blocks_keep_short_ones_and_inline_markup():
    page = "<article><h1>A &amp; B</h1><p>Short.</p><p>One <b>bold</b>\n\t word<br>next&nbsp;line &#228; &lt;p&gt;</p><ul><li>first<li>second</ul></article>"
    assert extract(page) == ["A & B", "Short.", "One bold word next line ä <p>", "first", "second"]


def test_title_before_the_text_belongs_to_it():
    assert extract(f"<div><h1>Title</h1><p>by someone</p></div><div>{TEXT}</div>") == ["Title", *BODY]


def test_deep_and_broken_pages_end_quickly():
    for page in ("<div>" * 30_000 + "x", "<a " * 30_000, "<!--" * 30_000 + ">", "<p><b>" * 5_000 + "x"):
        assert len(extract(page)) <= 1
    assert extract("<article>" + "<div>" * 1000 + "deep" + "</div>" * 1000 + "<p>after</p></article>") == ["deep", "after"]


def test_column_handles_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "no markup"), (3, "<p>"), (4, "<p>" + "long " * 200_000)]
    pages = spark.createDataFrame([(i, h, "kept") for i, h in rows], "page_id int, html string, text string")
    got = [(r.page_id, r.found, r.text) for r in pages.withColumn("found", main_text("html")).collect()]
    assert got == [(1, "", "kept"), (2, "", "kept"), (3, "no markup", "kept"), (3, "", "kept"), (4, ("long " * 200_000).strip(), "kept")]
    assert pages.limit(0).withColumn("found", main_text("html")).count() == 0
