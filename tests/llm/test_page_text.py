"""Main texts of pages that the model was not trained on; the pages are made up."""

from termdesk.llm.page_text import main_texts, page_texts, read_blocks
from tests.llm.rows import table, write

STORY = ["Rivers rise &amp; fall", "The lake was full by the end of <b>May</b>, which had not\n happened for nine years.", "People came to see it."]
WANTED = "Rivers rise & fall The lake was full by the end of May, which had not happened for nine years. People came to see it."


def page(attributes="", extra=""):
    head, *body = STORY
    return (
        "<html><head><title>No</title><style>p{}</style><script>var x = '<p>no</p>';</script></head><body>"
        "<nav><a href=/>Start</a> <a href=/x>Weather</a></nav>"
        f"<article {attributes}><h1>{head}</h1>{''.join(f'<p>{b}</p>' for b in body)}{extra}</article>"
        "<aside>More stories you might like to read today.</aside>"
        "<div class='comments'><p>I was there and it was beautiful, thank you for the report.</p></div>"
        "<footer>Made by hand.</footer></body></html>"
    )


def test_article_without_its_surroundings():
    pages = [page(), page("class=post", "<!-- not this --><form><p>Leave your address here</p></form>"), "", "no markup"]
    assert main_texts(pages)[:3] == [WANTED, WANTED, ""]


LAYOUT_NAMES = (
    "no-sidebar", "has-sidebar", "without-sidebar", "comments-open", "comments-closed", "header-fixed", "with-menu", "menu_closed", "is-modal-open",
    "show-banner", "footer-sticky", "nav-hidden", "cookie-enabled", "hide-ads", "has-related no-comments",
)


def test_names_of_the_whole_page_and_of_its_layout_lose_nothing():
    on_body = [page().replace("<body>", f"<body class='{n}'>") for n in (*LAYOUT_NAMES, "sidebar", "comments", "home menu header", "article")]
    around = [page().replace("<article", f"<div class='{n}'><article").replace("</article>", "</article></div>") for n in LAYOUT_NAMES]
    on_root = [page().replace("<html>", f"<html id='{n}'>") for n in ("nav", "widget-page")]
    assert main_texts(on_body + around + on_root) == [WANTED] * (len(on_body) + len(around) + len(on_root))


def test_blocks_survive_broken_markup():
    blocks = [b[0] for b in read_blocks("<div><p>one<p>two</div></b></p>three<br>four &#8364; &lt;5 <")]
    assert " ".join(blocks) == "one two three four € <5 <"
    assert len(read_blocks("<div>" * 3000 + "deep")) == 1


def test_every_page_gets_a_row(spark, tmp_path):
    rows = [(1, "u", page()), (2, None, None), (2, None, None), (3, "v", "")]
    write(table(spark, rows, "page_id bigint, url string, html string"), tmp_path, "pages")
    found = sorted(page_texts(spark, str(tmp_path)).collect())
    assert [(r.page_id, r.n_chars) for r in found] == [(1, len(WANTED)), (2, 0), (2, 0), (3, 0)]
