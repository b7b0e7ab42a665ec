import pytest

from chirpflow.llm.html_text import Page, main_text, read_page

# Made-up page with every kind of furniture around an article.
FULL = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style></head><body class="has-sidebar">
<header class="top"><a href="/">Site</a></header><nav><ul><li>Menu</li></ul></nav>
<div class="cookie-notice">We use cookies, accept them now please, all of them.</div>
<script>var t="</p><p>no</p>";</script><!-- <p>hidden</p> -->
<div class="wrap"><article id="a7"><header><h1>Big &amp; bold</h1><span>by me</span></header>
<p>First  <b>para&shy;graph</b>,
 with &lt;b&gt; and <a href='x>y'>a link</a>.<p>Second one<br>goes on<div class="ad">Buy!</div>
<ul><li>item one<li>item two</ul><blockquote>quoted</blockquote></article>
<aside>Also read this long text about something else entirely, it is great.</aside>
<section id="comments"><p>A reader comment that is much longer than the article itself, sadly so.</p></section>
<form><p>Your name</p><input name=q></form></div><footer>&copy; us</footer></body></html>"""
WANTED = ("Big & bold\nFirst para­graph, with <b> and a link.\nSecond one goes on\n"
          "item one\nitem two\nquoted")


@pytest.fixture
def make_pages(spark):
    return lambda rows: spark.createDataFrame(rows, "page_id long, url string, html string")


def test_article_without_furniture(make_pages):
    rows = main_text(make_pages([(1, "http://a.example/1", FULL)])).collect()
    assert rows[0].text == WANTED


def test_pages_follow_the_path_their_host_agrees_on(make_pages):
    body = "<html><body><div class='story'><p>{}</p></div><div class='box3'><p>{}</p></div></body></html>"
    pages = [(i, "http://News.example/%d" % i, body.format("story text " * 20, "box")) for i in range(5)]
    pages.append((9, "http://news.example/9", body.format("short", "a long box text " * 40)))
    rows = {r.page_id: r.text for r in main_text(make_pages(pages)).collect()}
    assert rows[9] == "short"


def test_odd_pages(make_pages):
    odd = [None, "", "plain & simple", "<p", "<<>>", "<div", "<script>open", "a < b", "<p title=\"x>y",
           "<div>" * 3000 + "deep", "</div></p>stray", "<p>" + "w " * 100_000]
    rows = {r.page_id: r.text for r in main_text(
        make_pages([(i, None if i % 2 else "not a url", h) for i, h in enumerate(odd)])).collect()}
    assert rows[0] == rows[1] == rows[3] == rows[6] == ""
    assert rows[2] == "plain & simple"
    assert rows[7] == "a < b"
    assert rows[9] == "deep"
    assert rows[10] == "stray"
    assert len(rows[11]) == 199_999
    assert main_text(make_pages([])).count() == 0


def test_unclosed_quotes_take_linear_time():
    assert Page("<a b='" * 20_000).blocks == []


# Made-up pages whose articles stand in elements named like furniture.
LONG = "Running text of the article. " * 9


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><p>{}</p></article><div class='sidebar'>Side</div></div>",
    "<div class='elementor-widget-container'><p>{}</p></div><div class='ad'>Buy!</div>",
    "<article><div class='entry share-enabled'><p>{}</p></div><div class='share'>Share</div></article>",
    "<div class='comments-open'><article><p>{}</p></article></div><div id='comments'><p>{0}{0}</p></div>",
    "<div class='post'><p>{}</p></div><div id='comments'><p>{0}{0}</p></div>",
])
def test_names_do_not_hide_the_article(page):
    found = read_page("<body>" + page.replace("{}", "{0}").format(LONG) + "</body>")
    assert [b[1] for b in found.blocks] == [LONG.strip()]


def test_ids_made_from_headings():
    found = read_page("<article><h2 id='share-prices'>Share prices</h2><p>Up.</p><section id='related-work'>"
                      "<p>Others.</p></section><section id='comments'><p>Me too</p></section></article>")
    assert [b[1] for b in found.blocks] == ["Share prices", "Up.", "Others."]


def test_title_and_lead_stay_with_the_article(make_pages):
    page = "<body><{0}><h1>Title</h1><div class='lead'>Lead</div><div class='body'>{1}</div></{0}><div>Box</div></body>"
    rows = main_text(make_pages([(i, "http://a.example/", page.format(tag, LONG))
                                 for i, tag in enumerate(["article", "main", "div"])])).collect()
    assert [r.text for r in rows] == [f"Title\nLead\n{LONG.strip()}"] * 3


def test_every_template_of_a_host_has_its_article(make_pages):
    story, guide = "<div class='story'><p>{}</p></div>", "<div class='guide'><p>{}</p></div>"
    pages = [(i, "http://a.example/", story.format(LONG)) for i in range(9)]
    pages.append((9, "http://a.example/", guide.format(LONG) + story.format("Teaser")))
    pages += [(i, None, story.format(LONG)) for i in range(10, 15)]
    pages.append((15, None, guide.format(LONG) + story.format("Teaser")))
    assert {r.text for r in main_text(make_pages(pages)).collect()} == {LONG.strip()}


def test_title_and_opening_in_boxes_of_their_own(spark):
    body = "".join(f"<p>{LONG} {i}</p>" for i in range(4))
    page = (f"<body><div class='top'><h1>Title</h1></div><div class='intro'><p>Opening words.</p></div>"
            f"<div><a href='/'>All news</a></div><div class='body'>{body}</div></body>")
    assert read_page(page).text({}) == "\n".join(["Title", "Opening words.", *(f"{LONG} {i}" for i in range(4))])


def test_parts_of_an_article_named_by_their_topic(spark):
    parts = "".join(f"<div class='{name}'><h2>{name}</h2><p>{LONG}</p></div>" for name in (
        "related-work", "social-impact", "search-engines"))
    links = "<div class='related-posts'><h3>More</h3><ul><li><a href='/a'>Another story with a long title</a></li></ul></div>"
    page = f"<body><article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p>{parts}{links}</article></body>"
    assert read_page(page).text({}).split("\n") == ["Title", LONG, LONG, *(
        x for name in ("related-work", "social-impact", "search-engines") for x in (name, LONG))]


LONG = "This sentence is made up for the test and runs on for a good while, so that it counts as running text."
