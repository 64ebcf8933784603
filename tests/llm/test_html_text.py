"""Main text of made-up pages, none of which the classifier was trained on."""

from __future__ import annotations

from pitlake.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Start</a></li><li><a href='/b'>Shop &amp; more</a></li></ul></nav><!-- <p>ad</p> -->
<div class="ad">Cheap boots for everyone, only today and only here in this shop near you.</div>
<article><h1>On&nbsp;tides</h1><p><b>The sea\n rises &lt;twice&gt; a day,<br>and falls&#33;<p>Ti.</p>
<p>&amp;lt; is kept, and the moon does the pulling that every sailor knows about.</p></article>
<div id="comments"><p>I never knew this about the sea, many thanks for writing it all down.</p></div>
<form><p>Leave your mail address here to get our news every week</p></form>
<footer>&copy; someone &middot; All kinds of legal words stand here. And more.</footer></body></html>"""


def test_article_only(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>" + "An unclosed page about a long walk home " * 3)]
    got = {r.page_id: r for r in html_text.extract(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[1].text == ("On tides\n\nThe sea rises <twice> a day, and falls!\n\nTi.\n\n"
                           "&lt; is kept, and the moon does the pulling that every sailor knows about.")
    assert got[1].n_chars == len(got[1].text) and got[1].url == "u"
    assert got[2].text == got[3].text == "" and got[2].n_chars == 0
    assert got[4].text.startswith("An unclosed page")


def test_names_of_what_encloses_an_article_mark_nothing(spark):
    tree = html_text.learn_tree(spark)
    text = "<h1>On tides</h1><p>The sea rises twice a day, and every sailor knows why it does.</p><p>Ti.</p>"
    want = "On tides\n\nThe sea rises twice a day, and every sailor knows why it does.\n\nTi."
    for page in ('<body class="no-sidebar"><article>{}</article></body>',
                 '<html class="cookies"><body class="sidebar"><div><article>{}</article></div></body></html>',
                 '<body><div class="has-header">{}</div></body>',
                 '<body><div class="header-fixed widget"><div id="menu-left"><article>{}</article></div></div></body>',
                 '<body><div class="comments"><main class="widget">{}</main></div></body>',
                 '<body><article class="post category-social">{}</article></body>'):
        assert html_text.main_text(page.format(text), tree) == want
    thread = '<article>{}</article><div id="comments"><article class="comment"><p>{}</p></article></div>'
    assert html_text.main_text(thread.format(text, "I never knew this about the sea, many thanks to all."), tree) == want


def test_linked_blocks_of_an_article_are_kept(spark):
    page = ('<p><a href="/">Start</a></p><article><h1><a href="t">On tides</a></h1><p>The sea rises twice a day.</p>'
            '<p><a href="m">All of this was found out by watching the moon for years.</a></p><h2>Read on</h2>'
            '<ul><li><a href="1">Tide tables</a></li><li><a href="2">The moon, a short history</a></li></ul></article>'
            '<p><a href="n">Next</a></p>')
    assert html_text.main_text(page, html_text.learn_tree(spark)).split("\n\n") == [
        "On tides", "The sea rises twice a day.", "All of this was found out by watching the moon for years.", "Read on",
        "Tide tables", "The moon, a short history"]


LONG = "The sea rises twice a day and falls as often, and every sailor on this coast knows by heart when it will."


def test_no_text_is_lost_to_markup(spark):
    tree = html_text.learn_tree(spark)
    want = f"On tides\n\n{LONG}"
    inner = f"<h1>On tides</h1><p>{LONG}</p>"
    for page in (f"<html><head><title>T</title><meta charset=u><body><article>{inner}</article>",  # </head> may be left out
                 f"<article><svg/>{inner}</article><p><svg></svg></p>", f"<article>{inner}<button></article>",
                 f"<article><h1>On<svg viewBox='0 0 1 1'><title>x</title></svg> tides</h1><iframe src=a />{inner[17:]}</article>",
                 f"<article>{inner}<script src=/a/>var x = '<p>no</p>'</script></article>"):
        assert html_text.main_text(page, tree) == want, page
    assert html_text.main_text(f"<article><p>AT&<b>lt;</b> {LONG}</p></article>", tree).startswith("AT&lt; The")
    assert html_text.main_text("<article>" + "<button>a " * 20_000, tree).startswith("a a")  # takes no time


def test_lengths_of_neighbours_decide_where_nothing_is_named(spark):
    tree = html_text.learn_tree(spark)
    used = set()

    def walk(node):
        if not isinstance(node, bool):
            used.add(html_text.FEATURES[node[0]])
            walk(node[2]), walk(node[3])

    walk(tree)
    assert "words" in used and used & {"words_before", "words_after", "links_before", "links_after"}
    page = (f"<div><a href=a>One</a></div><div>Open now</div><div><h2>On tides</h2><p>{LONG}</p><p>So it goes.</p><p>{LONG}</p></div>"
            "<div>Copyright 2024</div><div>All rights reserved</div>")
    assert html_text.main_text(page, tree) == f"On tides\n\n{LONG}\n\nSo it goes.\n\n{LONG}"
    contents = f"<article><h1>On tides</h1><ul><li><a href='#a'>Ebb</a></li><li><a href='#b'>Flood</a></li></ul><p>{LONG}</p></article>"
    assert html_text.main_text(contents, tree) == f"On tides\n\n{LONG}"


def test_empty_table_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x")] * 2, "page_id bigint, url string, html string, text string")
    assert len({r.text for r in html_text.extract(pages).collect()}) == 1
    assert html_text.extract(pages.limit(0)).count() == 0
