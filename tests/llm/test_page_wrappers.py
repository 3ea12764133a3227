from tessera.llm.page_wrappers import align, extract_main_text, host_wrappers, main_regions, main_text, page_wrapper
from tests.llm.rows import prose

SCHEMA = "page_id long, url string, html string, host string, text string, regions string"


def pages(spark, rows):
    """Made-up pages with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(k, url, html, "h", "t", "r") for k, (url, html) in enumerate(rows)], SCHEMA)


def page(k, body):
    menu = "".join(f"<li><a href='/{j}'>item {k} {j}" for j in range(k % 4 + 1))
    return (f"<!DOCTYPE html><html><head><title>T {k}</title><style>p{{}}</style><script>var a='</p><article>';</script></head><body><header>Site</header>"
            f"<nav><ul>{menu}</ul></nav><div id=x class='box cookie-notice'>We use cookies {k}</div>{body}<footer>&copy; Site</footer></body></html>")


def article(k):
    aside = "<aside>Read also</aside>" if k % 3 == 0 else ""
    return (f"<article class=post><h1>Title&nbsp;{k}</h1><p>First <b>bold</b>\n  text &amp; more {k}<p>Second<br>line {k}{aside}"
            f"<form><input name=q>Search</form><section id='comments'><p>Nice {k}</p></section></article>")


def test_articles_without_their_surroundings(spark):
    rows = [("https://a.example/x", page(k, article(k))) for k in range(9)] + [(None, None), ("no address", ""), ("https://b.example", "plain &lt;text&gt;")]
    got = {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()}
    for k in range(9):
        assert got[k] == f"Title {k}\nFirst bold text & more {k}\nSecond line {k}", k
    assert (got[9], got[10], got[11]) == ("", "", "plain <text>") and len(got) == 12


def test_pages_without_an_article_show_it_by_what_changes(spark):
    rows = [("http://c.example/", page(k, f"<div><h3>Our shop</h3><div><h2>{prose(k, 4)}</h2><p>{prose(k, 30)}</p><p>same</p></div></div>")) for k in range(6)]
    got = {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()}
    assert got == {k: f"{prose(k, 4)}\n{prose(k, 30)}\nsame" for k in range(6)}


def test_mismatches_become_slots_options_and_repeats():
    one = page_wrapper("<div><h2>Same</h2><p>a</p><p>b</p></div>")
    two = page_wrapper("<div><h2>Same</h2><p>c</p><ul><li>x<li>y</ul></div>")
    assert one.expression() == "<div><h2>text</>(<p>#</>)+</>"
    assert align(one, two).expression() == "<div><h2>text</>(<p>#</>)+(<ul>(<li>#</>)+</>)?</>"
    mixed = page_wrapper("<div><p>a</p><ul><li>x</ul><p>b</p></div>")
    assert mixed.expression() == "<div>(<p>#</>?<ul><li>text</></>?)+</>".replace("<p>#</>?", "(<p>#</>)?").replace("<ul><li>text</></>?", "(<ul><li>text</></>)?")


def test_one_wrapper_for_each_host_however_its_pages_are_dealt(spark):
    rows = [(f"https://{'a' if k % 3 else 'b'}.example/{k}", page(k, article(k))) for k in range(60)]
    few, many = (sorted((r.host, r.pages, r.regions) for r in host_wrappers(pages(spark, rows).repartition(n)).collect()) for n in (1, 12))
    assert few == many and [r[:2] for r in few] == [("a.example", 40), ("b.example", 20)]


def test_odd_markup():
    whole = lambda html: main_text(html, main_regions(page_wrapper(html), 1))
    assert whole("<p>a < b and <3</p>") == "a < b and <3"
    assert whole("<article>cut <p>off <a href='x") == "cut\noff"
    assert whole("<article>a<!-- <p>x</p> never closed") == "a"
    assert whole("<ARTICLE>A<P>B</ARTICLE>C") == "A\nB"
    assert whole("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>end") == "deep\nend"
    assert whole("<article>" + "<p>word " * 100_000) == "\n".join(["word"] * 100_000)


def test_repeated_rows_and_empty_tables(spark):
    rows = pages(spark, [("https://a.example", page(1, article(1)))] * 3)
    assert [r.text.count("\n") for r in extract_main_text(rows).collect()] == [2, 2, 2]
    assert extract_main_text(rows.limit(0)).count() == 0
