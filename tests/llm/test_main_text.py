"""Main text of pages; all pages are made up for the test."""

import pytest

from wharfline.llm.main_text import BOILERPLATE_NAMES, DEFAULT, best_region, extract_main_text, learn_weights, main_text, page_texts

PROSE = "Some words of plain prose that go on for a while, with commas and more words after them. " * 3
LINKS = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(8))

PAGES = {
    "marked article": (
        f"<nav><ul>{LINKS}</ul></nav><article><h1>Title</h1><p>Short.<p>One &amp; two&nbsp;three<br>four</p></article><footer>(c)</footer>",
        "Title\nShort.\nOne & two three four",
    ),
    "boilerplate within the article": (
        "<main><article><header><h1>T</h1></header><p>First.</p><div class='ad'>Buy!</div><form>Mail? <input></form>"
        "<aside>See also</aside><p>Last.</p></article></main>",
        "T\nFirst.\nLast.",
    ),
    "no marks but prose": (
        f'<div id="x1"><ul>{LINKS}</ul></div><div id="x2"><h2>Title</h2><p>{PROSE}</p><p>Short.</p><ul><li>a</li><li>b</li></ul></div>'
        f'<div id="x3"><ul>{LINKS}</ul></div>',
        f"Title\n{PROSE.strip()}\nShort.\na\nb",
    ),
    "long comments": (f'<article><p>Brief.</p></article><section id="comments"><article class="comment">{PROSE * 9}</article></section>', "Brief."),
    "cookie notice and sidebar": (f'<body class="has-sidebar"><div class="cookie-notice">{PROSE * 5}</div><p>{PROSE}</p><div class="sidebar">{PROSE}</div>', PROSE.strip()),
    "script with markup": ('<article><p>a</p><script>if (a<b) "</p></article>"</script><style>p{}</style><!-- <p>no</p> --><p>b &lt;i&gt;</p></article>', "a\nb <i>"),
    "inline tags": ("<article><p>un<b>believ</b>able <i>x</i>\n\n y</p><pre>k\n  l</pre></article>", "unbelievable x y\nk l"),
    "table": ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\nb\nc"),
    "open tags": ("<article><p><b>One<br><p>Two<ul><li>x<li>y", "One\nTwo\nx\ny"),
    "quotes in tags": ("""<article><p title="a > b" class=x>One</p><p title='">'>Two < three</p></article>""", "One\nTwo < three"),
    "plain text": ("just text", "just text"),
    "menu only": (f"<nav>{LINKS}</nav>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("html, text", PAGES.values(), ids=PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_best_region_equals_brute_force():
    import random

    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 12))]
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        start, end = best_region(scores)
        assert sum(scores[start:end]) == max([0, *sums])


def test_time_grows_with_length():
    """Pages that never close what they open take one pass all the same."""
    for piece in ("<!--", "<a ", "<script></scrip", '<a href="', "<p><b>", "&", "<"):
        main_text(piece * 30_000)


def test_weights_are_learned_from_marked_pages(spark):
    page = f'<div class="glossy">{PROSE}</div><article><div class="tale"><p>{PROSE * 3}</p></div></article>'
    pages = spark.createDataFrame([(i, page) for i in range(40)], "page_id long, html string")
    weights = learn_weights(pages)
    assert (weights.names["glossy"], weights.names["tale"]) == (-1, 1)
    unmarked = f'<div class="glossy">{PROSE * 4}</div><div class="tale">Brief.</div>'
    assert main_text(unmarked, weights) == "Brief." and main_text(unmarked) == f"{(PROSE * 4).strip()}"
    assert weights.names["nav"] == -1 and weights.tag_cost > 0
    assert learn_weights(pages.limit(0)) == DEFAULT and "nav" in BOILERPLATE_NAMES


def test_page_table(spark, tmp_path):
    rows = [(1, "u", PAGES["marked article"][0]), (1, "u", PAGES["marked article"][0]), (2, None, None), (None, "v", "<p>é" + "x y " * 400_000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted((r.page_id or 0, r.n_chars, r.text[:5]) for r in page_texts(spark, str(tmp_path)).collect())
    size = len(PAGES["marked article"][1])
    assert got == [(0, 1_600_000, "éx y "), (1, size, "Title"), (1, size, "Title"), (2, 0, "")]


def test_html_column_may_keep_its_name(spark):
    pages = spark.createDataFrame([("t", "<p>a b</p>", 3)], "text string, html string, n int")
    assert extract_main_text(pages, "html", DEFAULT, "html").collect()[0].asDict() == {"text": "t", "n": 3, "html": "a b"}
