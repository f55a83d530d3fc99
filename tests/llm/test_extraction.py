import time

import pytest

from tidemark.llm.extraction import extract, extract_main_text, match, read_page

# Made-up pages of one site: the menu, the advert and the footer vary, the notes are always the same.
PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><style>p{{x:1}}</style><script>var a="</p>{n}";</script></head>
<body><ul class="nav-menu"><li><a href="/{n}">Go {n}</a></ul><div id="page-header">Our site {n}</div><!-- note {n} <p> -->
<div class=content><h2>Story {n}</h2><p>Caf&eacute; &amp; bar
  number <b>{n}</b>!<br>Next<p>More &lt;words&gt; {n}<p>Write to the editors.</div>
<div class="ad">Buy {n}</div><form><p>Your name {n}</form><section class="comments"><p>Nice, {n}</section>
<p>All rights kept.</p><footer>&copy; {n}</footer></body></html>"""


def story(n):
    return f"Story {n} Café & bar number {n}! Next More <words> {n}"


def test_varying_slots_are_kept_and_constant_ones_dropped():
    assert extract([PAGE.format(n=i) for i in range(8)]) == [story(i) for i in range(8)]


def test_copies_of_one_page_are_no_template():
    pages = [PAGE.format(n=1)] * 9 + [PAGE.format(n=i) for i in range(2, 7)]
    assert extract(pages)[0] == story(1) and extract([PAGE.format(n=1)] * 9)[0].startswith(story(1))


def test_near_copies_of_one_page_are_no_template():
    """Ten pages that differ only in a date keep all they share; with other pages the template still goes."""
    body = "".join(f"<p>Sentence {w} of the same long story.</p>" for w in ("one", "two", "three", "four"))
    page = lambda date, text: f"<div><p>All about boats</p><h2>{date}</h2>{text}</div>"
    copies = [page(f"May {i}", body) for i in range(10)]
    assert extract(copies)[3].startswith("All about boats May 3 Sentence one") and extract(copies)[3].endswith("long story.")
    others = [page(f"June {i}", f"<p>Story {i * 7} tells of {'x' * i} other things.</p>") for i in range(5)]
    mixed = extract(copies + others)
    assert mixed[3].startswith("May 3 Sentence one") and mixed[12].startswith("June 2 Story 14")


@pytest.mark.parametrize("name", ["content has-sidebar", "site-content no-sidebar", "elementor-widget-container", "search-and-content"])
@pytest.mark.parametrize("around", ["{}", "<article>{}</article>"])
def test_elements_around_the_article_stay(name, around):
    inner = f"<div class='{name}'><p>The whole story, told at length.</p><div class=sidebar>Links</div></div>"
    assert extract([around.format(inner)]) == ["The whole story, told at length."]


def test_long_comments_are_no_article():
    assert extract(["<p>Short story.</p><div class='post-comments'><p>" + "I say! " * 50 + "</div>"]) == ["Short story."]


@pytest.mark.parametrize("html", [
    "<b>" * 20_000 + "</i>" * 20_000 + "x", "<span>" * 20_000 + "<p>" * 20_000 + "x",
    "".join(f"<div id=a{chr(97 + i % 26)}{'b' * (i // 26)}>x</div>" for i in range(1_500))])
def test_broken_and_crowded_pages_take_moments(html):
    start = time.monotonic()
    extract([html, html.replace("id=a", "id=c")])
    assert time.monotonic() - start < 5


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain  text", "plain text"), ("<p>a<p>b<div>c", "a b c"), ("<b>a</b>b <i>c", "ab c"),
    ("<p>1 < 2 & 3 > 2</p>", "1 < 2 & 3 > 2"), ("<article><header><h1>H</h1></header><p>x</article><p>y", "H x"),
    ("<p>cut <foo", "cut"), ("<p>cut &am", "cut &am"), ("<script>x<p>never closed", ""), ("<p title='a>b'>q</p>", "q"),
    ("<div style='display:none'>no</div><p>yes", "yes"), ("</div></p><p>stray", "stray"), ("<td>a<td>b", "a b"),
    ("<nav>" * 300 + "m" + "</nav>" * 300 + "<p>deep", "deep"), ("<div>" * 5000 + "deeper", "deeper"), ("<p>" + "w " * 100_000, ("w " * 100_000).strip()),
    ("<div class=header>site</div><article class='post tag-ads'><div class=header>H</div>x</article><article class=comment>c", "H x"),
    ("<p>a\n\t b&nbsp;c</p>", "a b c"), ("<nav><p>menu</nav><p>text", "text")])
def test_single_odd_pages(html, text):
    assert extract([html]) == [text]


def brute(a, b):
    """The largest match, trying every way to pair the children."""
    if a[0] != b[0]:
        return 0

    def forests(x, y):
        if not x or not y:
            return 0
        return max(forests(x[1:], y), forests(x, y[1:]), forests(x[1:], y[1:]) + brute(x[0], y[0]))

    return 1 + forests(a[1], b[1])


def test_match_is_largest_and_keeps_labels():
    shapes = [read_page(h)[0].shape() for h in (
        "<div><p>a</div><ul><li>b</ul><div><h1>c</h1><p>d</div>", "<ul><li>b</ul><div><p>a<h1>c</h1><p>d</div><table><tr><td>x</table>",
        "<div><ul><li>b</ul><p>c</div><div><p>d</div>", "")]
    flat = lambda t: [t[0], *(n for c in t[1] for n in flat(c))]
    for a in shapes:
        for b in shapes:
            size, pairs = match(a, b)
            assert size == len(pairs) == brute(a, b)
            assert all(flat(a)[i] == flat(b)[j] for i, j in pairs)
            assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == size


def test_every_page_comes_back_once(spark):
    rows = [(i, f"http://Site.example/{i}", PAGE.format(n=i), "x") for i in range(40)]
    rows += [(100, None, "<p>no host</p>", "x"), (101, "not a url", None, "x"), (None, "http://other.example", "<p>no key</p>", "x"), rows[0]]
    df = spark.createDataFrame(rows, "id int, u string, h string, text string")
    out = {(r["id"], r["text"], r["n_chars"]) for r in extract_main_text(df, "id", "u", "h", wrapper_pages=15).collect()}
    texts = [(i, story(i)) for i in range(40)] + [(100, "no host"), (101, ""), (None, "no key")]
    assert out == {(i, t, len(t)) for i, t in texts}
    assert extract_main_text(df, "id", "u", "h").count() == 44 and extract_main_text(df.limit(0), "id", "u", "h").count() == 0
