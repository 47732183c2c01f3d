"""Pages, archived captures and embeddings. All rows are made up for the tests."""

import numpy as np
import pytest

from docfill.llm import embeddings
from docfill.llm.articles import main_text
from docfill.llm.revisits import canonical_url, resolve_revisits

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a>Menu, of things.</a></nav>
<div class="cookie-notice">We use cookies, lots of them. Agree?</div>
<div id="wrap"><article><header><h1>A &amp; B</h1></header><p>First long  paragraph, with words. And more of them, here.
<p>Second <b>bold</b> one.<br>Next line.</p><ul><li>One<li>Two</ul><div class="ad">Buy this, now.</div>
<section class="comments"><p>Great article, thanks a lot. I liked it, really.</p></section></article>
<aside><p>Related, also long. With punctuation, too.</p></aside></div><form>Mail <input></form><footer>&copy; X</footer>"""


def test_main_text_is_the_article():
    assert main_text(PAGE) == ("A & B\nFirst long paragraph, with words. And more of them, here.\n"
                               "Second bold one. Next line.\nOne\nTwo")


def test_main_text_of_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> </p><!-- x") == ""
    assert main_text("<p>One</p><div cla") == "One"
    assert main_text("just text &lt;3") == "just text <3"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_comment_signs_in_scripts_are_no_comments():
    script = '<script>if (s.indexOf("<!--") >= 0) run()</script>'
    assert main_text(f"<html><head>{script}</head><body><p>The text, whole.</p></body></html>") == "The text, whole."
    assert main_text(f"<p>The text, whole.</p>{script}<!-- cut <p>off") == "The text, whole."


def test_heading_outside_the_text_and_menus_of_any_name():
    text = "<p>Some long text, and more. Much more.</p><p><a>A link</a></p><p>Another one, too, here; really.</p>"
    expected = "Title\nSome long text, and more. Much more.\nA link\nAnother one, too, here; really."
    assert main_text(f'<div><h1>Title</h1><div class="text">{text}</div></div>') == expected
    menu = '<div class="x1"><a>Home</a> | <a>News</a></div><ul><li><a>Sports</a><li><a>Arts</a></ul>'
    assert main_text(f"<body>{menu}<h1>Title</h1>{text}<div><a>Imprint</a> <a>Terms</a></div></body>") == expected
    assert main_text(f'<article><h1>Title</h1>{text.replace("<p>", '<p class="related-work">', 1)}</article>') == expected


def test_deeply_nested_pages():
    assert main_text("<div>" * 100_000 + "<p>One, two.</p>" + "</div></b>" * 100_000) == "One, two."
    assert main_text("<li>a<div>" * 20_000) == "\n".join("a" * 20_000)


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">{}</div>', '<div class="post comments-open">{}</div>', "<form>{}</form>"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
def test_marks_around_the_article_do_not_remove_it(wrapper, article):
    text = "<h1>Title</h1><p>A first paragraph, with words. And more of them.</p><p>A second one, as long, with words.</p>"
    comments = '<div class="comments">' + "<p>I read this, and I liked it, as ever.</p>" * 9 + "</div>"
    page = '<div class="sidebar">Links</div>' + article.format(text) + comments
    assert main_text(f"<body>{wrapper.format(page)}<footer>Imprint</footer></body>") == (
        "Title\nA first paragraph, with words. And more of them.\nA second one, as long, with words.")


def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 60)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [centres[i % 12] + rng.normal(size=16) * (0.05 + 0.3 * (i % 7 == 0)) for i in range(300)]
    rows += rows[:5] + [2.5 * r for r in rows[5:9]] + [rng.normal(size=16) for _ in range(100)]
    table = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0])]
    found = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([min(label[i], label[linked[i]].min(initial=label[i])) for i in range(len(rows))])
    assert [found[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_canonical_urls(spark):
    same = ["http://WWW.a.org:80/x?b=2&a=1#f", "https://a.org/x?a=1&utm_source=q&b=2", "https://u@a.org:443/x?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in [*same, "http://a.org"]], "url string")
    assert [r[0] for r in rows.select(canonical_url(rows["url"])).collect()] == ["a.org/x?a=1&b=2"] * 3 + ["a.org/"]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = []
    for n in range(400):  # one page with a long history, in several slices
        full = n % 10 == 0
        headers = {"etag": f'"{n // 10}"', "content-type": "text/html"} if full else {
            "etag": f'W/"{n // 10}"' if n % 10 != 9 else '"new"', "date": str(n), "content-length": "0"}
        rows.append((n, "http://a.org/x", f"2024-01-01 00:{n // 60:02}:{n % 60:02}", 200 if full else 304, headers,
                     f"body {n}" if full else None))
    rows += [(900, "http://b.org", "2024-01-01 00:00:00", 304, None, None), (901, None, "2024-01-01 00:00:00", 304, {}, None),
             (902, "http://a.org/x", None, 304, {}, None)]
    records = spark.createDataFrame(
        rows, "record_id long, url string, captured string, status int, headers map<string,string>, body string")
    found = {r.record_id: r for r in resolve_revisits(records.withColumn("captured", records.captured.cast("timestamp"))).collect()}
    assert len(found) == sum(r[3] == 304 for r in rows)
    for n in range(400):
        if n % 10:
            row = found[n]
            assert row.response_id == n // 10 * 10
            assert row.outcome == ("changed" if n % 10 == 9 else "resolved")
            assert row.body == (None if n % 10 == 9 else f"body {n // 10 * 10}")
            if row.headers:
                assert row.headers == {"etag": f'W/"{n // 10}"', "content-type": "text/html", "date": str(n)}
    assert {found[i].outcome for i in (900, 901, 902)} == {"missing"}
