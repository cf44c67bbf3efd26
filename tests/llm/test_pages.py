"""Operators on web pages."""

from __future__ import annotations

import hashlib

from sluice.llm import html_text, url_rules, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="nav">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><script>var t="</p>";</script>
<article><h1>Caf&eacute;  news</h1><p>First <b>para</b>graph<br>goes on &lt;here&gt;.<p>Second one.
<div class="share">Share this</div><section id="comments"><p>Reader says hi</p></section></article>
<aside>More</aside><div class="cookie-notice">Cookies!</div><footer>&copy; x</footer></body></html>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "Café news\n\nFirst paragraph goes on <here>.\n\nSecond one."
    assert [html_text.main_text(x) for x in (None, "", "plain", "<", "<script>x")] == ["", "", "plain", "<", ""]


def test_empty_and_unclosed_elements_hide_no_text():
    pages = {
        '<p>a <svg class="i"/> b</p><p>c</p><svg><path/></svg><p>d</p>': "a b\n\nc\n\nd",
        "<p>a</p><button>x<p>b</p><button>y</button><p>c</p>": "a\n\nx\n\nb\n\nc",
        "<p>a</p><object data=x><p>b</p><noscript><p>c</p><select>": "a\n\nb\n\nc",
        "<p>a<svg><svg></svg>x</svg>b</p><script>'<svg>'</script><p>c</p><textarea>y<p>d": "ab\n\nc",
    }
    assert [html_text.main_text(page) for page in pages] == list(pages.values())


def test_class_names_that_only_mention_boilerplate_lose_no_article():
    story = "<h1>Tides</h1><p>The sea rises twice a day, and falls as often.</p><p>Few know why.</p>"
    want = "Tides\n\nThe sea rises twice a day, and falls as often.\n\nFew know why."
    menu, end = '<nav><a href="/">Home</a></nav>', "<footer>All rights reserved</footer>"
    pages = [
        f'<main class="with-sidebar">{story}</main><div class="sidebar-left">More</div>',
        f'<div class="site has-sidebar">{story}<div id="siteFooter">x</div></div>',
        f'<article class="post social-science category-search">{story}<div class="share-buttons">Share</div></article>',
        f'<div class="social-science">{story}</div><div class="cookie-bar">We use cookies</div>',
        story.replace("<h1>Tides</h1>", '<header class="entry-header"><h1>Tides</h1></header>'),
        story.replace("<h1>Tides</h1>", '<div class="article-header"><h1>Tides</h1></div>'),
        f'<main><article>{story}</article><ol class="comment-list"><li><article class="comment">I do!</article></ol></main>',
    ]
    assert [html_text.main_text(f"<body>{menu}{page}{end}</body>") for page in pages] == [want] * len(pages)
    assert html_text.main_text(f"<body>{menu}<p>Closed.</p>{end}</body>") == "Closed."


def test_the_cut_corrects_a_misleading_class_name():
    around = "The sea rises twice a day, and falls as often, which sailors have known for a very long time indeed. " * 2
    odd = '<p class="search-party">No boat.</p>'
    assert html_text.main_text(odd) == ""
    assert html_text.main_text(f"<p>{around}</p>{odd}<p>{around}</p>").split("\n\n")[1:2] == ["No boat."]


def test_minimum_cut_matches_all_labellings():
    import itertools
    import random

    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(2, 7)
        pull = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.6]

        def cost(kept, pull=pull, edges=edges):
            return sum(abs(t) for t, k in zip(pull, kept) if (t > 0) != k) + sum(c for a, b, c in edges if kept[a] != kept[b])

        best = min(cost(k) for k in itertools.product((False, True), repeat=n))
        assert abs(cost(html_text.minimum_cut(pull, edges)) - best) < 1e-6


def test_longest_url_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    urls = [None, "x", "http://ORG/a", "a://w.example.org/es/x?y", "http://example.org?/es/", "http://badexample.org/es/", "http://a.com/de/#z", "http://org.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules, ranges=5).collect()}
    none = (None, "allow")
    assert got == dict(enumerate([none, none, ("org/", "allow"), ("example.org/es/", "block"), none, ("org/", "allow"), ("com/de/", "block"), none]))


def test_archives_round_trip(spark, tmp_path):
    same = "<p>é" + "same " * 40
    html = [None, "", "short", "short", same, *(f"<p>page {i} {'text ' * i}" for i in range(40)), same, same]
    rows = [(i, None if i == 7 else f"http://a/{i}?é=1 2", h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    for i, url, text, _ in rows:
        data = (text or "").encode()
        again = i > 4 and text == same
        assert (got[i]["url"], got[i]["payload_bytes"], got[i]["payload_digest"]) == (url, len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 4) if again else ("response", None))
        assert got[i]["payload"] == (None if again else data)
