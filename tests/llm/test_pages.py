"""Page wrappers on small made-up pages of two templates."""

from __future__ import annotations

import time

from zonecast.llm import page_wrappers as pages


def article(i, paragraphs):
    body = "".join(f"<p>Text {i}.{j} &amp; more<br>line" for j in range(paragraphs))
    return (
        f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu</ul></nav>"
        f"<div class='cookie-notice'>We store</div><article><h1>Title {i}</h1>{body}"
        f"<div id=comments><p>Nice</div></article><footer>&copy; us</footer>"
    )


def plain(i):
    return f"<body><div class=top>Top {i}</div><div class=text><p>A {'long ' * 40}{i}</p><ul><li>x<li>y</ul></div></body>"


def test_main_text_of_two_hosts(spark):
    rows = [(i, f"http://One.example/{i}", article(i, 1 + i % 3), "h") for i in range(6)]
    rows += [(10 + i, f"https://two.example?x={i}", plain(i), "h") for i in range(4)]
    rows += [(20, "http://one.example/none", None, "h"), (21, None, "", "h"), (22, None, "a < b", "h"), (0, *rows[0][1:])]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = pages.extract_main_text(table).collect()
    text = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert text[1] == "Title 1\n\nText 1.0 & more line\n\nText 1.1 & more line"
    assert text[12] == f"A {'long ' * 40}2\n\nx\n\ny"
    assert (text[20], text[21], text[22]) == ("", "", "a < b")
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_class_words_do_not_hide_the_article(spark):
    text = "word " * 60
    page = {
        "body": "<body class='no-sidebar'><div class=ad>Buy</div><p>{}</p></body>",
        "article": "<body><article class='has-comments'><p>{}</p><div id=comments>Nice</div></article></body>",
        "div": "<body><div class=top>Top</div><div class='post with-sidebar'><p>{}</p><div class=share>Send</div></div></body>",
        "inner": "<body><div>{0}</div><main><div class='text social'><p>{0}{0}</p></div><div class=related>More</div></main></body>",
    }
    rows = [(i, f"http://{h}.example/{i}", p.format(f"{text}{i} ")) for h, p in page.items() for i in range(3)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    for r in found:
        own = f"{text}{r['page_id']}"
        assert r["text"] == (f"{own} {own}" if "inner" in r["url"] else own)


def test_headings_that_pages_share_stay(spark):
    page = "<body><article><h1>Title {0}</h1><p>{1}</p><h2>Ingredients</h2><p>End {0}</p></article></body>"
    rows = [(n + i, f"http://{n}.example/{i}", page.format(i, "story " * 9)) for n in (9, 100) for i in range(n)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 109 and all("\n\nIngredients\n\nEnd" in r["text"] for r in found)


def extracted(page):
    return "\n\n".join(pages.text_blocks(pages.parse(page), []))


def test_broken_pages_keep_their_text():
    assert extracted("<p title=don't>Hello one</p><p>second it's fine</p><p>third</p>") == "Hello one\n\nsecond it's fine\n\nthird"
    assert extracted("<p title=don't>Hello</p>") == "Hello"
    assert extracted("<p title = 'a > b' class=\"c>d\">Hello</p><br/>you") == "Hello\n\nyou"
    for tag in ("div", "b", "x-y"):
        deep = f"<body><p>before</p>{f'<{tag}>' * 100_000}inside{f'</{tag}>' * 100_000}<p>after</p></body>"
        assert extracted(deep) == "before\n\ninside\n\nafter"
    start = time.monotonic()
    for part in ("<a ", "<script ", "<!-", "<a b='", "</"):
        assert extracted("text" + part * (1_000_000 // len(part))).startswith("text")
    assert time.monotonic() - start < 30


def test_all_class_words_make_the_kind(spark):
    # One class word differs from page to page.
    page = "<body><div class='big box col row top'>{1}</div><div class='col container content flex main {0}'><p>Text {0}</p></div></body>"
    rows = [(i, f"http://one.example/{i}", page.format(w, "menu " * 30)) for i, w in enumerate(["x", "x", "y", "z"])]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {0: "Text x", 1: "Text x", 2: "Text y", 3: "Text z"}
    one, two = (pages.parse(f"<p class='a b c d {w}'>").children[0] for w in "ef")
    assert one.kind != two.kind


def test_wrapper_marks_optional_and_repeated_parts():
    one, two = (pages.page_wrapper(pages.parse(f"<body>{b}</body>")) for b in ("<h1>a</h1><p>b<p>c", "<p>d<table></table>"))
    body = pages.align(one, two)[4][0]
    assert [(kind, optional, repeated) for kind, optional, repeated, *_ in body[4]] == [
        ("h1", True, False),
        ("p", False, True),
        ("table", True, False),
    ]
