"""Main texts, web archives and url filters of made-up pages."""

from __future__ import annotations

import base64
import hashlib
import io
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.main_text import extract_main_text, main_text
from ledgerlake.llm.url_filters import UrlRule, judge_urls
from ledgerlake.llm.web_archive import read_archive, read_archives, write_archive, write_archives

PROSE = "A sentence of the article that goes on for a while, with commas and more words. " * 3


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>a < b<p>c &gt; d<script>var x = '</p>'</script>", "a < b\nc > d"),
        (
            f"<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{PROSE}<b>bold</b></p><p>End.</p></article>"
            f"<div class='comments'><p>{PROSE * 9}</p></div><footer>imprint</footer></body>",
            f"Title\n{PROSE}bold\nEnd.",
        ),
        (
            f"<div id='main'><section><p>{PROSE}</p></section><section><p>{PROSE}</p><form>mail <input></form></section></div>"
            "<div class='cookie-notice'>We use cookies</div><div id=sidebar>more</div>",
            f"{PROSE.strip()}\n{PROSE.strip()}",
        ),
        (f"<article><header><h1>Own title</h1></header><p>{PROSE}", f"Own title\n{PROSE.strip()}"),
        (f"<article><p>{PROSE}</p><a href='/cut", PROSE.strip()),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


MENU = "<div><ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(12)) + "</ul></div>"
ADVERT = "<div><a href='/buy'>Cheap shoes, today only</a><span>Buy</span></div>"
TEXT = f"<p>{PROSE}</p><p>{PROSE}<a href='/x'>more</a></p><p>End.</p>"
TEXT_LINES = f"{PROSE.strip()}\n{PROSE}more\nEnd."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<body>{MENU}<div><h1>Title</h1>{TEXT}</div>{ADVERT}{MENU}</body>", f"Title\n{TEXT_LINES}"),
        (f"<body><div>{MENU}<h1>Title</h1><div>{TEXT}</div>{ADVERT}<div>{TEXT}</div></div></body>", f"Title\n{TEXT_LINES}\n{TEXT_LINES}"),
        (f"<body>{MENU}<h1>Title</h1>{TEXT}{ADVERT}</body>", f"Title\n{TEXT_LINES}"),
        (f"<body>{MENU}<div>{PROSE}<br>{PROSE}</div>{ADVERT}</body>", f"{PROSE}{PROSE}".strip()),
        (f"<body>{MENU}<article>{TEXT}</article>{ADVERT}<article>{TEXT}</article></body>", f"{TEXT_LINES}\n{TEXT_LINES}"),
    ],
)
def test_menus_and_adverts_without_telling_names_are_left_out(page, text):
    assert main_text(page) == text.replace("  ", " ")


LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Reference number {i}</a></li>" for i in range(3)) + "</ul>"
LINK_LINES = "\n".join(f"Reference number {i}" for i in range(3))


@pytest.mark.parametrize(
    "page",
    [
        f"<body>{MENU}<form action='/'><h1>Title</h1>{TEXT}</form>{ADVERT}</body>",
        f"<body>{MENU}<form><article><h1>Title</h1>{TEXT}</article></form></body>",
        f"<body>{MENU}<div class='topic-social'><article><h1>Title</h1>{TEXT}</article></div></body>",
        f"<body>{MENU}<div class='post ad-free'><h1>Title</h1>{TEXT}</div><div><a href='/'>Some other words.</a></div></body>",
        f"<body><div class='comments-open'><h1>Title</h1>{TEXT}<div class=comments><p>{PROSE * 2}</p></div></div></body>",
        f"<body><main>{MENU}<h1>Title</h1>{TEXT}{ADVERT}</main></body>",
        f"<body><main>{MENU}<div><h1>Title</h1>{TEXT}</div>{ADVERT}</main></body>",
        f"<body><article><h1>Title</h1>{TEXT}{LINKS}</article></body>",
    ],
)
def test_names_and_tags_are_only_hints(page):
    assert main_text(page) == f"Title\n{TEXT_LINES}".replace("  ", " ")


@pytest.mark.parametrize("tag", ["article", "div"])
def test_linked_references_between_paragraphs_stay(tag):
    page = f"<body>{MENU}<{tag}><p>{PROSE}</p>{LINKS}<p>{PROSE}</p></{tag}></body>"
    assert main_text(page) == f"{PROSE.strip()}\n{LINK_LINES}\n{PROSE.strip()}"


def test_main_text_of_deep_and_broken_markup():
    assert main_text("<div>" * 3000 + "deep" + "</span>" * 3000) == "deep"


def test_main_texts_of_a_table(spark):
    rows = [(1, "u", "<p>one</p>", 3), (2, None, None, 3), (2, None, None, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    assert sorted(map(tuple, extract_main_text(pages).fillna("").collect())) == [(1, "u", "one", 3), (2, "", "", 0), (2, "", "", 0)]
    assert extract_main_text(pages.where("false")).count() == 0


def test_archive_round_trip():
    records = [f"record {i} with a common tail {'x' * (i % 50)}".encode() for i in range(2000)] + [b"", b"y" * 3_000_000]
    for some in (records, records[:1], [b""]):
        file = io.BytesIO()
        write_archive(file, iter(some))
        file.seek(0)
        assert list(read_archive(file)) == some


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_archived_pages(spark, tmp_path, least_bytes):
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/", None), (4, "u\nv", ""), (5, "http://c/", "é" * 70_000)]
    rows += [(100 + i, f"http://d/{i}", "copies") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tmp_path.as_uri()
    paths = [r.path for r in write_archives(pages, folder, least_bytes=least_bytes).collect()]
    got = {r.page_id: r for r in read_archives(spark, folder, paths).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        last = max(i for i, _, other in rows if (other or "") == (html or ""))
        refers_to = last if last != page_id and len(payload) >= least_bytes else None
        record = got[page_id]
        assert record.refers_to == refers_to
        assert record.record_type == ("revisit" if refers_to else "response")
        assert record.payload == (b"" if refers_to else payload) and record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_no_pages_make_no_archive(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_archives(none, tmp_path.as_uri()).count() == 0
    assert read_archives(spark, tmp_path.as_uri(), []).count() == 0


def test_url_rules_and_templates(spark):
    rules = [UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow")]
    urls = [
        ("http://WWW.Example.NET/en/1?q#f", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/de/1", "example.net", "/de/1", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("https://x.net", "x.net", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
    ]
    urls += [(f"http://shop.org/casino/{i}", "shop.org", f"/casino/{i}", None, "block") for i in range(30)]
    urls += [(f"http://shop.org/garden/{i}", "shop.org", f"/garden/{i}", None, "allow") for i in range(30)]
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls)}
    assert judge_urls(pages.where("false"), rules).count() == 0


def plain_verdicts(urls: list[tuple[str, str, bool | None]]) -> dict[tuple[str, str], str]:
    """Verdicts by templates for (host, path, unwanted), in plain Python."""
    seen = Counter((h, at, s) for h, p, _ in urls for at, s in enumerate(filter(None, p.split("/"))))
    siblings = Counter((h, at) for h, at, _ in seen)

    def template(h: str, p: str) -> tuple:
        n = lambda at, s: seen[h, at, s]
        fixed = lambda at, s: n(at, s) >= 3 and n(at, s) ** 2 > siblings[h, at]
        return tuple(s if fixed(at, s) else None for at, s in enumerate(filter(None, p.split("/"))))

    def branch(t: tuple) -> tuple:
        last = max((at for at, s in enumerate(t) if s is not None), default=-1)
        return tuple(None if at == last else s for at, s in enumerate(t))

    counts: dict = defaultdict(lambda: [0, 0])
    for h, p, bad in urls:
        if bad is not None:
            t = template(h, p)
            for key in (("leaf", h, t), ("branch", h, branch(t)), "all"):
                counts[key][0] += 1
                counts[key][1] += bad
    share = lambda key: counts[key][1] / counts[key][0] if counts[key][0] else 0.0
    purity = lambda key: (counts[key][1] + share("all")) / (counts[key][0] + 1)
    verdicts = {}
    for h, p, _ in urls:
        t = template(h, p)
        leaf, around = ("leaf", h, t), ("branch", h, branch(t))
        error = (share(around) * (1 - share(around)) / counts[leaf][0]) ** 0.5 if counts[leaf][0] else 0
        alone = counts[leaf][0] and abs(share(leaf) - share(around)) > 2 * error
        verdicts[h, p] = "block" if purity(leaf if alone else around) >= 0.75 else "allow"
    return verdicts


@pytest.mark.parametrize("size", [300, 20_000])
def test_verdicts_by_templates_equal_a_plain_search(spark, size):
    draw = random.Random(size)
    urls = [("one.org", f"/casino/{i}", True) for i in range(size // 100)]  # a section of one percent
    urls += [("one.org", f"/{draw.choice(['news', 'shop', 'a/b', 'x'])}/{i}", draw.choice([False, None])) for i in range(size)]
    urls += [("two.org", f"/{draw.randrange(40)}/{draw.choice('abc')}/{draw.randrange(9)}", draw.random() < 0.8) for _ in range(500)]
    urls += [("two.org", "", True), ("two.org", "/", None), ("", "", None)] * 2
    rows = [(i, f"http://{h}{p}" if h else None, bad) for i, (h, p, bad) in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    got = {(r.host, r.path): r.verdict for r in judge_urls(pages, [], F.col("bad")).collect()}
    assert got == plain_verdicts(urls)
    assert all(verdict == ("block" if path.startswith("/casino/") else "allow") for (host, path), verdict in got.items() if host == "one.org")
