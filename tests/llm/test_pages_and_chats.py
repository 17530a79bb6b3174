"""URL filters, web archives, main texts and chat formatting on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import math
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from probewise.llm import chat, maincontent, urls, warc

RULES = [urls.UrlRule("block", "net/"), urls.UrlRule("allow", "a.net/en/"), urls.UrlRule("block", "b.com/x")]


def test_host_and_path(spark):
    cases = {
        None: ("", ""), "no scheme": ("", ""), "http://A.Net": ("a.net", ""), "x://H?q/p": ("h", ""), "s://É.com/P/q?x#y": ("É.com", "/P/q"),
        "a://b://c": ("b:", "//c"), "://": ("", ""), "http://h#f/p": ("h", ""),
    }
    frame = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = urls.host_and_path(frame["url"])
    assert {r.url: (r.host, r.path) for r in frame.select("url", host.alias("host"), path.alias("path")).collect()} == cases


def test_verdicts(spark, scratch):
    """Casino pages under /win are labelled bad, everything else is good."""
    pages = [(i, f"http://s{i % 7}.org/{('win', 'news')[i % 2]}/{('casino', 'town')[i // 2 % 2]}/{i}", "x") for i in range(400)]
    labels = [(i, i % 2 == 0 and i // 2 % 2 == 0) for i in range(300)]
    more = [(1000, "http://www.a.net/en/p", ""), (1001, "http://a.net/de", ""), (1002, "http://xa.net", ""), (1003, None, ""), (1004, "http://b.com/xy", "")]
    frame = spark.createDataFrame(pages + more, "page_id long, url string, token string")
    found = {r.page_id: r for r in urls.judge_urls(spark, frame, spark.createDataFrame(labels, "id long, bad boolean"), RULES, scratch).collect()}
    assert len(found) == 405
    assert all((found[i].verdict == "block") == (i % 2 == 0 and i // 2 % 2 == 0) for i in range(400))
    assert [(found[i].rule, found[i].verdict) for i in range(1000, 1005)] == [("a.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), ("b.com/x", "block")]


def test_tokens_seen_together_block_alone(spark, scratch):
    pages = [(i, f"http://s.org/{('cheap/pills', 'news')[i % 2]}/{i}") for i in range(100)]
    more = [(100, "http://s.org/pills"), (101, "http://s.org/cheap"), (102, "http://s.org/town")]
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(100)], "id long, bad boolean")
    found = urls.judge_urls(spark, spark.createDataFrame(pages + more, "page_id long, url string"), labels, RULES, scratch)
    assert {r.page_id: r.verdict for r in found.filter("page_id >= 100").collect()} == {100: "block", 101: "block", 102: "allow"}


def test_rare_bad_hosts_block_among_many_urls(spark):
    rows = [(i, f"http://spam.org/{i}" if i < 20 else f"http://good.org/{i}", i < 20) for i in range(6000)]
    found = urls.mine_rules(spark.createDataFrame(rows, "id long, url string, bad boolean")).collect()
    assert [(r.tokens, r.confidence) for r in found] == [([["spam"]], 1.0)]


def test_mined_rules_match_all_combinations(spark):
    rng = random.Random(4)
    table = []
    for i in range(600):
        tokens = [t for t in "abcde" if rng.random() < 0.5]
        table.append((i, "/".join(tokens), {"a", "b"} <= set(tokens) and rng.random() < 0.9 or rng.random() < 0.2))
    own = [(frozenset(u.split("/")) - {""}, bad) for _, u, bad in table]
    least = max(20, math.ceil(0.05 * sum(bad for _, bad in own)))
    found = {}
    for n in range(1, 6):
        for combination in map(frozenset, itertools.combinations("abcde", n)):
            seen = [bad for tokens, bad in own if combination <= tokens]
            if sum(seen) >= (least if n > 1 else 20) and sum(seen) >= 0.6 * len(seen) and not any(f < combination for f in found):
                found[combination] = sum(seen) / len(seen)
    mined = urls.mine_rules(spark.createDataFrame(table, "id long, url string, bad boolean"), min_share=0.05).collect()
    assert {frozenset(t for (t,) in r.tokens): r.confidence for r in mined} == pytest.approx(found)
    assert frozenset("ab") in found


def test_shared_tokens_do_not_hold_up_mining(spark):
    """Of 15 tokens that all URLs share, each URL lacks one or two."""
    shared = F.filter(F.transform(F.sequence(F.lit(0), F.lit(14)), lambda i: F.when((F.col("id") % 17 != i) & (F.col("id") % 19 != i), F.concat(F.lit("t"), i))), lambda t: t.isNotNull())
    frame = spark.range(100_000).select("id", F.array_join(shared, "/").alias("url"), (F.col("id") % 10 == 0).alias("bad"))
    begin = time.perf_counter()
    assert urls.mine_rules(frame).count() == 0
    assert time.perf_counter() - begin < 60


def test_no_labels_allow(spark, scratch):
    frame = spark.createDataFrame([(1, "http://c.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "id long, bad boolean")
    assert [r.verdict for r in urls.judge_urls(spark, frame, none, RULES, scratch).collect()] == ["allow"]
    assert urls.judge_urls(spark, frame.limit(0), none, RULES, f"{scratch}-none").count() == 0


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>" * 40
    pages = [(1, "http://a/ü\r\nX: y", long), (2, None, None), (3, "b", ""), (4, "c", long), (5, "d", "short"), (6, "e", "short"), (7, "f", "\r\n\r\nWARC/1.1\r\n" * 20), (8, "g", "x" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(spark, frame, scratch)
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {4}
    assert found[4].refers_to == 1 and found[4].payload is None
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload in (payload, None)
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert [r.page_id for r in warc.read_records(index.filter("page_id = 7")).collect()] == [7]
    assert warc.read_records(warc.write_archives(spark, frame.limit(0), f"{scratch}-none")).count() == 0


def test_repeated_pages_and_ids(spark, scratch):
    """Revisits against a plain search, with repeated rows, ids that have two payloads, and pages without an id."""
    rng = random.Random(2)
    pages = [(rng.choice([None, *range(60)]), f"u{i}", rng.choice("abcdefgh") * rng.choice([5, 99, 100, 300])) for i in range(200)]
    frame = spark.createDataFrame(pages + pages[:9], "page_id long, url string, html string").repartition(4)
    found = warc.read_records(warc.write_archives(spark, frame, scratch)).collect()
    expected = []
    for page_id, url, html in pages + pages[:9]:
        first = min((p for p, _, h in pages if h == html and p is not None), default=None)
        again = len(html) >= 100 and page_id is not None and first < page_id
        expected.append((page_id, url, "revisit" if again else "response", first if again else None, len(html), hashlib.sha256(html.encode()).hexdigest()))
    assert Counter((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found) == Counter(expected)
    names = {r.record_id for r in found if r.record_type == "response"}
    assert all(r.refers_to_record in names for r in found if r.record_type == "revisit")


# An archive as another program might write it, made up for the test.
FOREIGN = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Record-ID: <urn:uuid:a>\r\nContent-Length: 9\r\n\r\nby: hand\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: <http://a.org/\r\n x>\r\nWARC-Payload-Digest: sha1:ABC\r\nWARC-Record-ID: <urn:uuid:b>\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 200021\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi" + b"\r\n" * 100_000 + b"\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:uuid:b>\r\nWARC-Record-ID: <urn:uuid:c>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def test_archives_from_elsewhere(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, FOREIGN)) + gzip.compress(FOREIGN[1])[:-50])
    (tmp_path / "b.warc").write_bytes(b"".join(FOREIGN) + FOREIGN[1][:-50])
    (tmp_path / "c.warc").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("no archive")
    index = warc.index_archives(spark, str(tmp_path))
    rows = [("warcinfo", "urn:uuid:a", None, None), ("response", "urn:uuid:b", "http://a.org/ x", "sha1:ABC"), ("revisit", "urn:uuid:c", None, None)]
    assert Counter(tuple(r) for r in index.select("record_type", "record_id", "url", "digest").collect()) == Counter(rows * 2)
    for found in (warc.read_records(index.filter(F.col("file").endswith(end))).collect() for end in (".gz", "b.warc")):
        by_id = {r.record_id[-1]: r for r in found}
        assert (by_id["a"].payload, by_id["a"].date) == (b"by: hand\n", "2020-01-02T03:04:05Z")
        assert by_id["b"].payload == b"hi" + b"\r\n" * 100_000
        assert (by_id["c"].payload, by_id["c"].refers_to_record, by_id["c"].refers_to) == (None, "urn:uuid:b", None)
        assert len(found) == 3


def test_own_archives_are_indexed_again(spark, scratch):
    frame = spark.createDataFrame([(i, f"u{i % 5}", f"<p>{i % 4}</p>" * 30) for i in range(50)] + [(None, None, None)], "page_id long, url string, html string")
    index = warc.write_archives(spark, frame, scratch)
    assert Counter(tuple(r)[1:5] for r in warc.index_archives(spark, scratch).collect()) == Counter(tuple(r)[1:5] for r in index.collect())


ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body class="post"><header>Site</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 line<br>goes on.<p>Ok.<div class="ad">Buy this now, it is very good and very cheap today.</div>
<ul><li>one<li>two</ul><script>var a = "<p>no</p>";</script><form><input>Mail</form></article>
<section id="comments"><p>I liked this long text a lot, thanks for writing all of it down.</p></section><footer>&copy;</footer>"""


def test_article_without_the_rest():
    assert maincontent.main_text(ARTICLE) == "A & B\nFirst bold line goes on.\nOk.\none\ntwo"


def test_text_decides_without_telling_elements():
    long = "This is a sentence of the story that goes on for quite a while, as stories do. " * 3
    page = f"<div><a href=a>Home</a></div><div><a href=b>News</a></div><div>{long}</div><div>So it is.</div><div>{long}</div><div><a href=c>More</a></div><div><a href=d>Top</a></div>"
    assert maincontent.main_text(page) == f"{long.strip()}\nSo it is.\n{long.strip()}"


@pytest.mark.parametrize("page", [None, "", " ", "<", "<p", "<!--", "<a href='x", "</p></p>", "<script>", "&#0;&#xffffffff;", "<p>" * 3000, '<a b="' * 2000])
def test_broken_pages(page):
    assert isinstance(maincontent.main_text(page), str)


STORY = "This is a sentence of the story that goes on for quite a while, as stories do."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f'<div data-id="share" title="id=ad"><p>{STORY}</p><p>{STORY}</p></div>', f"{STORY}\n{STORY}"),
        (f'<div class="main no-sidebar"><p>{STORY}</p></div><nav><a href=a>Home</a></nav>', STORY),
        (f"<form><nav><a href=a>Home</a></nav><div><p>{STORY}</p><p>{STORY}</p></div></form>", f"{STORY}\n{STORY}"),
        (f'<article><p>{STORY}</p></article><section id="comments"><article><p>{STORY} Not so!</p></article></section>', STORY),
        (f"<header>Our site</header><article><header><h1>Title</h1><p>By A. Writer</p></header><p>{STORY}</p></article>", f"Title\n{STORY}"),
        (f'<div class="ad">{STORY}</div><article><p>Ok.</p></article>', "Ok."),
    ],
)
def test_names_are_read_with_care(page, expected):
    assert maincontent.main_text(page) == expected


def test_deep_pages_take_no_longer_than_long_ones():
    begin = time.perf_counter()
    assert maincontent.main_text("<div><span>" * 80_000 + STORY + "</b></span>" * 1000) == STORY
    assert time.perf_counter() - begin < 20


def test_labels_cost_least():
    rng = random.Random(7)
    for _ in range(200):
        n = rng.randint(1, 8)
        gains = [rng.randint(-300, 300) / 100 for _ in range(n)]
        ties = [(a, b, rng.randint(0, 200) / 100) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(labels, gains=gains, ties=ties):
            return sum(w for a, b, w in ties if labels[a] != labels[b]) - sum(g for g, content in zip(gains, labels, strict=True) if content)

        assert cost(maincontent.cheapest_labels(gains, ties)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_chats_round_trip(spark):
    """The turns are made up; some hold control strings on purpose."""
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nno"),
        (2, 1, "assistant", "\\"), (2, 0, "user", "<\\|\\\\<|"), (2, 2, "user", None),
        (3, 0, None, ""), (3, 0, "us\n\\/er", "\n"), (3, None, "assistant", "<"), (3, None, "assistant", "<"), (4, 0, "user", "x" * 300_000),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    assert {i: r.valid for i, r in found.items()} == {1: True, 2: False, 3: False, 4: False}
    for conv in found:
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv)
        learnt = "".join(x for _, r, x in own if r == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{x}\n" for _, r, x in own), learnt)]
        assert (found[conv].n_turns, found[conv].turns_sha256, found[conv].loss_chars, found[conv].loss_sha256) == (len(own), digests[0], len(learnt), digests[1])
    assert chat.conversation_digests(frame.limit(0)).count() == 0
