"""Operators that look at one row at a time.  All texts, keys and numbers are made up for the tests."""

import random
import re
import time

import pytest

from cleanframe.llm import decontaminate, html_text, packing, personal_data, secret_scan, warc

EMPTY = "doc_id long, text string, kind string, spans string"


def test_secrets(spark):
    key = "Zx81kQp9LmW72bTr5Yh3VnA0"
    rows = [(1, f"key {key} and API_KEY: abcdef"), (2, None), (3, ""), (4, "token = 'abc'"),
            (5, "é " + "0a" * 12), (5, "é " + "0a" * 12), (None, "id 123e4567-e89b-12d3-a456-426614174000")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [secret_scan.spans_text(secret_scan.find_secrets("text")).alias("s")]
    assert [r.s for r in docs.select(*found).collect()] == [
        "entropy:4:28,assign:33:48", "", "", "", "hex:2:26", "hex:2:26", ""]
    assert [r.text for r in secret_scan.redact_secrets(docs).collect()][:5] == [
        "key [SECRET] and [SECRET]", None, "", "token = 'abc'", "é [SECRET]"]
    assert secret_scan.redact_secrets(spark.createDataFrame([], EMPTY)).columns == [
        "doc_id", "text", "kind", "spans"]


@pytest.mark.parametrize("key", [
    "q7x2mz9k4vt8w1hb6rj3c5np0d", "MZXW6YTB7QK2RD5HVJ3N4GPA", "wJalrXUtn3FEMI/K7MDENG/bPxRfiCYq8Zk2"])
def test_random_strings_of_every_class(key):
    allowed = re.compile("|".join(secret_scan.ALLOWED))
    assert secret_scan.secret_spans(f"use {key} here", allowed) == [("entropy", 4, 4 + len(key))]
    for harmless in ("usr/local/Lib/python3/dist-packages/numpy", "internationalisation"):
        assert secret_scan.secret_spans(harmless, allowed) == []


def test_key_after_a_prefix():
    found = secret_scan.secret_spans("svc_live_q7x2mz9k4vt8w1hb6rj3c5np0d", re.compile("(?!)"))
    assert found == [("entropy", 9, 35)]


def test_window_entropy_matches_a_full_count():
    import math
    random.seed(3)
    text = "".join(random.choice("abcdefgh0123") for _ in range(200))
    for least in (2.5, 3.0, 3.2):
        hits = []
        for i in range(len(text) - secret_scan.WINDOW + 1):
            part = text[i:i + secret_scan.WINDOW]
            shares = [part.count(c) / len(part) for c in set(part)]
            if -sum(p * math.log2(p) for p in shares) >= least + 1e-12:
                hits.append(i)
        want = (hits[0], hits[-1] + secret_scan.WINDOW) if hits else None
        assert secret_scan.random_part(text, least) == want


def test_main_text(spark):
    page = ("<title>t</title><nav><ul><li>Home</ul></nav><article><h1>Head &amp; more</h1>"
            "<p>One<br>two, <b>three.<p>Is.</article><footer>f</footer>")
    plain = ("<body><div class=menu>Home</div><div id=x><h2>Head</h2><p>A long text, with marks, "
             "and more of it.</p><p>Short.</p></div><div class='post-comments'><p>Nice!</p></div>")
    docs = spark.createDataFrame([(page,), (plain,), (None,), ("",), ("<script>x</script>",)],
                                 "html string")
    assert [r.t for r in docs.select(html_text.extract_main_text("html").alias("t")).collect()] == [
        "Head & more\n\nOne two, three.\n\nIs.",
        "Head\n\nA long text, with marks, and more of it.\n\nShort.", "", "", ""]


@pytest.mark.parametrize("page", ["<div>some text, here", "<li><h2>a", "</p></x><main>"])
def test_time_to_read_a_page_grows_with_its_length(page):
    def seconds(n: int) -> float:
        start = time.process_time()
        html_text.main_text(page * n)
        return time.process_time() - start

    assert min(seconds(16_000) for _ in range(3)) < 8 * min(seconds(4_000) for _ in range(3))


def test_time_to_find_secrets_grows_with_the_text():
    def seconds(n: int) -> float:
        text = f"{'0a' * 16} {'Zx81kQp9LmW72bTr5Yh3VnA0'} " * n
        start = time.process_time()
        found = secret_scan.secret_spans(text, re.compile("(?!)"))
        assert len(found) == 2 * n
        secret_scan.redacted(text, [span[1:] for span in found], "*")
        return time.process_time() - start

    assert min(seconds(8_000) for _ in range(3)) < 8 * min(seconds(2_000) for _ in range(3))


def test_article_element_is_no_substitute_for_the_ratios():
    long = ["The river rose in spring, and the mill stood still for weeks, as it had before.",
            "In May the wheel turned again, slowly at first, then as it always had, day and night."]
    inside = (f"<main><h1>The mill</h1><p>{long[0]}</p><div>Buy boots now</div><p>{long[1]}</p><ul><li>"
              "Bran</ul><ul class=x><li><a href=a>Ten best mills</a><li><a href=b>Boots</a></ul></main>")
    assert html_text.main_text(inside).split("\n\n") == ["The mill", *long, "Bran"]
    outside = f"<article><p>A note.</p></article><div><p>{long[0]}</p><p>{long[1]}</p></div>"
    assert html_text.main_text(outside).split("\n\n") == ["A note.", *long]


def test_personal_data(spark):
    rows = [(1, "é a.b@c-d.org_x@e.fr, 10.0.0.256 and 10.0.0.1"), (2, "4111 1111 1111 1111 or 4111111111111112"),
            (3, "+1 (555) 010-9999"), (4, None), (5, ""), (5, ""), (None, "x" * 50_000)]
    docs = spark.createDataFrame([(*r, "k", "s") for r in rows], EMPTY)
    found = personal_data.find_personal_data(docs, ["doc_id"])
    spans = {r.doc_id: r.s for r in found.select(
        "doc_id", personal_data.spans_text(found["strict"]).alias("s")).collect()}
    assert spans == {1: "email:2:13,email:13:20,ip:37:45", 2: "card:0:19", 3: "phone:0:17",
                     4: "", 5: "", None: ""}
    assert found.count() == len(rows)
    assert personal_data.find_personal_data(docs.limit(0), ["doc_id"]).count() == 0


def test_look_alikes_of_personal_data(spark):
    rows = [(i, f"so +1 (555) 010-{1000 + i} or name{i}@example.com, 10.0.0.{i} it was") for i in range(60)]
    rows += [(100, "phone (555) 010-9999"), (101, "e-mail name [at] example [dot] com"),
             (102, "of 1234 5678 90123 tons")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs, ["doc_id"]).where("doc_id >= 100")
    assert {r.doc_id: r.s for r in found.select(
        "doc_id", personal_data.spans_text(found["spans"]).alias("s")).collect()} == {
        100: "phone:6:20", 101: "email:7:34", 102: ""}


def test_edit_distance_matches_the_table():
    def table(pattern, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    random.seed(1)
    for _ in range(200):
        pattern, text = ("".join(random.choice("abc") for _ in range(random.randint(1, 80)))
                         for _ in range(2))
        assert decontaminate.best_distance(pattern, text, 99) == table(pattern, text)


def test_benchmark_items_with_edits(spark):
    item = "Which of these seven rivers flows through the old town before it meets the sea?"
    odd = item.replace("seven", "sevn").replace("old", "odd").upper()
    docs = spark.createDataFrame([(1, f"x {item} y"), (2, f"so\n{odd}"), (3, item[:40]), (4, None),
                                  (5, item), (5, item)], "doc_id long, text string")
    tests = spark.createDataFrame([(7, item), (7, item), (8, None), (None, item), (9, "short")],
                                  "item_id long, text string")
    found = decontaminate.contaminated(docs, tests)
    assert sorted(map(tuple, found.collect())) == [(1, 7, 0), (2, 7, 2), (5, 7, 0), (5, 7, 0)]
    kept = decontaminate.drop_contaminated(docs, tests)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]
    assert decontaminate.contaminated(docs, tests.limit(0)).count() == 0


def test_packing_holds_every_word_once(spark):
    random.seed(5)
    texts = [" ".join(f"w{i}_{j}" for j in range(random.choice([0, 1, 30, 64, 65, 200])))
             for i in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    costs = {32: 40, 64: 72}
    packed = packing.pack_documents(docs, costs=costs).collect()
    words = [w for r in packed for w in r.text.split()]
    assert sorted(words) == sorted(w for t in texts for w in (t or "").split())
    for row in packed:
        assert row.n_words == sum(m.n_words for m in row.members) <= row.capacity
        assert row.capacity == min(c for c in costs if c >= row.n_words)
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [None, b"", b"HTTP/1.1 404 Not Found\r\n\r\n", b"\xff\xfe"])
def test_odd_responses(spark, block):
    rows = spark.createDataFrame([("<urn:uuid:1>", None, None, bytearray(block) if block is not None
                                   else None), (None, "u", "d", None)],
                                 "record_id string, target_uri string, warc_date string, content binary")
    assert warc.derive_records(rows).count() == 2


def test_warc_round_trip(spark):
    html = "<title>T</title><p>Café &amp; more<p>end<script>x</script>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\n\r\n" \
        + html.encode("latin-1")
    rows = spark.createDataFrame([("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z",
                                   bytearray(block))],
                                 "record_id string, target_uri string, warc_date string, content binary")
    text, meta = warc.as_warc(warc.derive_records(rows)).orderBy("warc_type").collect()
    assert text.content == "Café & more\nend" and "title: T" in meta.content
    assert meta.concurrent_to == text.record_id and text.concurrent_to == meta.record_id
    assert [h.name for h in text.source_headers] == ["Content-Type", "X-A"]
    head, _, body = text.record.partition("\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    content = body.encode()[:int(fields["Content-Length"])]
    assert fields["WARC-Refers-To"] == "<urn:uuid:1>"
    assert fields["WARC-Block-Digest"] == warc.digest(content)
