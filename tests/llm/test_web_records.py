"""Archived responses in the encodings servers send.  All pages are made up for the tests."""

import gzip
import zlib

import pytest

from cleanframe.llm import warc

PAGE = b"<p>One river, two mills.</p><p>" + b"And more of it. " * 40 + b"</p>"
TEXT = warc.plain_text(PAGE.decode())
COLUMNS = "record_id string, target_uri string, warc_date string, content binary"


def chunked(body: bytes, size: int = 100) -> bytes:
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def bare_deflate(data: bytes) -> bytes:
    pack = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    return pack.compress(data) + pack.flush()


def response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", "Content-Type: text/html", *headers, "", ""]).encode() + body


def records(block: bytes, stated: str | None = None) -> tuple[dict, dict]:
    return tuple(warc.derive("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", block, stated))


@pytest.mark.parametrize("body,headers", [
    (chunked(PAGE), ["Transfer-Encoding: chunked"]),
    (PAGE, ["Transfer-Encoding: chunked"]),
    (chunked(gzip.compress(PAGE)), ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),
    (gzip.compress(PAGE[:50]) + gzip.compress(PAGE[50:]), ["Content-Encoding: x-gzip"]),
    (zlib.compress(PAGE), ["Content-Encoding: deflate"]),
    (bare_deflate(PAGE), ["Content-Encoding: Deflate"]),
    (gzip.compress(zlib.compress(PAGE)), ["Content-Encoding: deflate", "Content-Encoding: gzip"]),
    (PAGE, ["Content-Encoding: identity"]),
], ids=["chunked", "joined", "chunked-gzip", "members", "zlib", "bare", "both", "identity"])
def test_text_of_every_encoding(body, headers):
    metadata, conversion = records(response(body, *headers))
    assert conversion["content"] == TEXT
    assert "unread-encoding" not in metadata["content"]


def test_digest_is_that_of_the_joined_payload():
    _, sent = records(response(chunked(PAGE), "Transfer-Encoding: chunked"))
    assert sent["source_digest"] == warc.digest(PAGE)


def test_encoding_that_cannot_be_read_is_named():
    metadata, conversion = records(response(b"\x8b\x02\x80", "Content-Encoding: br"))
    assert conversion["content"] == "" and "unread-encoding: br\r\n" in metadata["content"]


def test_body_cut_off_in_transfer_gives_what_arrived():
    body = chunked(PAGE)[:300]
    _, conversion = records(response(body, "Transfer-Encoding: chunked"))
    assert conversion["content"] and TEXT.startswith(conversion["content"])
    _, conversion = records(response(gzip.compress(PAGE)[:-12], "Content-Encoding: gzip"))
    assert conversion["content"].startswith("One river")


def test_empty_chunked_body():
    assert records(response(b"0\r\n\r\n", "Transfer-Encoding: chunked"))[1]["content"] == ""


def test_stated_digest_stays(spark):
    rows = spark.createDataFrame(
        [("<urn:uuid:1>", "u", None, bytearray(response(PAGE)), "sha1:STATED"),
         ("<urn:uuid:2>", "u", None, bytearray(response(PAGE)), None)], COLUMNS + ", payload_digest string")
    found = {r.refers_to: r.source_digest for r in warc.derive_records(rows).collect()}
    assert found == {"<urn:uuid:1>": "sha1:STATED", "<urn:uuid:2>": warc.digest(PAGE)}
