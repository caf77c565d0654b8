"""Derived records of archived web responses: metadata and plain text.

Each WARC response record gives a ``metadata`` record, with what the server
said about the page, and a ``conversion`` record with the page's text.  Both refer
to the response by its identifier, name each other, and carry its headers
and payload digest, so any of the three leads to the others.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|"
                     r"<(script|style|head|title|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title\s*>", re.I | re.S)
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|"
                    r"aside|main|blockquote|pre|dd|dt|dl|form|hr|figure)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[A-Za-z!?][^>]*>")
_CHUNK = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([A-Za-z0-9_:.-]+)""", re.I)

_GZIP = zlib.MAX_WBITS | 16
_INFLATE_BYTES = 1 << 16    # packed data read at a time; damage costs no more than this

_HEADERS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("warc_type", pa.string()), ("refers_to", pa.string()),
    ("concurrent_to", pa.string()), ("target_uri", pa.string()), ("warc_date", pa.string()),
    ("content_type", pa.string()), ("source_headers", _HEADERS), ("source_digest", pa.string()),
    ("block_digest", pa.string()), ("content", pa.string())])
COLUMNS = ("record_id string, warc_type string, refers_to string, concurrent_to string, "
           "target_uri string, warc_date string, content_type string, "
           "source_headers array<struct<name:string,value:string>>, source_digest string, "
           "block_digest string, content string")


def digest(data: bytes) -> str:
    """SHA-1 in the form WARC headers use."""
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    """Identifier of a derived record: the same whenever it is built again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{source}')}>"


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and body of an HTTP response.

    A block without a status line is all body.
    """
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body


def unchunked(body: bytes) -> bytes:
    """The payload of a body sent in chunks; one cut off in transfer gives what arrived.

    Archives may keep the header but store the payload already joined; such a body stays.
    """
    parts, at = [], 0
    while chunk := _CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        if at == chunk.end():
            break                            # the last chunk is empty
        if at < len(body) and not body.startswith(b"\r\n", at):
            return body
        parts.append(body[chunk.end():at])
    return b"".join(parts) if parts or chunk else body


def inflated(body: bytes, window: int) -> bytes:
    """Unpacked data, as far as it can be read; ``window`` tells zlib the format."""
    parts, at, unpack = [], 0, zlib.decompressobj(window)
    while at < len(body):
        piece = body[at:at + _INFLATE_BYTES]
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error:
            break
        at += len(piece) - len(unpack.unused_data)
        if unpack.eof:
            if window != _GZIP:
                break
            unpack = zlib.decompressobj(window)      # gzip data may have several members
    return b"".join(parts)


def unpacked(body: bytes, encodings: str) -> tuple[bytes, str]:
    """The body without its content encodings, and the name of one that cannot be read.

    Encodings are listed in the order they were applied.
    """
    for name in reversed([e.strip().lower() for e in encodings.split(",")]):
        if name in ("gzip", "x-gzip"):
            body = inflated(body, _GZIP)
        elif name == "deflate":              # with a zlib header, or bare as some servers send it
            body = inflated(body, zlib.MAX_WBITS) or inflated(body, -zlib.MAX_WBITS)
        elif name not in ("", "identity"):
            return b"", name
    return body, ""


def decoded(body: bytes, content_type: str) -> str:
    """Text in the charset that its header or the page itself declares; odd bytes are replaced."""
    declared = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(html: str) -> str:
    """Visible text of a page, one line per block."""
    text = unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", html))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def derive(source: str, uri: str, date: str, block: bytes, stated: str | None = None) -> list[dict]:
    """The metadata and the conversion record of one response.

    ``stated`` is the payload digest that the response record carries.
    """
    status, pairs, body = split_response(block)
    headers: dict[str, str] = {}
    for name, value in pairs:                # a repeated header continues its list
        key = name.lower()
        headers[key] = f"{headers[key]}, {value}" if key in headers else value
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = unchunked(body)
    media = headers.get("content-type", "").partition(";")[0].strip().lower()
    readable = not media or media.startswith("text/") or "html" in media
    data, unread = unpacked(body, headers.get("content-encoding", "")) if readable else (b"", "")
    page = decoded(data, headers.get("content-type", ""))
    is_html = "html" in media or not media
    title = _TITLE.search(page) if is_html else None
    text = plain_text(page) if is_html else page
    fields = [("http-status", " ".join(status.split()[1:2])), ("media-type", media),
              ("payload-length", str(len(body))), ("unread-encoding", unread),
              ("text-length", str(len(text))),
              ("title", " ".join(unescape(title[1]).split()) if title else "")]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    ids = {kind: derived_id(source, kind) for kind in ("metadata", "conversion")}
    common = {"refers_to": source, "target_uri": uri, "warc_date": date,
              "source_headers": [{"name": n, "value": v} for n, v in pairs],
              "source_digest": stated or digest(body)}
    return [
        {**common, "record_id": ids[kind], "warc_type": kind, "concurrent_to": ids[other],
         "content_type": media_type, "block_digest": digest(content.encode()), "content": content}
        for kind, other, media_type, content in (
            ("metadata", "conversion", "application/warc-fields", metadata),
            ("conversion", "metadata", "text/plain; charset=utf-8", text))]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every response record.

    ``responses`` has record_id, target_uri, warc_date and content (the HTTP
    response as bytes), and may have payload_digest, as its record states it; where
    that is missing or NULL the digest is computed.  Other columns are left aside.
    Chunked, gzipped and deflated bodies are undone; in metadata, ``unread-encoding``
    names any other encoding, and such a page has no text.  NULL content reads as an
    empty block, whose records have no text.  A response without
    record_id cannot be referred to and gives none; repeated ones repeat.
    """
    def build(batches):
        for batch in batches:
            rows = [record for source, uri, date, block, stated in zip(*batch.columns)
                    for record in derive(source.as_py(), uri.as_py(), date.as_py(),
                                         block.as_py() or b"", stated.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    stated = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    return (responses.where(F.col("record_id").isNotNull())
            .select("record_id", "target_uri", F.col("warc_date").cast("string"),
                    F.col("content").cast("binary"), stated.cast("string").alias("payload_digest"))
            .mapInArrow(build, COLUMNS))


def as_warc(records: DataFrame) -> DataFrame:
    """``records`` with column ``record``: each as it stands in a WARC 1.1 file."""
    names = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id",
             "WARC-Refers-To": "refers_to", "WARC-Concurrent-To": "concurrent_to",
             "WARC-Target-URI": "target_uri", "WARC-Date": "warc_date",
             "WARC-Block-Digest": "block_digest", "Content-Type": "content_type"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n"))
             for name, column in names.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string"))
    return records.withColumn("record", F.concat(
        F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], length,
        F.lit("\r\n\r\n"), F.col("content"), F.lit("\r\n\r\n")))
