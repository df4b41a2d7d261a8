"""Derived WARC records: metadata and plain text of archived responses.

Each response gives a `metadata` record (title, links and what the source said about
itself) and a `conversion` record with the page's text.  Both refer to the response
by its record id and keep its address, date and payload digest.
"""

from __future__ import annotations

import html
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import urljoin
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol"
                    r"|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"""<[a-zA-Z/!?](?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>|<[a-zA-Z/!?][^>]*>""")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.IGNORECASE), re.compile("</title", re.IGNORECASE)
_LINK = re.compile(r"""<a\s(?:[^<>"']|"[^"<]*+"|'[^'<]*+')*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
#: Compressed bytes that are unpacked at once, so that a damaged body keeps what comes before the damage.
_PIECE = 4096
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n\s*")


def _closed(page: str) -> int:
    """Where the last tag ends; tags are sought only up to there, so that every search for an end finds one."""
    return page.rfind(">") + 1


def plain_text(page: str) -> str:
    """The visible text of an HTML page, with a line for each block; takes time in proportion to the page."""
    text = _HIDDEN.sub(" ", page)
    tags, rest = text[:_closed(text)], text[_closed(text):]
    text = _TAG.sub("", _BLOCK.sub("\n", tags)) + rest
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def split_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The status line, headers (with lower-case names, in order) and body of an HTTP response."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [(name.strip().lower(), value.strip()) for name, _, value in pairs], body


def join_chunks(body: bytes) -> bytes:
    """The content of a chunked body, as far as it goes; a body without chunk sizes is returned as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
        at += 2 * (body[at:at + 2] == b"\r\n")
    return b"".join(parts) or body


def inflate(body: bytes, formats: tuple[int, ...]) -> bytes:
    """The content of a compressed body, as far as it can be read, by the first of zlib's `formats` that fits.

    A body in none of them is returned as it is: some archives unpack bodies and keep the header.
    """
    for bits in formats:
        parts, rest, whole = [], body, False
        try:
            while rest:
                stream = zlib.decompressobj(bits)
                for start in range(0, len(rest), _PIECE):
                    parts.append(stream.decompress(rest[start:start + _PIECE]))
                    if stream.eof:
                        break
                whole |= stream.eof
                rest = stream.unused_data + rest[start + _PIECE:] if stream.eof else b""
        except zlib.error:
            pass
        if whole or any(parts):
            return b"".join(parts)
    return body


def unpack_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without its chunked, gzip and deflate codings, the last applied first; others are left."""
    codings = [coding.strip().lower() for kind in ("content-encoding", "transfer-encoding")
               for name, value in headers if name == kind for coding in value.split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            body = join_chunks(body)
        elif coding in ("gzip", "x-gzip"):
            body = inflate(body, (31,))
        elif coding == "deflate":
            body = inflate(body, (15, -15))
    return body


def decode_body(headers: list[tuple[str, str]], body: bytes) -> str:
    """The unpacked body as text, by the charset of its headers or of its first 1024 bytes, else UTF-8."""
    body = unpack_body(headers, body)
    named = _CHARSET.search(dict(headers).get("content-type", "").encode()) or _CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def _link(address: str, found: tuple[str, ...]) -> str | None:
    try:
        return urljoin(address, html.unescape("".join(found)).strip())
    except ValueError:
        return None


def page_title(page: str) -> str:
    """What stands between the first `title` tag and the next end of one; empty if there is no such tag or end."""
    begin = _TITLE.search(page, 0, _closed(page))
    end = _TITLE_END.search(page, begin.end()) if begin else None
    return html.unescape(page[begin.end():end.start()]) if end else ""


def describe(address: str, status: str, headers: list[tuple[str, str]], source_digest: str, page: str) -> str:
    """The fields of a metadata record."""
    links = filter(None, (_link(address, found) for found in _LINK.findall(page)))
    fields = [("http-status", status), *((f"http-{name}", value) for name, value in headers),
              ("source-payload-digest", source_digest),
              ("title", page_title(page)), *(("outlink", link) for link in dict.fromkeys(links))]
    return "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: `metadata`, and `conversion` to plain text.

    `responses` has `record_id`, `target_uri`, `date`, `payload_digest` and `message` (the whole HTTP
    response); other columns are ignored.  A null message gives an empty text and no headers; a null
    digest is computed from the body.  Ids follow from the response's id, so reruns agree; those
    of a response without one follow from its address, date and digest.
    """
    columns = ["record_id", "target_uri", "date", "payload_digest", "message"]
    out = ["warc_type", "record_id", "refers_to", "target_uri", "date", "content_type",
           "block_digest", "source_payload_digest", "content"]

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, address, date, source_digest, message in batch[columns].itertuples(index=False):
                status, headers, body = split_response(message or b"")
                page, source_digest = decode_body(headers, body), source_digest or digest(body)
                name = source if source is not None else f"{address} {date} {source_digest}"
                for kind, mime, content in (
                        ("metadata", "application/warc-fields", describe(address or "", status, headers, source_digest, page)),
                        ("conversion", "text/plain; charset=utf-8", plain_text(page))):
                    rows.append((kind, f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{name} {kind}')}>", source, address, date, mime,
                                 digest(content.encode("utf-8", "replace")), source_digest, content))
            yield pd.DataFrame(rows, columns=out)

    return responses.select(columns).mapInPandas(derive, ", ".join(f"{name} string" for name in out))


def record_bytes() -> Column:
    """A derived record as it stands in a WARC file."""
    content = F.encode("content", "UTF-8")
    fields = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
              "Content-Type": "content_type"}
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n")), F.lit("")) for name, column in fields.items()]
    head = F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), content, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
