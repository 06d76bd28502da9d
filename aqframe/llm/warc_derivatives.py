"""Metadata and plain-text records derived from archived web responses.

Every response record yields a ``metadata`` record with its HTTP headers, title and
links, and, if it holds HTML or plain text, a ``conversion`` record with the
text a reader sees.  Both name the response in ``WARC-Refers-To``, repeat its target, date and payload
digest, and carry a digest of their own block.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

from aqframe.executors import ship_package

_HIDDEN = {"script", "style", "template", "noscript", "head"}
_BREAKS = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figure", "footer", "form"}
_BREAKS |= {"h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul"}
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BATCH_BYTES = 16 << 20

#: Headers that zlib is told to expect; "deflate" comes with its own or without any.
GZIP, ZLIB, BARE = 31, 15, -15

SCHEMA = "warc_type string, record_id string, refers_to string, target_uri string, headers map<string,string>, block binary"


class _Page(HTMLParser):
    """Visible text, title and link targets of a page, however broken its markup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.title: list[str] = []
        self.links: list[str] = []
        self._inside: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BREAKS or tag == "body":
            self._inside = [t for t in self._inside if t != "head"]
            self.texts.append("\n")
        if tag in _HIDDEN or tag == "title":
            self._inside.append(tag)
        if tag == "a":
            self.links += [value for name, value in attrs if name == "href" and value]

    def handle_endtag(self, tag: str) -> None:
        if tag in self._inside:
            del self._inside[self._inside.index(tag) :]
        if tag in _BREAKS:
            self.texts.append("\n")

    def handle_data(self, data: str) -> None:
        if self._inside and self._inside[-1] == "title":
            self.title.append(data)
        elif not self._inside:
            self.texts.append(data)


def payload_digest(data: bytes) -> str:
    """SHA-1 in base 32, the form that web archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def split_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (lower-case names, repeated ones joined) and body of an HTTP response."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        head, _, body = block.partition(b"\n\n")
    status, *lines = head.decode("latin-1").splitlines() or [""]
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            key = name.strip().lower()
            headers[key] = f"{headers[key]}, {value.strip()}" if key in headers else value.strip()
    return status, headers, body


def without_chunks(body: bytes) -> bytes:
    """A chunked body put together, as far as it goes; one stored without chunk marks stays as it is."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        length = re.fullmatch(rb"([0-9a-fA-F]+)[ \t]*(;.*)?", body[at:end]) if end > at else None
        if not length:
            return b"".join(parts) or body
        size = int(length[1], 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def _inflated(data: bytes, form: int) -> bytes:
    """The text of all compressed members up to the first fault; an error if there is none.

    Data without a header (a negative form) could be anything, so they must be intact.
    """
    out = []
    while data:
        reader = zlib.decompressobj(form)
        try:
            out.append(reader.decompress(data))
        except zlib.error:
            if not out:
                out.append(_before_fault(data, form))
            break
        if form < 0 and not reader.eof:
            raise zlib.error("no end")
        data = reader.unused_data if form == GZIP else b""
    return b"".join(out)


def _before_fault(data: bytes, form: int) -> bytes:
    reader, out = zlib.decompressobj(form), []
    try:
        for at in range(len(data)):
            out.append(reader.decompress(data[at : at + 1]))
    except zlib.error:
        if form < 0 or not any(out):
            raise
    return b"".join(out)


def decompressed(body: bytes, encoding: str) -> bytes | None:
    """A body without its gzip or deflate codings, as far as it is intact; null where it can't be read.

    Archives often store a body decompressed and keep its header, so one that is not compressed stays as it is.
    """
    for coding in reversed([c.strip().lower() for c in encoding.split(",")]):
        if coding in ("", "identity"):
            continue
        if coding not in ("gzip", "x-gzip", "deflate"):
            return None
        if coding == "deflate":
            forms = (ZLIB, BARE)
        elif body.startswith(b"\x1f\x8b"):
            forms = (GZIP,)
        else:
            continue
        for form in forms:
            try:
                body = _inflated(body, form)
                break
            except zlib.error:
                if form == GZIP:
                    return None
    return body


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type.encode()) or _CHARSET.search(body[:4096])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _lines(text: str) -> str:
    """Text with single spaces inside lines and without empty lines."""
    return "\n".join(line for raw in text.split("\n") if (line := " ".join(raw.split())))


def derive(record_id: str, target: str, date: str, block: bytes, digest: str | None) -> list[tuple]:
    """The records derived from one response, as rows of :data:`SCHEMA`."""
    status, http, body = split_http(block)
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = without_chunks(body)
    kind = http.get("content-type", "").partition(";")[0].strip().lower()
    source = {"WARC-Refers-To": record_id, "WARC-Target-URI": target, "WARC-Date": date}
    source["WARC-Payload-Digest"] = digest or payload_digest(body)
    plain = decompressed(body, http.get("content-encoding", ""))
    readable, body = plain is not None, plain or b""
    page = _Page()
    html = kind in ("text/html", "application/xhtml+xml") or (not kind and b"<" in body[:512])
    if html:
        page.feed(_decoded(body, http.get("content-type", "")))
        page.close()
    fields = [("status", status), *((f"http-{name}", value) for name, value in http.items())]
    fields += [("title", " ".join("".join(page.title).split()))] if page.title else []
    fields += [("outlink", urljoin(target, link) if _joins(target, link) else link) for link in page.links]
    made = [("metadata", "application/warc-fields", "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields))]
    if readable and (html or kind == "text/plain"):
        text = "".join(page.texts) if html else _decoded(body, http.get("content-type", ""))
        made.append(("conversion", "text/plain; charset=utf-8", _lines(text)))
    rows = []
    for name, media, content in made:
        data = content.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {name}')}>"
        headers = {"WARC-Type": name, "WARC-Record-ID": own, **source, "WARC-Block-Digest": payload_digest(data)}
        headers |= {"Content-Type": media, "Content-Length": str(len(data))}
        rows.append((name, own, record_id, target, list(headers.items()), data))
    return rows


def _joins(target: str, link: str) -> bool:
    try:
        urljoin(target, link)
    except ValueError:
        return False
    return True


def derived_records(responses: DataFrame) -> DataFrame:
    """Derive metadata and conversion records from response records.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (WARC form), ``block`` (the whole HTTP response as
    binary) and ``payload_digest`` (computed where null).  Returns rows of ``warc_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``headers`` and ``block``.

    Chunked, gzip and deflate bodies are read; one in another coding gives no conversion.  The payload digest covers the body
    without chunk marks, still compressed.

    A null or empty block gives a metadata record without fields and no
    conversion; null names count as empty.  Repeated responses give repeated
    records with the same ids.  Other columns are not read.
    """
    ship_package(responses.sparkSession)
    kinds = [pa.string()] * 4 + [pa.map_(pa.string(), pa.string()), pa.binary()]
    names = [field.split()[0] for field in SCHEMA.replace("string,string", "").split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                identity, target, date, block, digest = (v.as_py() for v in values)
                made = derive(identity or "", target or "", date or "", block or b"", digest)
                rows += made
                held += sum(len(r[-1]) for r in made)
                if held > _BATCH_BYTES:
                    yield packed(rows)
                    rows, held = [], 0
        if rows:
            yield packed(rows)

    return responses.select("record_id", "target_uri", "date", "block", "payload_digest").mapInArrow(build, SCHEMA)


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
