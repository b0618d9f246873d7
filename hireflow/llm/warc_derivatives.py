"""Derive plain-text and metadata records from the response records of WARC files.

Each response gives a `conversion` record with the page's text and a `metadata` record with its source headers,
digests and title. Both name the response in WARC-Refers-To, and each other in WARC-Concurrent-To, so text and
metadata lead back to the capture, whose file stays as it is.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.steps import map_batches

#: Elements whose content isn't text of the page. A head may lack its end tag, so what it holds is named instead.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title|\Z)", re.I | re.S)
#: Tags that end a line of text.
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|aside|blockquote|pre|hr|main|form|dl|dt|dd|body|figure|option)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?\s*([A-Za-z0-9_.:-]+)", re.I)

_ROWS = ("response_id string, target_uri string, warc_type string, record_id string, refers_to string, "
         "source_digest string, block_digest string, content string, record binary")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields in order, and what follows the empty line. Folded fields are joined."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(k.strip(), v.strip()) for k, colon, v in (line.partition(":") for line in lines) if colon], rest


def build_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A complete WARC record; the length is added."""
    lines = ["WARC/1.1", *(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}" for k, v in fields), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def payload(headers: dict[str, str], body: bytes) -> bytes:
    """An HTTP body without transfer and content encoding; what can't be decoded stays as it is."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        out, rest = [], body
        while m := re.match(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n", rest):
            size = int(m[1], 16)
            out.append(rest[m.end():m.end() + size])
            rest = rest[m.end() + size + 2:]
            if not size:
                break
        body = b"".join(out) if out else body
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        out, rest = [], body
        try:
            while rest and (not out or rest.startswith(b"\x1f\x8b")):  # a gzip body can have several members
                member = zlib.decompressobj(47)
                out.append(member.decompress(rest))
                rest = member.unused_data
        except zlib.error:
            return b"".join(out) or body
        return b"".join(out)
    return body


def decode(headers: dict[str, str], body: bytes) -> str:
    """The text in the charset that the header or else the page names, or UTF-8."""
    named = _CHARSET.search(headers.get("content-type", "").encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def page_text(page: str) -> str:
    """Visible text of an HTML page: a line per block, single spaces."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", " ".join(_HIDDEN.sub(" ", page).split()))))
    return "\n".join(line for line in (" ".join(raw.split()) for raw in text.split("\n")) if line)


def derive(record: bytes) -> list[dict]:
    """The conversion and metadata records of one response record; none for other or broken records."""
    version, fields, block = split_headers(record)
    source = {k.lower(): v for k, v in fields}
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    length = source.get("content-length", "")
    block = block[:int(length)] if length.isdigit() else block.removesuffix(b"\r\n\r\n")
    status, http, body = split_headers(block)
    headers = {k.lower(): v for k, v in http}
    page = decode(headers, payload(headers, body)) if headers.get("content-type", "text/html").lower().startswith(("text/", "application/xhtml")) else ""
    source_id, uri, date = source["warc-record-id"], source.get("warc-target-uri", ""), source.get("warc-date", "")
    ids = {kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}').urn}>" for kind in ("conversion", "metadata")}
    source_digest = source.get("warc-payload-digest") or digest(body)

    title = _TITLE.search(page)
    notes = [("status", status), *((f"source-{k.lower()}", v) for k, v in http), ("source-payload-digest", source_digest),
             ("source-block-digest", source.get("warc-block-digest") or digest(block)),
             ("title", " ".join(html.unescape(_TAG.sub("", title[1])).split()) if title else "")]
    blocks = {"conversion": ("text/plain; charset=utf-8", page_text(page)),
              "metadata": ("application/warc-fields", "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in notes))}
    out = []
    for kind, (content_type, content) in blocks.items():
        data = content.encode("utf-8", "replace")
        other = ids["metadata" if kind == "conversion" else "conversion"]
        made = [("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Date", date), ("WARC-Target-URI", uri),
                ("WARC-Refers-To", source_id), ("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date),
                ("WARC-Concurrent-To", other), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type)]
        out.append({"response_id": source_id, "target_uri": uri, "warc_type": kind, "record_id": ids[kind], "refers_to": source_id,
                    "source_digest": source_digest, "block_digest": digest(data), "content": data.decode(),
                    "record": gzip.compress(build_record([f for f in made if f[1]], data), 6, mtime=0)})
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """Conversion and metadata records of all response records.

    Takes `record` (binary: one whole uncompressed WARC record) and returns, besides the other columns of
    `responses`, a row per new record: response_id, target_uri, warc_type, record_id, refers_to,
    source_digest, block_digest, content (its block as text) and record (the gzip member; members one after
    another are a WARC file). Null, broken and other records give no rows. Ids derive from the response's id,
    so a second run gives the same records; repeated responses give repeated records."""
    names = [F.struct(*[F.col(c) for c in responses.columns if c != "record"] or [F.lit(0).alias("none")]).alias("_own"), "record"]
    kind = responses.select(names[0]).schema["_own"].dataType.simpleString()

    def job(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = [(i, row) for i, r in enumerate(part.column("record").to_pylist()) if r for row in derive(r)]
                if made:
                    yield {"_own": part.column("_own").take([i for i, _ in made])} | {k: [r[k] for _, r in made] for k in made[0][1]}

    own = [f"_own.{c}" for c in responses.columns if c not in ("record", *(f.split()[0] for f in _ROWS.split(", ")))]
    return map_batches(responses.select(*names), job, f"_own {kind}, {_ROWS}").select(*own, *(f.split()[0] for f in _ROWS.split(", ")))
