"""Metadata and plain-text records derived from WARC responses.

Each response record gives a metadata record (title, language, links, and the source's
own headers and digests) and a conversion record with the page's text. Both refer to the
response and to its address; the metadata names the conversion as made along with it.
Record ids follow from the source's id, so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.llm.html_text import declared_language, page_links, page_text, page_title

_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_HEXADECIMAL = re.compile(rb"[0-9A-Fa-f]+")
# Payloads that are text; others, such as images, get a metadata record alone.
_TEXT_TYPE = re.compile(r"\s*(text/|application/([\w.-]+\+)?(xml|json)\b)|\s*$", re.I)
_CODINGS = ("", "identity", "gzip", "x-gzip", "deflate")
_ARROW_ROWS = 200
COLUMNS = "record_type string, record_id string, refers_to string, target_uri string, content_type string, block_digest string, record binary"


def split_fields(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, all headers in order as (lower-case name, value), and what follows the empty line."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip().lower(), value.strip()) for name, _, value in pairs], body


def split_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Like ``split_fields``, with headers by name; of repeated ones, the last."""
    first, fields, body = split_fields(data)
    return first, dict(fields), body


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        digits = body[at:end].partition(b";")[0].strip()
        if not _HEXADECIMAL.fullmatch(digits):
            return body
        size = int(digits, 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def payload_text(headers: dict[str, str], body: bytes) -> str:
    """A response's payload as text: transfer and content coding undone, its charset applied."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            body = zlib.decompressobj(47).decompress(body)
        except zlib.error:
            pass  # labelled as compressed, but plain
    charset = _CHARSET.search(headers.get("content-type", "").encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def is_text(headers: dict[str, str]) -> bool:
    """Whether a payload is text, or of no stated type, in a coding that can be undone."""
    return bool(_TEXT_TYPE.match(headers.get("content-type", ""))) and headers.get("content-encoding", "").strip().lower() in _CODINGS


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record; none for other types.

    A payload that isn't text, or in an unknown coding, has no conversion record.
    """
    version, source, rest = split_headers(record or b"")
    if not version.startswith("WARC/") or "warc-record-id" not in source:
        return [{"record_type": "unreadable"}]
    if source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    status, http, body = split_fields(rest[: int(length)] if length.isdigit() else rest)
    readable = is_text(dict(http))
    markup = payload_text(dict(http), body) if readable else ""
    origin = source["warc-record-id"]
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}')}>" for kind in ("metadata", "conversion")}
    fields = [
        ("title", page_title(markup)),
        ("language", declared_language(markup) or ""),
        ("source-status", status),
        *((f"source-{name}", value) for name, value in http),
        ("source-block-digest", source.get("warc-block-digest", "")),
        ("source-payload-digest", source.get("warc-payload-digest", "")),
        *(("outlink", re.sub(r"\s+", " ", link)) for link in page_links(markup)),
    ]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields if value).encode()),
        "conversion": ("text/plain; charset=utf-8", page_text(markup).encode("utf-8", "replace")),
    }
    if not readable:
        del blocks["conversion"]
    made = []
    for kind, (content_type, block) in blocks.items():
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": names[kind],
            "WARC-Date": source.get("warc-date", ""),
            "WARC-Target-URI": source.get("warc-target-uri", ""),
            "WARC-Refers-To": origin,
            "WARC-Concurrent-To": names["conversion"] if kind == "metadata" and readable else "",
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        made.append(
            {
                "record_type": kind,
                "record_id": names[kind],
                "refers_to": origin,
                "target_uri": source.get("warc-target-uri"),
                "content_type": content_type,
                "block_digest": headers["WARC-Block-Digest"],
                "record": build_record(headers, block),
            }
        )
    return made


def _derive_all(schema: pa.Schema, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ARROW_ROWS):
                part = batch.slice(at, _ARROW_ROWS)
                made = [(row, new) for row, record in enumerate(part.column("record")) for new in derive(record.as_py())]
                sources = part.select(kept).take(pa.array([row for row, _ in made], pa.int64()))
                new = pa.RecordBatch.from_pylist([new for _, new in made], schema)
                yield pa.RecordBatch.from_arrays([*sources.columns, *new.columns], [*kept, *new.schema.names])

    return run


def derive_records(responses: DataFrame) -> DataFrame:
    """Derived records of each row of ``responses`` (``record``: one whole WARC record, uncompressed).

    Return record_type, record_id, refers_to, target_uri, content_type, block_digest and
    the new ``record``. Rows of other WARC types give nothing,
    and rows stored twice give their records twice. A null or unreadable record
    gives one row of type ``unreadable`` with nulls. Other columns are kept, but for those
    with one of these names.
    """
    made = responses.sparkSession.createDataFrame([], COLUMNS).schema
    kept = [name for name in responses.columns if name not in made.names]
    schema = responses.select(kept).schema
    for new in made:
        schema = schema.add(new)
    types = {"string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in made])
    return responses.mapInArrow(_derive_all(arrow, kept), schema)
