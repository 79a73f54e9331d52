"""Derivatives of web archives: for each response record, a plain-text conversion record and a metadata record.

Both refer to the response by its record id and carry its address and date.
The metadata record keeps the response's HTTP headers and digest, and names the
page's title and links.  Files are read and written by Spark, so any store will do.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "headers map<string,string>, block binary"
_ARROW = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|title|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def inflated(data: bytes) -> bytes:
    """The content of a file that may be compressed, as one gzip member or one per record."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        try:
            parts.append(member.decompress(data))
        except zlib.error:                 # damaged from here on
            break
        data = member.unused_data
    return b"".join(parts) if parts else data


def header_lines(text: bytes) -> dict[str, str]:
    """Named fields; a line that starts with a blank continues the one before."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", text).decode("utf-8", "replace").splitlines()
    return {name.strip(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


#: Header names that the standard gives in this spelling; files may use any case.
NAMES = {name.lower(): name for name in (
    "WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "WARC-Refers-To", "WARC-Concurrent-To", "WARC-Payload-Digest",
    "WARC-Block-Digest", "Content-Type", "Content-Length")}


def body_of(http: dict[str, str], body: bytes) -> bytes:
    """The body of an HTTP answer, put together from its chunks and decompressed.  Damaged bodies end where the damage starts."""
    http = {k.lower(): v.lower() for k, v in http.items()}
    if "chunked" in http.get("transfer-encoding", ""):
        parts, at = [], 0
        while (size := re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at)) and int(size[1], 16):
            at = size.end() + int(size[1], 16)
            parts.append(body[size.end(): at])
        body = b"".join(parts) if parts or size else body
    if re.search("gzip|deflate", http.get("content-encoding", "")):
        for window in (47, -15):           # with a header, or bare
            try:
                return zlib.decompressobj(window).decompress(body)
            except zlib.error:
                continue
    return body


def split_records(data: bytes):
    """(headers, block) of each record of an archive file.  Damaged parts are passed over, up to the next record's start."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        headers = {NAMES.get(k.lower(), k): v for k, v in header_lines(data[data.find(b"\r\n", at): end]).items()}
        size = headers.get("Content-Length", "")
        if size.isdigit() and end + 4 + int(size) <= len(data):
            stop = end + 4 + int(size)
            yield headers, data[end + 4: stop]
        else:
            stop = end
        at = data.find(b"WARC/", stop)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files in a folder: ``headers`` and ``block``.  A task holds one file at a time."""
    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in split_records(inflated(content.as_py())):
                    rows.append({"headers": list(headers.items()), "block": block})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,gz,txt}").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def serialized(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``headers`` and ``block`` as gzipped archive files.  ``path`` must not exist yet."""
    def run(batches):
        for batch in batches:
            rows = [serialized(dict(h), b)[:-1] for h, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    # The writer ends each row with a line feed, which is the last byte of a record.
    lines = records.select("headers", "block").mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", "\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line per block element."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", page))))
    return "\n".join(line for line in (" ".join(line.split()) for line in text.split("\n")) if line)


def derive(headers: dict[str, str], block: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The conversion and metadata records of one response record."""
    head, _, body = block.partition(b"\r\n\r\n")
    http = header_lines(head.partition(b"\r\n")[2])
    kind = next((v.lower() for k, v in http.items() if k.lower() == "content-type"), "")
    payload, body = body, body_of(http, body)
    charset = re.search(r"charset=[\"']?([\w.:-]+)", kind)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    markup = "html" in kind or not kind
    # Pictures and other binary bodies have no text.
    text = page_text(page).encode() if markup else page.encode() if re.match("text/|application/(json|xml|javascript)", kind) else b""
    page = page if markup else ""
    source = headers.get("WARC-Record-ID", "")
    ids = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {k}')}>" for k in ("conversion", "metadata")}
    title = _TITLE.search(page)
    fields = [("source-digest", headers.get("WARC-Payload-Digest") or digest(payload)), ("source-status", head.partition(b"\r\n")[0].decode("utf-8", "replace")),
              *((f"source-header-{k.lower()}", v) for k, v in http.items()),
              *([("title", " ".join(html.unescape(title[1]).split()))] if title else []),
              *(("outlink", " ".join(html.unescape(next(filter(None, link), "")).split())) for link in _LINK.findall(page))]
    about = "".join(f"{k}: {v}\r\n" for k, v in fields).encode()
    shared = {"WARC-Refers-To": source, **{k: headers[k] for k in ("WARC-Target-URI", "WARC-Date") if k in headers}}
    return [({"WARC-Type": t, "WARC-Record-ID": ids[t], **shared, **more, "WARC-Block-Digest": digest(b), "Content-Type": c, "Content-Length": str(len(b))}, b)
            for t, more, c, b in (("conversion", {}, "text/plain; charset=utf-8", text),
                                  ("metadata", {"WARC-Concurrent-To": ids["conversion"]}, "application/warc-fields", about))]


def derivatives(records: DataFrame) -> DataFrame:
    """Two new records for each response record; records of other types give none.

    Record ids follow from the response's, so a repeated run gives the same
    ones.  Missing headers and empty pages give records with an empty value or block.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for headers, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                headers = dict(headers or [])
                if headers.get("WARC-Type") == "response":
                    rows += [{"headers": list(h.items()), "block": b} for h, b in derive(headers, block or b"")]
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return records.select("headers", "block").mapInArrow(run, RECORD)


def derivative_summary(records: DataFrame, id_header: str) -> DataFrame:
    """One row per response, from its two derivatives.

    Has the value of the source's HTTP header ``id_header`` as an integer column
    of that name, ``refers_to``, ``target_uri``, ``source_digest``, ``title``,
    ``n_outlinks``, ``n_chars`` and ``text_digest`` (of the plain text), and
    ``linked`` (the metadata record names the conversion record).
    """
    def run(batches):
        for batch in batches:
            rows = []
            for headers, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                headers, row = dict(headers), {}
                if headers.get("WARC-Type") == "metadata":
                    lines = [line.split(": ", 1) for line in block.decode().split("\r\n") if ": " in line]
                    fields = dict(reversed(lines))
                    found = fields.get(f"source-header-{id_header.lower()}", "")
                    row = {"id": int(found) if found.lstrip("-").isdigit() else None, "source_digest": fields.get("source-digest"), "title": fields.get("title"),
                           "n_outlinks": sum(k == "outlink" for k, _ in lines), "part": headers.get("WARC-Concurrent-To")}
                elif headers.get("WARC-Type") == "conversion":
                    row = {"target_uri": headers.get("WARC-Target-URI"), "n_chars": len(block.decode()), "text_digest": headers.get("WARC-Block-Digest"), "own": headers.get("WARC-Record-ID")}
                rows.append({"refers_to": headers.get("WARC-Refers-To"), **row})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(n, pa.int64() if n in ("id", "n_outlinks", "n_chars") else pa.string()) for n in names]))

    names = ["refers_to", "id", "source_digest", "title", "n_outlinks", "part", "target_uri", "n_chars", "text_digest", "own"]
    schema = ", ".join(f"{n} {'long' if n in ('id', 'n_outlinks', 'n_chars') else 'string'}" for n in names)
    both = records.mapInArrow(run, schema).groupBy("refers_to").agg(*[F.max(n).alias(n) for n in names[1:]])
    return both.select(F.col("id").alias(id_header), "refers_to", "target_uri", "source_digest", "title", "n_outlinks", "n_chars", "text_digest",
                       F.coalesce(F.col("part") == F.col("own"), F.lit(False)).alias("linked"))
