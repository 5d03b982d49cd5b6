"""Write web pages as WARC records and read archives back, damaged ones too.

Each record is a gzip member of its own, as archives are usually kept, so a
reader can start at any of them. Pages with equal payloads are stored once: the
others are revisit records that name the one stored. Archives go through
Spark's own writer and reader, so they can lie in any store that Spark reaches.

The reader checks each record (its gzip checksum, length, end mark and payload
digest). After a failed check it looks for the next gzip member or version line
that opens a valid record, goes on from there, and reports the bytes left out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.llm.frames import new_folder, read

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this many bytes are always stored: a revisit would save nothing.
LEAST_SHARED = 1000

RECORD = ("file string, offset long, length long, kind string, record_id string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary, problem string")


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [gzip_member(head + body + END) for head, body in zip(*[c.to_pylist() for c in batch.columns])]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["record"])


def write_warc(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z",
               bytes_per_file: int = 100_000_000) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to ``folder``.

    A null html is an empty payload. Of the pages that share a payload of at least
    ``LEAST_SHARED`` bytes the one with the largest id is stored, and rows that
    repeat its id too. Line breaks in a url become blanks. A file is closed after as many
    records as make up some ``bytes_per_file`` before packing, by the mean size of a page.
    """
    mean = pages.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)) + 500)).first()[0] or 500
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only payloads found twice are joined, so a page that is unlike all others meets no partner.
    shared = (pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
              .filter(F.col("bytes") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "stored"))
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")).cast("binary")
    block = F.when(revisit, F.lit(b"")).otherwise(F.concat(http, F.col("payload")))
    head = F.concat(
        F.lit(VERSION.decode()), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")), line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", urn("page_id")), r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Payload-Length", F.octet_length("payload").cast("string")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", urn("stored"))))
        .otherwise(""), line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n")).cast("binary")
    records = rows.join(shared, "digest", "left").select(head.alias("head"), block.alias("block")).mapInArrow(
        _pack, "record binary")
    # The text writer puts bytes out unchanged; an empty gzip member is a separator that readers pass over.
    (records.select(F.col("record").cast("string").alias("value")).write
     .option("encoding", "ISO-8859-1").option("lineSep", gzip_member(b"").decode("latin-1"))
     .option("maxRecordsPerFile", max(1, int(bytes_per_file / mean))).text(folder))


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, content and end of the plain record at ``at``; ValueError if it is damaged."""
    if not re.match(rb"WARC/1\.\d\r\n", data[at:at + 10]):
        raise ValueError("no version line")
    body = data.find(END, at)
    if body < 0:
        raise ValueError("no end of the headers")
    headers = {}
    for row in data[at:body].split(b"\r\n")[1:]:
        name, colon, value = row.partition(b":")
        if not colon:
            raise ValueError("a header without a colon")
        headers[name.strip().lower().decode("utf-8", "replace")] = value.strip().decode("utf-8", "replace")
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]+", length):
        raise ValueError("no content length")
    end = body + len(END) + int(length)
    if data[end:end + len(END)] != END:
        raise ValueError("no end mark after the content")
    content = data[body + len(END):end]
    digest = payload_digest(headers)
    if headers.get("warc-type") == "response" and digest and hashlib.sha1(http_payload(content)).hexdigest() != digest:
        raise ValueError("the payload differs from its digest")
    return headers, content, end + len(END)


def payload_digest(headers: dict[str, str]) -> str | None:
    """The SHA-1 digest that the headers state, in hex; most crawlers write it in base32."""
    kind, _, value = headers.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1" or not re.fullmatch("[0-9A-Fa-f]{40}|[A-Za-z2-7]{32}", value):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def http_payload(content: bytes) -> bytes:
    """What follows the HTTP headers."""
    return content.partition(END)[2] if content.startswith(b"HTTP/") else content


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The unpacked gzip member at ``at`` and its end; ValueError if it is damaged."""
    unpack, out, view = zlib.decompressobj(31), [], memoryview(data)
    # In small steps: what is left over at the end is copied, and would else be the rest of the file.
    while not unpack.eof:
        if at >= len(data):
            raise ValueError("gzip: the member is cut short")
        try:
            out.append(unpack.decompress(view[at:at + 4096]))
        except zlib.error as e:
            raise ValueError(f"gzip: {e}") from e
        at = min(len(data), at + 4096)
    return b"".join(out), at - len(unpack.unused_data)


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes, str | None]]:
    """All records of an archive, plain or in gzip members, as ``(offset, length,
    headers, content, None)``, and each stretch of bytes that holds no valid record
    as ``(offset, length, None, b"", problem)``. What lies in a member has the member's place."""
    at, gap, problem = 0, None, None
    opening = re.compile(re.escape(MEMBER) + rb"|WARC/1\.\d\r\n")
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                plain, end = _member(data, at)
                found = list(salvage(plain))  # a member may hold many records
                if found and all(headers is None for _, _, headers, _, _ in found):
                    raise ValueError(found[0][4])
            else:
                headers, content, end = parse_record(data, at)
                found = [(at, end - at, headers, content, None)]
        except ValueError as e:
            if gap is None:
                gap, problem = at, str(e)
            later = opening.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, None, b"", problem
            gap = None
        for _, _, headers, content, trouble in found:
            yield at, end - at, headers, content, trouble
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None, b"", problem


def _page(uri: str | None) -> str | None:
    found = re.fullmatch("<urn:page:(.+)>", uri or "")
    return found[1] if found else None


def _reader(with_payload: bool):
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("kind", pa.string()),
                        ("record_id", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])

    def rows(name: str, data: bytes) -> Iterator[dict]:
        for offset, length, headers, content, problem in salvage(data):
            row = {"file": name, "offset": offset, "length": length, "kind": "gap", "problem": problem}
            if headers is not None:
                row |= {"kind": headers.get("warc-type"), "record_id": _page(headers.get("warc-record-id")),
                        "refers_to": _page(headers.get("warc-refers-to"))}
                if row["kind"] == "revisit":
                    size = headers.get("x-payload-length", "")
                    row |= {"payload_digest": payload_digest(headers),
                            "payload_bytes": int(size) if size.isdigit() else None}
                else:
                    payload = http_payload(content)
                    row |= {"payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload),
                            "payload": payload if with_payload else None}
            yield row

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                held = []
                for row in rows(name.as_py(), content.as_py()):
                    held.append(row)
                    if len(held) == 500:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return read_files


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder`` and, as ``kind`` "gap", every
    stretch of bytes that had to be left out, with the ``problem`` found there.
    One file is read by one task, so archives should stay below some 100 MB."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_reader(with_payload), RECORD)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold."""
    folder = new_folder(spark, "warc")
    write_warc(read(spark, root, "pages"), folder)
    return read_warc(spark, folder, with_payload=False).filter("kind <> 'gap'").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("kind").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))
