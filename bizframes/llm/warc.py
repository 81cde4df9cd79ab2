"""Web archives: pages written as compressed WARC files, and a reader that splits such files.

Each record is a gzip member of its own, which is what makes an archive splittable. The reader hands
out byte ranges of all files. A task looks for the gzip magic number in its range, takes a hit for a
member only if it unpacks to a record header, and owns the records that start inside its range,
reading past the end to finish the last one.

Payloads that occur more than once are stored once: the page with the largest id keeps the response,
and the others become revisit records that name it, with the digest and length of the full payload.
"""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizframes.llm.storage import read_range, replacing_output
from bizframes.session import fresh_dir, stage
from bizframes.sources.tables import load_table

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 4 << 20
FILE_BYTES = 256 << 20
LINE = b"\r\n"
RECORD_SCHEMA = "path string, offset long, record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record_bytes(record_type: str, record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as a gzip member; a revisit holds only the HTTP header of its full payload."""
    http = LINE.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload), b"", b""])
    block = http if record_type == "revisit" else http + payload
    fields = [("WARC-Type", record_type), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Target-URI", " ".join(uri.split())),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", "sha1:" + hashlib.sha1(payload).hexdigest())]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head + LINE + block + LINE + LINE) + packer.flush()


def page_id_uri(page_id) -> str:
    return f"urn:page:{page_id}"


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``body``) with ``refers_to``: the page whose equal payload is kept."""
    keyed = pages.withColumn("digest", F.sha1("body"))
    kept = (keyed.where(F.octet_length("body") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
            .where("copies > 1").select("digest", "kept"))
    return keyed.join(kept, "digest", "left").withColumn("refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept"))).drop("digest", "kept")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``body`` and ``refers_to`` rows as archives in ``folder``.

    Every task writes files of its own. Returns ``path``, ``bytes`` and ``records`` of each file, which
    is also what to read: a file left by a task that failed or was repeated isn't listed.
    """
    def run(batches):
        rows = ((i.as_py(), u.as_py(), b.as_py(), r.as_py()) for batch in batches for i, u, b, r in zip(*(batch.column(c) for c in ("page_id", "url", "body", "refers_to"))))
        row = next(rows, None)
        while row:
            # The name follows from the first record, so a repeated task replaces its own file.
            path, size, records = f"{folder}/pages-{row[0]}.warc.gz", 0, 0
            with replacing_output(path) as out:
                while row and size < FILE_BYTES:
                    page, url, body, refers_to = row
                    data = record_bytes("response" if refers_to is None else "revisit", page_id_uri(page), url or "", body, None if refers_to is None else page_id_uri(refers_to))
                    out.write(data)
                    size, records, row = size + len(data), records + 1, next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [records]})
    return stage(pages.select("page_id", "url", "body", "refers_to").mapInArrow(run, "path string, bytes long, records long"), "archive-files")


def _member_at(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The unpacked record whose gzip member starts at ``at``, and where it ends; none when no record does.

    Raises ``EOFError`` when the member goes on after ``data``.
    """
    unpacker = zlib.decompressobj(31)
    try:
        head = unpacker.decompress(data[at:at + 4096], 16)
        if head and not head.startswith(b"WARC/1."[:len(head)]):
            return None
        record = head + unpacker.decompress(unpacker.unconsumed_tail + data[at + 4096:])
    except zlib.error:
        return None
    if not unpacker.eof:
        raise EOFError
    return (record, len(data) - len(unpacker.unused_data)) if record.startswith(b"WARC/1.") else None


def parse_record(record: bytes) -> dict:
    """Header fields (lower-cased names), and the payload behind the block's HTTP header."""
    head, _, rest = record.partition(LINE + LINE)
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", len(rest)))]
    http, _, payload = block.partition(LINE + LINE) if block.startswith(b"HTTP/") else (b"", b"", block)
    lengths = [line.partition(b":")[2] for line in http.split(LINE) if line.lower().startswith(b"content-length:")]
    return {"fields": fields, "payload": payload, "payload_bytes": int(lengths[0]) if lengths else len(payload)}


def records_in_range(path: str, start: int, end: int, size: int):
    """(offset, record) of each record that starts in ``[start, end)`` of a file of ``size`` bytes."""
    data, at = read_range(path, start, min(size, end + 65_536) - start), 0
    while (at := data.find(MAGIC, at)) >= 0 and start + at < end:
        try:
            member = _member_at(data, at)
        except EOFError:
            if start + len(data) >= size:
                at += 1
                continue
            data += read_range(path, start + len(data), max(1 << 20, len(data) // 2))
            continue
        if member is None:
            at += 1
        else:
            yield start + at, member[0]
            at = member[1]


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives in ``files`` (``path``, ``bytes``), one row each.

    The payload of a revisit is null; its digest and length are those of the full payload.
    """
    ranges = files.select("path", "bytes", F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {RANGE_BYTES}L)")).alias("start"))
    bare = lambda v: v.strip("<>") if v else None

    def run(batches):
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                for offset, record in records_in_range(part["path"], part["start"], part["start"] + RANGE_BYTES, part["bytes"]):
                    found = parse_record(record)
                    fields = found["fields"]
                    revisit = fields.get("warc-type") == "revisit"
                    rows.append({"path": part["path"], "offset": offset, "record_type": fields.get("warc-type"), "record_id": bare(fields.get("warc-record-id")),
                                 "target_uri": fields.get("warc-target-uri"), "refers_to": bare(fields.get("warc-refers-to")), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 "payload_bytes": found["payload_bytes"], "payload": None if revisit else found["payload"]})
                    held += len(found["payload"])
                    if held > RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(n, kinds[k]) for n, k in (c.split(" ") for c in RECORD_SCHEMA.split(", "))])
    # A task for each few ranges: their rows are tiny, so Spark would put them all in one.
    tasks = (files.agg(F.sum("bytes")).first()[0] or 0) // RANGE_BYTES + 1
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, RECORD_SCHEMA)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages table written as archives and read back: payload size, digest and kind of every record.

    A null html is an empty payload, and a null url an empty one. Rows without an id are left out.
    """
    pages = load_table(spark, tables_dir, "pages").where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("body"))
    files = write_archives(mark_revisits(pages), fresh_dir(spark, "archives"))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast(T.LongType())
    return read_archives(files).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                       F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
