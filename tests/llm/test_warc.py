"""Archives read back in ranges, with equal payloads stored once."""

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from bizframes.llm import warc
from bizframes.llm.storage import resolve
from bizframes.session import fresh_dir
from bizframes.sources.tables import load_table


def expected(rows):
    last = {}
    for i, html in rows:
        if len((html or "").encode()) >= 1000:
            last[html] = max(i, last.get(html, i))
    out = {}
    for i, html in rows:
        data, kept = (html or "").encode(), last.get(html, i)
        out[i] = (len(data), hashlib.sha1(data).hexdigest(), "response" if kept == i else "revisit", None if kept == i else kept)
    return out


def test_ranges_find_each_record_once(spark, monkeypatch):
    rng = random.Random(6)
    # Payloads made up for the test: gzip data and magic numbers inside, copies, empty and very long ones.
    bodies = [None, "", "é" * 499, "é" * 500, "é" * 500, "x" * 1000, "x" * 1000, "".join(rng.choice("abcdefgh\r\n\x1f") for _ in range(300_000))]
    bodies += ["".join(chr(rng.randrange(32, 1000)) for _ in range(rng.randrange(3000))) for _ in range(200)]
    rows = list(enumerate(bodies))
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\n?", b) for i, b in rows], "page_id long, url string, html string")
    raw = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("body"))
    binary = spark.createDataFrame([(10_000, None, gzip.compress(b"WARC/1.0 no record") * 300 + warc.MAGIC * 50)], raw.schema)
    files = warc.write_archives(warc.mark_revisits(raw.unionByName(binary)), fresh_dir(spark, "archives"))
    monkeypatch.setattr(warc, "RANGE_BYTES", 3_000)
    got = {int(r.record_id.rsplit(":")[-1]): r for r in warc.read_archives(files).collect()}
    assert len(got) == len(rows) + 1 == files.agg(F.sum("records")).first()[0]
    want = expected(rows)
    for i, body in rows:
        r = got[i]
        assert (r.payload_bytes, r.payload_digest, r.record_type) == want[i][:3]
        assert r.payload == (None if r.record_type == "revisit" else (body or "").encode())
    fs, path = resolve(files.first().path)
    assert gzip.decompress(fs.open_input_file(path).read()).startswith(b"WARC/1.1\r\n")


def test_pages_table(spark, tiny_dir):
    rows = [(r.page_id, r.html) for r in load_table(spark, tiny_dir, "pages").collect()]
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.page_archive(spark, tiny_dir).collect()}
    assert got == expected(rows)
    none = load_table(spark, tiny_dir, "pages").limit(0).select("page_id", "url", F.lit(b"").alias("body"))
    assert warc.read_archives(warc.write_archives(warc.mark_revisits(none), fresh_dir(spark, "archives"))).count() == 0
