import base64
import gzip
import hashlib
import io

import pytest

from shopscope.llm import warc
from shopscope.llm.queries import page_archive


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_pages_match_a_plain_count(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()
    digest = {id(p): base64.b32encode(hashlib.sha1((p["html"] or "").encode()).digest()).decode() for p in pages}
    first = {}
    for p in pages:
        if p["page_id"] is not None:
            first[digest[id(p)]] = min(first.get(digest[id(p)], p["page_id"]), p["page_id"])
    expected = []
    for p in pages:
        keep = first.get(digest[id(p)])
        revisit = keep is not None and keep != p["page_id"]
        expected.append((p["page_id"], len((p["html"] or "").encode()), digest[id(p)], "revisit" if revisit else "response", keep if revisit else None))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in page_archive(spark, f"{data_root}/{folder}").collect())


def test_filters_reach_the_source_and_skip_payloads(spark, data_root, tmp_path):
    pages = spark.createDataFrame([(1, "http://a b", "x" * 200_000), (2, None, "x" * 200_000), (3, "u", None)], "page_id long, url string, html string")
    warc.write_archive(warc.records(pages), f"file://{tmp_path}/w")
    revisits = warc.read_archive(spark, f"file://{tmp_path}/w").where("record_type = 'revisit'")
    assert [(r["record_id"], r["refers_to"], r["payload_bytes"], r["payload"]) for r in revisits.collect()] == [("urn:page:2", "urn:page:1", 200_000, None)]
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert "Filter (record_type" not in plan
    names = warc.read_archive(spark, f"file://{tmp_path}/w", ["record_id", "payload_bytes"])
    assert {tuple(r) for r in names.collect()} == {("urn:page:1", 200_000), ("urn:page:2", 200_000), ("urn:page:3", 0)}


def test_reads_archives_of_other_writers(spark, tmp_path):
    def record(i, body):
        block = f"HTTP/1.1 200 OK\r\nX: y\r\n\r\n{body}".encode()
        return f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <r{i}>\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n"
    bodies = ["one", "", "two\r\n\r\n" * 40_000]
    (tmp_path / "plain.warc").write_bytes(info + b"".join(record(i, b) for i, b in enumerate(bodies)))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(info) + b"".join(gzip.compress(record(i + 3, b)) for i, b in enumerate(bodies)))
    found = warc.read_archive(spark, f"file://{tmp_path}").where("record_type = 'response'").orderBy("record_id").collect()
    assert [bytes(r["payload"]).decode() for r in found] == bodies * 2
    assert [r["payload_bytes"] for r in found] == [len(b) for b in bodies] * 2


def test_headers_of_any_length(spark, tmp_path):
    noise = "".join(hashlib.sha256(bytes([i % 256, i // 256])).hexdigest() for i in range(4000))
    urls = ["data:," + noise[:n] for n in (65_200, 65_300, 65_400, 65_500, 256_000)]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id long, url string, html string")
    warc.write_archive(warc.records(pages), f"file://{tmp_path}/packed")
    (tmp_path / "plain").mkdir()
    date = "2024-01-01T00:00:00Z"
    rows = [{"record_id": f"urn:page:{i}", "record_type": "response", "target_uri": u, "payload_digest": "", "payload_bytes": 6, "payload": f"page {i}".encode()} for i, u in enumerate(urls)]
    (tmp_path / "plain/a.warc").write_bytes(b"".join(warc.format_record(r, date) for r in rows))
    for folder in ("packed", "plain"):
        found = warc.read_archive(spark, f"file://{tmp_path}/{folder}").orderBy("record_id").collect()
        assert [(r["target_uri"], r["payload_bytes"], bytes(r["payload"])) for r in found] == [(u, 6, f"page {i}".encode()) for i, u in enumerate(urls)]


@pytest.mark.parametrize("payload", [40, 3_000_000])
def test_short_records_are_read_once_and_long_payloads_skipped(payload):
    """3,000 short records cost about the file's size; of long ones little more than the headers is read."""
    bodies = [hashlib.shake_256(bytes([i % 256])).digest(payload) for i in range(3000 if payload < 100 else 8)]
    rows = [{"record_id": f"r{i}", "record_type": "response", "target_uri": "u", "payload_digest": "", "payload_bytes": payload, "payload": b} for i, b in enumerate(bodies)]
    archive = b"".join(warc.pack_member(warc.format_record(r, "2024-01-01T00:00:00Z")) for r in rows)

    class Counted(io.BytesIO):
        taken = 0

        def size(self):
            return len(archive)

        def read(self, n=-1):
            data = super().read(n)
            self.taken += len(data)
            return data

    stream = Counted(archive)
    found = [warc.parse_headers(start)[0]["warc-record-id"] for start, _ in warc._records(warc.ReadAhead(stream))]
    assert found == [f"<r{i}>" for i in range(len(rows))]
    assert stream.taken <= (len(archive) if payload < 100 else 8 * (320 << 10))


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(warc.records(pages), f"file://{tmp_path}/none")
    assert warc.read_archive(spark, f"file://{tmp_path}/none").count() == 0
