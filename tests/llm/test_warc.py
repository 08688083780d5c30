"""WARC read and write tests. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from salesmill.llm import queries
from salesmill.llm.warc_records import encode_record, read_records
from salesmill.llm.warc_source import WarcReader, to_arrow_uri, read_warc, write_warc
from salesmill.llm.web_archive import archive_pages, restore_pages
from tests.comparison import physical_plan, to_sorted_tuples
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS

PAGES_SCHEMA = "page_id long, url string, html string"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\nWARC-IP-Address: 192.0.2.1\r\n"
    b"Note: folded\r\n  line\r\nNote: again\r\nContent-Type: application/http; msgtype=response\r\n"
    b"Content-Length: 29\r\n\r\nHTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: https://b.example/x\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]
LAYOUTS = {
    "plain": b"".join(THIRD_PARTY_RECORDS),
    "a member per record": b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    "one member": gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
}


def read_blocks(data: bytes, *record_types: str) -> list[bytes]:
    return [
        record.block
        for record in read_records(
            io.BytesIO(data), lambda headers: headers["warc-type"] in record_types, True
        )
    ]


def test_sample_round_trip_preserves_payload_sizes_and_digests(spark, larger_data):
    expected = []
    for page in pq.read_table(f"{larger_data}/pages.parquet").to_pylist():
        payload = (page["html"] or "").encode()
        expected.append(
            (
                page["page_id"],
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            )
        )
    result = queries.warc_round_trip(spark, larger_data)
    assert to_sorted_tuples(
        result, "page_id", "payload_bytes", "payload_digest"
    ) == sorted(expected)


@pytest.mark.parametrize("gzip_level, min_bytes", [(3, 0), (0, 4)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, no_broadcasts, gzip_level, min_bytes
):
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LAYOUTS["plain"].decode(),
        "<p>é</p>" * 700_000,
        "alone",
    ]
    pages = [
        (page_id, f"http://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    pages += [
        (90, None, "same"),
        (90, None, "same"),
        (None, "u", "same"),
        (-1, "u\r\nWARC-Type: request", "same"),
    ]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        {name: lit(0) for name in ("sum", *CONFLICTING_COLUMN_NAMES)}
    )
    archive_pages(
        pages_df, str(tmp_path), min_bytes, gzip_level=gzip_level, file_bytes=1000
    )

    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_bytes
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                (url or "about:blank").replace("\r\n", "%0D%0A"),
                *type_and_reference,
                payload,
            )
        )
    assert sorted(
        to_sorted_tuples(restore_pages(spark, str(tmp_path))), key=repr
    ) == sorted(expected, key=repr)
    archive_bytes = b"".join(
        gzip.decompress(f.read_bytes()) if gzip_level else f.read_bytes()
        for f in tmp_path.iterdir()
    )
    assert archive_bytes.count(b"WARC/1.1\r\n") == len(pages)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/new")
    assert restore_pages(spark, f"{tmp_path}/new").collect() == []


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_third_party_archives_and_detects_corruption(layout):
    data = LAYOUTS[layout]
    assert read_blocks(data, "warcinfo", "request") == [b"info", b""]
    records = list(
        read_records(io.BytesIO(data), lambda headers: True, with_blocks=False)
    )
    assert [record.headers.get("note") for record in records] == [
        None,
        "folded line, again",
        None,
    ]
    for corrupt_data in (data[: len(data) * 2 // 3 + 30], data + b"junk"):
        with pytest.raises(ValueError):
            read_blocks(corrupt_data, "warcinfo")


def test_skipped_payload_is_not_decompressed(rng):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, rng.randbytes(100_000), 3)
    )
    corrupt_record[50_000:90_000] = bytes(40_000)
    data = bytes(corrupt_record) + encode_record(
        {"WARC-Type": "response"}, b"wanted", 3
    )
    assert read_blocks(data, "response") == [b"wanted"]
    with pytest.raises(ValueError, match="damaged"):
        read_blocks(data, "resource")


def test_header_predicate_pushdown_preserves_sql_semantics(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(LAYOUTS["a member per record"])
    (tmp_path / "_unfinished.warc.gz").write_bytes(LAYOUTS["a member per record"])
    schema = "record_type string, target_uri string, content_length long, warc_ip_address string, payload binary"
    records_df = read_warc(spark, str(tmp_path), schema)
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    assert to_sorted_tuples(in_memory_df, "payload") == [
        (b"",),
        (b"WARC/1.0\r\n",),
        (b"info",),
    ]
    for predicate in (
        "record_type IN ('request', 'response') AND content_length > 0",
        "target_uri NOT LIKE 'https%' AND target_uri LIKE '%example%'",
        "NOT warc_ip_address <=> '192.0.2.1' AND target_uri IS NULL",
    ):
        assert "Filter (" not in physical_plan(records_df.filter(predicate))
        assert (
            to_sorted_tuples(records_df.filter(predicate))
            == to_sorted_tuples(in_memory_df.filter(predicate))
            != []
        )
    assert records_df.count() == 3


def test_records_can_be_copied_between_archives(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([(1, "u", "a"), (2, "v", "a")], PAGES_SCHEMA),
        f"{tmp_path}/first",
    )
    target_dir = tmp_path / "crawl #2 é 100%25"
    write_warc(read_warc(spark, f"{tmp_path}/first"), f"file:{target_dir}")
    copied_df = restore_pages(spark, f"file://{target_dir}")
    assert to_sorted_tuples(copied_df) == [
        (1, "u", "revisit", 2, b"a"),
        (2, "v", "response", None, b"a"),
    ]
    assert any(target_dir.glob("*.warc.gz"))


def test_converts_remote_spark_paths_to_arrow_uris():
    assert (
        to_arrow_uri("s3a://made-up/crawl=2024/new pages")
        == "s3://made-up/crawl=2024/new%20pages"
    )
    assert (
        to_arrow_uri("hdfs://host.example:8020/crawl")
        == "hdfs://host.example:8020/crawl"
    )


def test_payload_starts_after_first_blank_line_regardless_of_line_endings(
    spark, tmp_path
):
    responses = [
        (b"HTTP/1.0 200 OK\nServer: x\n\n", b"one\r\n\r\ntwo"),
        (b"HTTP/1.0 200 OK\r\nServer: x\n\r\n", b"page"),
        (b"HTTP/1.1 200 OK\r\n\r\n", b"\n\npage"),
        (b"HTTP/1.1 304 Not Modified\r\n", b""),
    ]
    headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(encode_record(headers, b"".join(r), None) for r in responses)
    )
    assert (
        to_sorted_tuples(
            read_warc(spark, str(tmp_path), "http_head binary, payload binary")
        )
        == responses
    )


def test_failed_write_commits_no_records(spark, tmp_path):
    records_df = spark.range(40, numPartitions=4).selectExpr(
        "'resource' AS record_type",
        "nullif(string(id), '39') AS record_id",
        "'2024-03-01T00:00:00Z' AS date",
    )
    with pytest.raises(Exception, match="Every record needs"):
        write_warc(records_df, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_files_are_packed_into_partitions(tmp_path):
    for i, size in enumerate([500, 60, 40, 30, 20]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    reader = WarcReader(StructType(), {"path": str(tmp_path), "partition_bytes": 100})
    assert [len(partition.paths) for partition in reader.partitions()] == [1, 2, 2]
