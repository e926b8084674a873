"""WARC records round-trip through the archive byte for byte. All test pages are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    fetch_sql_rows,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_rows, sample_dir
from varve.llm import warc
from varve.llm.queries import archived_pages
from varve.llm.queries_sql import ARCHIVED_PAGES

CAPTURED_AT = "2024-05-01T12:00:00Z"
FAKE_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
PAGES = [
    (20 - n, f"https://example.org/é {n}\r\nWARC-Page-ID: 0" if n % 4 else None, html)
    for n, html in enumerate([*EDGE_CASE_TEXTS, FAKE_RECORD, "<p>" * 400_000] * 3)
]


def make_warc_records(spark, rows, **options) -> warc.WarcRecords:
    return warc.pages_to_records(
        with_conflicting_columns(table(spark, "pages", rows)), CAPTURED_AT, **options
    )


def test_sample_matches_reference_sql(spark):
    source_dir = sample_dir("sf0.01")
    assert collect_sorted_rows(archived_pages(spark, source_dir)) == fetch_sql_rows(
        ARCHIVED_PAGES, source_dir
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "none"])
def test_edge_case_pages_match_reference_sql(spark, tmp_path, pages):
    source_dir = write_tables(tmp_path, pages=pages)
    assert collect_sorted_rows(archived_pages(spark, source_dir)) == fetch_sql_rows(
        ARCHIVED_PAGES, source_dir
    )


def test_records_are_well_formed_and_revisits_reference_their_response(
    spark, target_dir
):
    archive = warc.WarcArchive(spark, target_dir)
    archive.add(make_warc_records(spark, PAGES))
    assert archive.payloads().count() == 7
    responses, revisits = set(), set()
    for record, payload in collect_sorted_rows(archive.records()):
        header, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha1:{b32encode(sha1(payload).digest()).decode()}"
        )
        body = rest[:-4].partition(b"\r\n\r\n")[2]
        if fields["WARC-Type"] == "response":
            responses.add((fields["WARC-Record-ID"], body))
        else:
            assert not body
            revisits.add((fields["WARC-Refers-To"], payload))
    assert revisits == responses


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, target_dir):
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "larger"), (3, "u", "larger")]
    archive = warc.WarcArchive(spark, target_dir)
    archive.add(
        make_warc_records(spark, [*rows, (None, "u", "larger")], min_revisit_bytes=5)
    )
    fields = (
        warc.get_header_field(F.col("head"), name)
        for name in (warc.PAGE_FIELD, "WARC-Type")
    )
    expected = [(None, "revisit"), *((page_id, "response") for page_id in "1233")]
    assert collect_sorted_rows(archive.heads().select(*fields)) == expected


def test_external_warc_files_round_trip_unchanged(spark, tmp_path):
    def make_record(warc_type, content_type, block):
        header = (
            f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\n"
        )
        return (
            f"{header}content-length:{len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    body = bytes(range(256)) + FAKE_RECORD.encode() + b"\xf0"
    originals = [
        make_record("warcinfo", "application/warc-fields", b""),
        make_record("request", "application/http", b"GET / HTTP/1.1\r\n"),
        make_record("resource", "image/png", body),
        make_record(
            "response", "Application/HTTP", b"HTTP/1.1 200 \xe9\r\n\r\n" + body
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(originals))
    (tmp_path / "in/packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, originals))
    )

    archive = warc.WarcArchive(spark, str(tmp_path / "archive"))
    for name in ("plain.warc", "packed.warc.gz"):
        archive.add(
            warc.split_records(warc.read_files(spark, str(tmp_path / "in" / name)))
        )
    assert collect_sorted_rows(archive.payloads().select("payload")) == [
        (b"",),
        (body,),
    ]
    warc.write_files(archive.records(), str(tmp_path / "out"))
    exported = collect_sorted_rows(warc.read_files(spark, str(tmp_path / "out")))
    assert [record for (record,) in exported] == sorted(originals * 2)


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(FAKE_RECORD.encode()[4:-6])
    with pytest.raises(PySparkException, match="malformed record"):
        warc.read_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("stored", [1, 0], ids=["damaged", "missing"])
def test_corrupt_or_missing_payload_raises(spark, target_dir, stored):
    headers_df = make_warc_records(spark, [(1, "u", "right")]).heads
    headers_df.write.parquet(str(Path(target_dir, "heads")))
    # Deliberately corrupted for the test.
    payloads_df = headers_df.select("address", F.lit(b"wrong").alias("payload")).limit(
        stored
    )
    payloads_df.write.parquet(str(Path(target_dir, "payloads")))
    with pytest.raises(PySparkException, match="missing or damaged payload"):
        warc.WarcArchive(spark, target_dir).records().collect()
