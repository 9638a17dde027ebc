"""Tests for WARC I/O. All pages are synthetic, and some archives are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from formline.llm import queries, warc
from formline.llm.warc_records import Capture, build_page_record, read_records
from tests.helpers import assert_same_rows, read_rows, collect_rows, settings
from tests.llm.corpora import (
    LARGE_TABLE_SETTINGS,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)

SMALL_FILE_OPTIONS = {"file_bytes": 6000, "min_shards": 4}
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

_HTML = [
    *EDGE_CASE_TEXTS,
    *[generate_text("copied", 400)] * 30,
    *["x" * 999, "é" * 500] * 2,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    generate_text("very long", 200_000),
    *(generate_text(n, 10 * n) for n in range(40)),
]
PAGES = [
    (i - 3, f"https://host{i * 7 % 11}.example/{i}", html)
    for i, html in enumerate(_HTML)
]
PAGES += [
    PAGES[15],
    PAGES[40],
    (None, "https://example.com/馬", "no id"),
    (500, None, "no address"),
]


def create_pages_df(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def expected_metadata(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        duplicate_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and len(payload) >= 1000
        ]
        canonical_id = max(duplicate_ids, default=page_id)
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def read_archive_bytes(folder):
    return {file.name: file.read_bytes() for file in folder.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an archive")
    pages_df = with_clashing_columns(
        create_pages_df(spark, PAGES), "key", "payload", "shard", "original"
    )
    warc.write_warc(pages_df, str(folder), **SMALL_FILE_OPTIONS)
    return folder


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, archive):
    records_df = warc.resolve_revisits(warc.read_warc(spark, str(archive)))
    assert_same_rows(records_df.select(METADATA_COLUMNS), expected_metadata(PAGES))
    expected_pages = [
        (page_id, url, (html or "").encode()) for page_id, url, html in PAGES
    ]
    assert_same_rows(records_df.select("page_id", "url", "payload"), expected_pages)


def test_files_are_sorted_by_url_rolled_by_size_and_listed_in_manifest(spark, archive):
    manifest = warc.read_manifest(spark, str(archive)).orderBy("file").collect()
    files = read_archive_bytes(archive)
    assert {path.name for path in archive.iterdir()} == {
        "manifest",
        *(entry.file for entry in manifest),
    }
    assert len(manifest) > len({entry.shard for entry in manifest}) > 1
    urls = []
    for entry in manifest:
        remaining_bytes, records = files[entry.file], []
        assert (entry.n_bytes, entry.sha256) == (
            len(remaining_bytes),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        assert entry.n_bytes <= SMALL_FILE_OPTIONS["file_bytes"] or entry.n_records == 1
        while remaining_bytes:
            decompressor = zlib.decompressobj(31)
            ((headers, _),) = read_records(
                io.BytesIO(decompressor.decompress(remaining_bytes))
            )
            records.append(headers)
            remaining_bytes = decompressor.unused_data
        assert (
            records[0]["warc-type"] == "warcinfo"
            and len(records) == entry.n_records + 1
        )
        urls += [headers["warc-target-uri"] for headers in records[1:]]
    assert urls == sorted(urls)


def test_output_is_deterministic_across_row_order_partitioning_and_retries(
    spark, archive, tmp_path, monkeypatch
):
    pages_df = create_pages_df(spark, PAGES[::-1]).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(warc.storage, "rename")
        warc.write_warc(pages_df, str(tmp_path), **SMALL_FILE_OPTIONS)
    with pytest.raises(FileNotFoundError, match="no finished archive"):
        warc.read_warc(spark, str(tmp_path))
    with settings(spark, LARGE_TABLE_SETTINGS):
        warc.write_warc(pages_df, str(tmp_path), **SMALL_FILE_OPTIONS)
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(tmp_path))


def test_dates_are_utc_and_read_fails_on_missing_records(spark, tmp_path):
    fetched_at = lit(datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        warc.write_warc(
            create_pages_df(spark, PAGES[:1]).withColumn("at", fetched_at),
            str(tmp_path),
            fetched_at="at",
        )
    assert collect_rows(warc.read_warc(spark, str(tmp_path)).select("date")) == [
        ("2024-05-06T07:08:09Z",)
    ]
    next(tmp_path.glob("*.warc.gz")).write_bytes(gzip.compress(b""))
    with pytest.raises(Exception, match="manifest promises"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_warc(create_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert warc.resolve_revisits(warc.read_warc(spark, str(tmp_path))).isEmpty()


def test_url_is_escaped_to_prevent_header_injection():
    record = build_page_record(
        Capture(1, "https://a.example/ b\r\nWARC-Type: revisit", None), b"page"
    )
    ((headers, payload),) = read_records(io.BytesIO(record))
    assert (headers["warc-type"], payload) == ("response", b"page")
    assert (
        headers["warc-target-uri"] == "https://a.example/%20b%0D%0AWARC-Type:%20revisit"
    )


@pytest.mark.parametrize(
    "damage",
    [lambda r: r[:-9], lambda r: r[:40], lambda r: r.replace(b"page", b"pace")],
)
def test_rejects_corrupt_record(damage):
    with pytest.raises(ValueError, match="damaged"):
        list(
            read_records(
                io.BytesIO(
                    damage(build_page_record(Capture(1, "a", None), b"a whole page"))
                )
            )
        )


def test_report_contains_metadata_for_every_page(spark, sample_dir, tmp_path):
    pages = [tuple(page.values()) for page in read_rows(f"{sample_dir}/pages.parquet")]
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir, tmp_path).select(METADATA_COLUMNS),
        expected_metadata(pages),
    )
