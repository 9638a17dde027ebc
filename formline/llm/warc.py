"""Write pages to sharded WARC files and read them back.

The same pages and settings produce byte-identical files on any cluster. Records are sorted by URL
and range-partitioned into equal-sized shards using exact rather than sampled boundaries. Each task
writes one shard, with one gzip member per record, and rolls over to a new file when the next member
would exceed the size limit.

Files are written to a temporary path and renamed once complete. The final name includes a content
digest, so retried and speculative tasks are idempotent. The manifest is committed last, also by
rename, and readers only open the files it lists.

Tasks access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    current_timezone,
    date_format,
    isnull,
    left,
    length,
    lit,
    lpad,
    sha2,
    struct,
    to_utc_timestamp,
    unhex,
    xxhash64,
)

from formline.llm.batches import map_rows
from formline.llm.warc_records import (
    DEFAULT_URL,
    PAGE_ID_FIELD,
    Capture,
    build_warcinfo_record,
    warc_digest_to_hex,
    build_page_record,
    read_records,
)
from formline.operators.ranking import with_exclusive_running_total
from formline.operators.skew import repartition_for_fan_out, adaptive_skew_join
from formline.sources import storage

MANIFEST_SCHEMA = (
    "file string, shard int, n_records long, n_bytes long, sha256 string, "
    "first_url string, last_url string"
)
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload_bytes long, payload binary"
)
# Capped because shard boundaries are collected and broadcast. Past this limit, shards grow instead.
_MAX_SHARDS = 200_000
# The sort key is a URL prefix of this length plus the page id, which keeps the boundaries small.
_KEY_CHARS = 200
_HEADER_BYTES = 500
_GZIP_OPTIONS = {"level": 6, "wbits": 31}


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else folder)


def _plan_shards(
    index: DataFrame, shard_bytes: int, min_shards: int
) -> tuple[Column, int]:
    """Return a column that maps ``key`` to a size-balanced shard, and the number of shards."""
    weights = index.select("key", (col("size") + _HEADER_BYTES).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 1
    per_shard = math.ceil(
        total / min(max(min_shards, math.ceil(total / shard_bytes)), _MAX_SHARDS)
    )
    offsets = with_exclusive_running_total(weights, [], ["key"], "weight", "before")
    is_boundary = col("before") % per_shard + col("weight") >= per_shard
    splits = offsets.filter(
        is_boundary & (col("before") + col("weight") < total)
    ).select("key")
    bounds = index.sparkSession.sparkContext.broadcast(
        sorted({key for key, in splits.collect()})
    )

    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds.value, key) for key in keys.to_pylist()], pa.int32()
        )

    return arrow_udf(assign_shards, "int")("key"), len(bounds.value) + 1


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages with duplicate payloads, each with the ``original`` capture it refers to."""
    eligible = index.filter(col("size") >= min_bytes)
    originals = eligible.groupBy("sha256").agg(
        F.max("capture").alias("original"), count("*").alias("n")
    )
    duplicates = adaptive_skew_join(
        eligible, originals.filter(col("n") > 1), ["sha256"]
    )
    return duplicates.filter(col("capture") != col("original")).select(
        "key", "capture", "content_hash", "original"
    )


def _compress_records(rows: Iterable[tuple]) -> Iterator[tuple[Capture, bytes]]:
    """Compress a shard's records. A revisit marker row must immediately precede its page."""
    for (capture, _), group in groupby(rows, itemgetter(1, 2)):
        capture, original = Capture(**capture), None
        for *_, original_fields, payload in group:
            if original_fields:
                original = Capture(**original_fields)
            else:
                yield capture, zlib.compress(
                    build_page_record(capture, payload, original), **_GZIP_OPTIONS
                )


def _roll_files(
    members: Iterable[tuple[Capture, bytes]], prefix: str, file_bytes: int
) -> Iterator[tuple[str, Capture | None, bytes]]:
    """Assign gzip members to size-limited files, starting each with a ``warcinfo`` record."""
    name, remaining_bytes, n_files = None, 0, 0
    for capture, member in members:
        if len(member) > remaining_bytes:
            name = f"{prefix}-{n_files:05d}"
            n_files = n_files + 1
            warcinfo = zlib.compress(
                build_warcinfo_record(f"{name} {capture}", capture.date),
                **_GZIP_OPTIONS,
            )
            remaining_bytes = file_bytes - len(warcinfo)
            yield name, None, warcinfo
        remaining_bytes -= len(member)
        yield name, capture, member


def _write_shards(
    rows: Iterator[tuple], folder: str, staging: str, file_bytes: int
) -> Iterator[tuple]:
    filesystem, root = _resolve_file_system(folder)
    for shard, records in groupby(rows, itemgetter(0)):
        filesystem.create_dir(f"{root}/{staging}")
        file_members = _roll_files(
            _compress_records(records), f"pages-{shard:06d}", file_bytes
        )
        for name, members in groupby(file_members, itemgetter(0)):
            temp_path = f"{root}/{staging}/{name}-{uuid.uuid4().hex}.open"
            digest = hashlib.sha256()
            n_records = 0
            n_bytes = 0
            first = None
            last = None
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as out:
                for _, last, member in members:
                    out.write(member)
                    digest.update(member)
                    first = first or last
                    n_records += last is not None
                    n_bytes += len(member)
            file = f"{name}-{digest.hexdigest()[:16]}.warc.gz"
            filesystem.move(temp_path, f"{root}/{file}")
            yield file, shard, n_records, n_bytes, digest.hexdigest(), first.url, last.url


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    fetched_at: str | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 100_000_000,
    shard_bytes: int = 512_000_000,
    min_shards: int = 32,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    The payload is the UTF-8 encoded page. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is the ``response`` and the others are ``revisit``
    records that refer to it. ``fetched_at`` names the timestamp column used for record dates.
    ``shard_bytes`` is the target uncompressed shard size. ``file_bytes`` limits the compressed file
    size, unless a single record is larger. Raises ``FileExistsError`` if the folder has a manifest.

    Null HTML is written as an empty payload. A missing URL defaults to ``about:blank``, a missing
    date defaults to the Unix epoch, and a missing id is omitted. Spaces and control characters in
    URLs are percent-encoded. Duplicate rows are all written. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = storage.qualify_path(spark, folder)
    staging = f"staging-{uuid.uuid4().hex}"
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a finished archive")
    fetch_time = (col(fetched_at) if fetched_at else lit(None)).cast("timestamp")
    date = date_format(
        to_utc_timestamp(fetch_time, current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    page_id = col("page_id").cast("long")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    sort_key = concat_ws(
        " ", left("url", lit(_KEY_CHARS)), lpad(F.hex(page_id), 16, "0")
    )
    records = pages.select(
        sort_key.cast("binary").alias("key"),
        struct(page_id.alias("page_id"), "url", date.alias("date")).alias("capture"),
        xxhash64(payload).alias("content_hash"),
        payload.alias("payload"),
    )
    # Compute shards and revisits from metadata alone so that payloads are shuffled only once.
    metadata = {
        "size": length("payload").cast("long"),
        "sha256": unhex(sha2("payload", 256)),
    }
    index = storage.materialize(records.withColumns(metadata).drop("payload"))
    shard, n_shards = _plan_shards(index, shard_bytes, min_shards)
    sorted_records = (
        records.unionByName(
            _find_revisits(index, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("key", "capture", "content_hash", isnull("original"))
        .select("shard", "capture", "content_hash", "original", "payload")
    )
    write = partial(
        _write_shards, folder=folder, staging=staging, file_bytes=file_bytes
    )
    try:
        map_rows(sorted_records, write, MANIFEST_SCHEMA).write.json(
            f"{folder}/{staging}/manifest"
        )
        storage.rename(spark, f"{folder}/{staging}/manifest", f"{folder}/manifest")
    finally:
        storage.delete_folder(spark, f"{folder}/{staging}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard, record count, size, digest and URL range of each committed WARC file."""
    if not storage.exists(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.json(f"{folder}/manifest", MANIFEST_SCHEMA, mode="FAILFAST")


def _read_files(rows: Iterator[tuple], folder: str, payloads: bool) -> Iterator[tuple]:
    filesystem, root = _resolve_file_system(folder)
    for file, n_remaining in rows:
        with filesystem.open_input_stream(
            f"{root}/{file}", compression=None
        ) as compressed:
            for fields, payload in read_records(gzip.GzipFile(fileobj=compressed)):
                if fields["warc-type"] == "warcinfo":
                    continue
                n_remaining -= 1
                page_id, url = (
                    fields.get(PAGE_ID_FIELD.lower()),
                    fields["warc-target-uri"],
                )
                yield (
                    file,
                    fields["warc-record-id"],
                    fields["warc-type"],
                    page_id and int(page_id),
                    None if url == DEFAULT_URL else url,
                    fields["warc-date"],
                    warc_digest_to_hex(fields["warc-payload-digest"]),
                    fields.get("warc-refers-to"),
                    None if payload is None else len(payload),
                    payload if payloads else None,
                )
        if n_remaining:
            raise ValueError(
                f"{file} does not hold the records that the manifest promises"
            )


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Return one row per page record, streamed from the files of a committed archive.

    Revisit records have no payload and reference their response through ``refers_to_record``.
    Digests are verified even when ``payloads`` is false, and a corrupt file fails the job.
    """
    files = repartition_for_fan_out(
        read_manifest(spark, folder).select("file", "n_records"), ["file"]
    )
    read = partial(
        _read_files, folder=storage.qualify_path(spark, folder), payloads=payloads
    )
    return map_rows(files, read, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its response's payload, size and page id (as ``refers_to``)."""
    records = storage.materialize(records)
    is_revisit = col("record_type") == "revisit"
    payload_cols = ["payload_bytes", "payload"]
    responses = records.filter(~is_revisit)
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = records.filter(is_revisit).drop(*payload_cols)
    resolved = adaptive_skew_join(
        revisits, originals.distinct(), ["refers_to_record"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
