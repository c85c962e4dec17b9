"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file can't distinguish a record from a payload that looks like one. Tasks
therefore only report candidate records, each with the offset where the next record would start.
The valid records are those chained from the start of the file. Pointer jumping finds that chain in
a logarithmic number of steps: first within each byte range, then across ranges.

Tasks open the archives through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    decode_at,
    digest,
    encode,
    split_message,
)
from gustline.operators.lookup import join_lookup
from gustline.session import get_shuffle_partitions
from gustline.sources.scratch import materialize, materialize_scoped, scratch_scope
from gustline.sources.storage import count_entries, create_marker, qualified_path

DAMAGED = "damaged"

_PAGE_URN = "<urn:gustline:page:{}>"
_PAGE_ID_PATTERN = _PAGE_URN.format("(-?[0-9]+)")
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@scratch_scope()
def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `page_id`, `url` and `html`, one archive per partition.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a
    `response`, and the others become `revisit` records that refer to it and have no payload. A null
    `html` is written as empty and a null `url` as `about:blank`. Duplicate rows are all written. A
    page without an id is always a response, with a random record id. Other columns are ignored.

    The folder must be new or empty, and gets a `_SUCCESS` marker on completion. Each archive is
    written to a temporary file and then renamed, so a retried task leaves no duplicate archive.
    """
    spark = pages.sparkSession
    folder = qualified_path(spark, folder)
    if count_entries(spark, folder, "*"):
        raise FileExistsError(f"{folder} isn't empty")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    is_revisit_eligible = (F.length(payload) >= min_revisit_bytes) & col(
        "page_id"
    ).isNotNull()
    hashed_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        when(is_revisit_eligible, unhex(sha2(payload, 256))).alias("content"),
    )
    originals_df = (
        hashed_df.groupBy("content")
        .agg(F.min("page_id").alias("original"), count("content").alias("copies"))
        .where("copies > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined_df = join_lookup(hashed_df, materialize(originals_df), ["content"], "left")
    archives_df = joined_df.select("page_id", "url", "payload", "original").mapInArrow(
        partial(_write_archive, folder, date, gzip_level), "path string"
    )
    archives_df.write.format("noop").mode("append").save()
    create_marker(spark, f"{folder}/_SUCCESS")


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    range_bytes: int = 4 << 20,
    with_payload: bool = True,
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a folder recursively, one row per record.

    The columns are `path`, `offset`, `record_type`, `record_id`, `refers_to`, `url`, and the
    `payload` after any HTTP header, with its `payload_bytes` and `payload_digest` (base32 SHA-1).
    For a revisit, the last two describe the referenced payload. A corrupt or truncated record
    produces one row of type `damaged`, and the rest of that file is skipped as unreliable.

    Args:
        range_bytes: Size of the byte ranges that files are split into. Does not affect the result.
        with_payload: Whether to populate `payload`. Sizes and digests are returned either way.
    """
    entries_df = materialize_scoped(
        spark, lambda: _find_first_record_offsets(spark, folder, range_bytes)
    )
    return entries_df.repartition(
        get_shuffle_partitions(spark), "path", "offset"
    ).mapInArrow(
        partial(_read_ranges, range_bytes, with_payload),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def page_index(records_df: DataFrame) -> DataFrame:
    """Index records written by `write_warc`, parsing `page_id` and `refers_to` from their URNs."""
    page_id, refers_to = (
        regexp_extract(name, _PAGE_ID_PATTERN, 1).try_cast("long")
        for name in ("record_id", "refers_to")
    )
    return records_df.select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def _find_first_record_offsets(
    spark: SparkSession, folder: str, range_bytes: int
) -> DataFrame:
    """Return the first record's `offset` for each byte range in which a record starts."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = (
        reader.format("binaryFile")
        .load(folder)
        .select("path", "length")
        .where("length > 0")
    )
    files_df = materialize(files_df)
    range_starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    candidates_df = materialize(
        files_df.withColumn("start", range_starts)
        .repartition(get_shuffle_partitions(spark), "path", "start")
        .mapInArrow(
            partial(_scan_ranges, range_bytes), "path string, offset long, target long"
        )
    )

    reachable_df = files_df.select("path", lit(0).cast("long").alias("offset"))
    entry_points_df = reachable_df.union(
        candidates_df.select("path", "target")
    ).distinct()
    jumps_df = candidates_df.dropna().join(
        entry_points_df, ["path", "offset"], "left_semi"
    )
    # After n steps, the first 2^n ranges of each chain are reached and a jump spans 2^n ranges.
    while not (jumps_df := materialize(jumps_df)).isEmpty():
        targets_df = reachable_df.join(jumps_df, ["path", "offset"]).select(
            "path", "target"
        )
        reachable_df = reachable_df.union(materialize(targets_df))
        next_jumps_df = jumps_df.toDF("path", "target", "further")
        jumps_df = jumps_df.join(next_jumps_df, ["path", "target"]).selectExpr(
            "path", "offset", "further AS target"
        )
    return reachable_df


def _scan_ranges(
    range_bytes: int, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's offset and the `target`, if any, of its chain in a later range."""
    for row in _iter_rows(ranges):
        path, start = row["path"], row["start"]
        is_gzip = path.endswith(".gz")
        magic = GZIP_MAGIC if is_gzip else PLAIN_MAGIC
        with _open(path) as file:
            file.seek(start)
            matches = re.finditer(
                re.escape(magic), file.read(range_bytes + len(magic) - 1)
            )
            next_offsets = {
                offset: record.end
                for offset in (start + match.start() for match in matches)
                if (record := decode_at(file, offset, is_gzip, with_block=False))
            }
        if next_offsets:
            offsets = np.array(list(next_offsets))
            targets = np.array(list(next_offsets.values()))
            while (is_candidate := np.isin(targets, offsets)).any():
                targets[is_candidate] = targets[
                    offsets.searchsorted(targets[is_candidate])
                ]
            is_chain_end = (targets < start + range_bytes) | (targets == row["length"])
            columns = [
                [path] * len(offsets),
                offsets,
                pa.array(targets, mask=is_chain_end),
            ]
            yield pa.record_batch(columns, ["path", "offset", "target"])


def _read_ranges(
    range_bytes: int, with_payload: bool, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for entry in _iter_rows(entries):
        for row in _iter_range_records(entry["path"], entry["offset"], range_bytes):
            batch_bytes += len(row.get("payload") or b"") + 1024
            rows.append(row if with_payload else row | {"payload": None})
            if batch_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_range_records(path: str, offset: int, range_bytes: int) -> Iterator[dict]:
    """Yield the records that start in one byte range, beginning at a known record boundary."""
    with _open(path) as file:
        range_end = min(file.size(), (offset // range_bytes + 1) * range_bytes)
        while offset < range_end:
            location = {"path": path, "offset": offset}
            if not (
                record := decode_at(file, offset, path.endswith(".gz"), with_block=True)
            ):
                yield location | {"record_type": DAMAGED}
                return
            yield location | _extract_record_metadata(record)
            offset = record.end


def _extract_record_metadata(record: Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
    }
    if row["record_type"] != "revisit":
        payload_fields = {"payload": payload, "payload_bytes": len(payload)}
        return row | payload_fields | {"payload_digest": digest(payload)}
    length = http_headers.get("content-length", "")
    declared_digest = fields.get("warc-payload-digest", "")
    return row | {
        "payload_bytes": int(length) if length.isdecimal() else None,
        "payload_digest": declared_digest.removeprefix("sha1:") or None,
    }


def _write_archive(
    folder: str, date: str, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if not (first_page := next(pages, None)):
        return
    fs, base_path = _resolve_filesystem(folder)
    name = f"part-{TaskContext.get().partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
    temp_path = f"{base_path}/.{name}.{uuid4().hex}"
    fs.create_dir(base_path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for page in chain([first_page], pages):
            file.write(encode(*_build_page_record(date, **page), gzip_level))
    fs.move(temp_path, f"{base_path}/{name}")
    yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    """Build the WARC header fields and content block for a page."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": (
            f"<{uuid4().urn}>" if page_id is None else _PAGE_URN.format(page_id)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, page_id):
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _PAGE_URN.format(original),
    }
    return fields | revisit_fields, http_header


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI (with a scheme, not percent-encoded) to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, safe="/:@")))


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)
