"""Tests for writing and reading WARC archives. The pages and corrupt archives are synthetic."""

import base64
import gzip
from hashlib import sha1

import pytest
from pyspark import TaskContext

from gustline.llm.warc import page_index, read_warc, write_warc
from gustline.llm.warc_records import encode
from tests.building import make_df, values
from tests.llm.corpus import collect_by_id, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_resource_record(record_id: str, block: bytes, gzip_level: int | None) -> bytes:
    return encode(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, gzip_level
    )


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, gzip_level, either_route
):
    html_by_id = {
        9: "<p>é</p>",
        -4: "<p>é</p>",
        1: None,
        2: "",
        3: "\r\n\r\n",
        5: "long " * 300_000,
    }
    html_by_id |= dict.fromkeys(range(100, 200), "<p>é</p>")
    url = "https://example.org/ü x\r\nForged: 1"
    rows = [(page_id, url, html) for page_id, html in html_by_id.items()]
    output_dir = str(tmp_path / "crawl 100%")
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows).repartition(3), "payload", "original"
    )
    write_warc(pages_df, output_dir, gzip_level=gzip_level)

    records_df = read_warc(spark, output_dir)
    expected = {}
    for page_id, html in html_by_id.items():
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id in html_by_id
            if (html_by_id[other_id] or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(sha1(payload).digest()).decode()
        expected[page_id] = (page_id, len(payload), digest, *type_and_reference)
    assert values(page_index(records_df)) == sorted(expected.values())
    responses = values(records_df.filter("record_type = 'response'"), "payload", "url")
    assert [bytes(body).decode() for body, _ in responses] == sorted(
        {*html_by_id.values()} - {None}
    )
    assert {url for _, url in responses} == {
        "https://example.org/%C3%BC%20x%0D%0AForged:%201"
    }


@pytest.mark.parametrize(("name", "gzip_level"), [("a.warc", None), ("a.warc.gz", 0)])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, rng, name, gzip_level
):
    # Gzip level 0 stores bytes uncompressed, so the nested members appear verbatim in the file.
    nested_record = make_resource_record("forged", b"WARC/1.1\r\n", gzip_level)
    blocks = [
        b"x" * rng.randrange(50) + nested_record * rng.randrange(9) for _ in range(30)
    ]
    # Without its last four bytes, a non-gzipped nested record ends exactly where the outer one does.
    blocks += [
        nested_record[:-4],
        b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n",
        b"",
    ]
    records = [
        make_resource_record(f"{n:02d}", block, gzip_level)
        for n, block in enumerate(blocks)
    ]
    (tmp_path / name).write_bytes(b"".join(records))

    for range_bytes in (257, 1 << 20):
        records_df = read_warc(spark, str(tmp_path), range_bytes=range_bytes)
        assert [
            bytes(payload) for _, payload in values(records_df, "record_id", "payload")
        ] == blocks


def test_reports_offset_of_first_corrupt_record(spark, tmp_path):
    plain = make_resource_record("a", b"payload", None)
    gzipped = make_resource_record("b", b"payload", 6)
    (tmp_path / "cut.warc").write_bytes(plain + plain[:-9] + plain)
    (tmp_path / "cut.warc.gz").write_bytes(gzipped + gzipped[:-3])
    (tmp_path / "noise.warc").write_bytes(b"not an archive " + plain)
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = values(
        read_warc(spark, str(tmp_path), range_bytes=64), "path", "offset", "record_type"
    )
    assert [(path.rpartition("/")[2], *rest) for path, *rest in rows] == [
        *(("cut.warc", 0, "resource"), ("cut.warc", len(plain), "damaged")),
        *(("cut.warc.gz", 0, "resource"), ("cut.warc.gz", len(gzipped), "damaged")),
        ("noise.warc", 0, "damaged"),
    ]


def test_small_pages_and_duplicate_or_null_ids_are_written_as_responses(
    spark, tmp_path
):
    rows = [(1, None, "abc"), (1, None, "abc"), (None, None, "abc"), (2, "", "abc")]
    pages_df = make_df(spark, PAGE_SCHEMA, [*rows, (3, None, "ab"), (4, None, "ab")])
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    index_df = page_index(read_warc(spark, str(tmp_path), with_payload=False))
    assert values(index_df, "page_id", "refers_to") == [
        *((None, None), (1, None), (1, None)),
        *((2, 1), (3, None), (4, None)),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_retried_write_task_does_not_duplicate_records(spark, tmp_path, set_conf):
    def fail_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("a failure made up for the test")

    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    pages_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id page_id", "'u' url", "string(id) html"
    )
    write_warc(pages_df.mapInArrow(fail_first_attempt, pages_df.schema), str(tmp_path))
    assert (
        len(collect_by_id(page_index(read_warc(spark, str(tmp_path))), "page_id"))
        == 3000
    )
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("part-*")
    ]
    assert [archive.count(b"WARC/1.1\r\n") for archive in decompressed] == [1500, 1500]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()
