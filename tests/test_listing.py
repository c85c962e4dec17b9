"""Tests for landing folder listing and how much of it a run collects to the driver."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from gustline import Fleet, Settings, TaskFailed, run_job
from gustline.sources.landing import (
    FILE_VERSION_KEY,
    LandingFolder,
    infer_file_layouts,
    numbered,
    parse_data_lines,
)
from gustline.sources.tables import Table
from gustline.telemetry import RESCUED_COLUMN, TEXT_FIELDS
from tests.building import HEADER, at, write_landing_file, values
from tests.measuring import bytes_collected

FARMS, FILES = 40, 800


def write_group_file(landing, group: int, hour: int = 0) -> None:
    name = f"farm_{group % FARMS}/{'long' * 50}_data_group_{group}.csv"
    write_landing_file(
        landing, name, HEADER, f"{at(hour)},{5 * group},8.5,225,1.5", modified=30 + hour
    )


@pytest.fixture
def landing(tmp_path):
    for group in range(1, FILES + 1):
        write_group_file(tmp_path / "landing", group)
    return tmp_path / "landing"


@pytest.fixture
def site(warehouse, landing, tmp_path):
    return warehouse, str(landing), str(tmp_path / "progress")


@pytest.fixture
def one_listing(spark, landing) -> int:
    """Return the bytes collected to the driver by Spark's built-in listing of the folder."""
    return bytes_collected(
        spark, lambda: spark.read.text(str(landing), recursiveFileLookup=True)
    )


def fail_after_write(patch, table: Table) -> None:
    original_put_load = Table.put_load

    def write_then_fail(written_table, *args):
        original_put_load(written_table, *args)
        if written_table == table:
            raise OSError("a stop made up for the test")

    patch.setattr(Table, "put_load", write_then_fail)


def test_mounted_folder_listing_matches_spark_listing(spark, tmp_path):
    root = tmp_path / "100% a+b"
    visible_files = ["a.csv", "b c/d/e/ü.csv", "_day=1/f.csv", "_g=2.csv"]
    for name in [
        *visible_files,
        "_SUCCESS",
        ".h.csv",
        "_temporary/i.csv",
        ".j/k.csv",
        "l._COPYING_",
    ]:
        write_landing_file(root, name, HEADER, modified=30.0001234)
    write_landing_file(root, "empty.csv")
    write_landing_file(tmp_path, "elsewhere/m.csv", HEADER)
    (root / "linked").symlink_to(tmp_path / "elsewhere")
    (root / "broken").symlink_to(tmp_path / "nowhere")

    versions_df = LandingFolder(spark, str(root)).versions()
    spark_listing_df = spark.read.load(
        str(root), "binaryFile", recursiveFileLookup=True
    )
    assert values(versions_df, "source_file") == sorted(
        [*visible_files, "linked/m.csv"]
    )
    assert values(versions_df, "path", FILE_VERSION_KEY[1]) == values(
        spark_listing_df, "path", "modificationTime"
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        LandingFolder(spark, str(tmp_path / "nowhere")).versions()


def test_restarted_job_skips_already_loaded_files(
    spark, warehouse, site, one_listing, monkeypatch
):
    def run() -> None:
        run_job(*site, Fleet.numbered(spark, 5 * FILES), Settings(run_id="first"))

    with monkeypatch.context() as patch, pytest.raises(TaskFailed):
        fail_after_write(patch, warehouse.loaded_files)
        run()
    assert bytes_collected(spark, run) < one_listing / 4
    assert (
        warehouse.measurements.read().count() == warehouse.raw.read().count() == FILES
    )


def test_incremental_job_collects_only_new_file_versions(
    spark, warehouse, landing, site, one_listing
):
    def run() -> None:
        run_job(*site, Fleet.numbered(spark, 5 * FILES), Settings(), incremental=True)

    run()
    write_group_file(landing, 1, hour=1)
    assert bytes_collected(spark, run) < one_listing / 4
    assert warehouse.measurements.read().count() == FILES + 1


def test_small_file_reader_matches_text_reader(spark, tmp_path):
    # The malformed bytes are synthetic test data.
    contents = {
        "ends.csv": b"timestamp,turbine_id\r\na,1\rb,2\n\nc,3\r\r\n",
        "a b/100% \u00fc+.CSV": "\ufeffturbine_id\n\ufeff4\n5\x0b\x0c\x85\u20286".encode(),
        "broken.csv": b'timestamp,odd\xff\n\xe2\x82\n"\xc3",\x00\xf0\x9f',
        "late header.csv": b"\nturbine_id\n7",
        "mark.csv": b"\xef\xbb\xbf",
        "packed.csv.gz": gzip.compress(b"turbine_id\n8"),
        "large.csv": b"turbine_id\n" + b"9" * 300_000,
    }
    (tmp_path / "a b").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    def collect_parsed_rows(text_df) -> list:
        with numbered(text_df) as lines_df:
            parsed_df = parse_data_lines(lines_df, infer_file_layouts(lines_df))
            return values(parsed_df, *FILE_VERSION_KEY, *TEXT_FIELDS, RESCUED_COLUMN)

    folder = LandingFolder(spark, str(tmp_path))
    versions_df = folder.versions()
    expected = collect_parsed_rows(folder.read_lines(values(versions_df, "path")))
    assert len(expected) == 11
    assert collect_parsed_rows(folder.read_versions(versions_df)) == expected
