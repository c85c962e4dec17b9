"""Tests that every dataset query succeeds on empty input tables."""

import pytest

from gustline.cli import dataset_queries
from tests.comparing import submit_queries

QUERIES = dataset_queries()


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    with submit_queries(
        request, lambda name: QUERIES[name](spark, empty_dir)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results, name):
    # The sigma sweep returns one row per sigma value, even for empty input.
    expected_row_count = 5 if name == "anomaly_sigma_sweep" else 0
    assert results[name].result().num_rows == expected_row_count
