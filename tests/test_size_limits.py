"""The code paths for skewed keys and large lookups produce the same results as the default paths."""

import pytest

from gustline.cli import dataset_queries
from gustline.plain_sql import load_statement
from tests.building import LOW_THRESHOLD_CONF
from tests.comparing import assert_same_rows, submit_queries


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    low_threshold_session = spark.newSession()
    queries = dataset_queries()
    for key, value in LOW_THRESHOLD_CONF.items():
        low_threshold_session.conf.set(key, value)
    with submit_queries(
        request, lambda name: queries[name](low_threshold_session, awkward_dir)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", ["gap_adjusted_averages"])
def test_iterative_fit_matches_direct_fit(results, spark, name, awkward_dir):
    assert_same_rows(
        results[name].result(), dataset_queries()[name](spark, awkward_dir)
    )
