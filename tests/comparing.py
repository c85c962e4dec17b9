"""Helpers for comparing results with each other or with reference SQL, ignoring row order."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB statement with a dataset's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


@contextmanager
def submit_queries(
    request: pytest.FixtureRequest, query: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future]]:
    """Submit a query to a thread pool for each `name` parameter of the module's selected tests.

    On small inputs a query spends most of its time planning, which uses a single core.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda query_name: query(query_name).toArrow(), name)
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, in any row order, within float tolerance."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, equal_nan=True
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.schema.names, table.columns, strict=True)
    }
    assert len(columns) == table.num_columns, "a column name occurs twice"
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])
