"""Tests for filtering documents by a list of ids."""

from gustline.llm.documents import filter_by_ids, exclude_by_ids
from gustline.session import BROADCAST_BYTES
from tests.building import make_df, values
from tests.llm.corpus import make_documents_df_with_ids, with_conflicting_columns


def test_filter_and_exclude_are_exact_for_boundary_ids(spark, either_route):
    listed_ids = [-(2**63), -65, -1, 0, 63, 128, 2**63 - 1]
    other_ids = [None, -(2**63) + 1, -64, -2, 1, 62, 64, 127, 2**63 - 2]
    documents = with_conflicting_columns(
        make_documents_df_with_ids(spark, [(n, "x") for n in listed_ids + other_ids]),
        "slot",
        "mask",
    )
    ids_df = make_df(spark, "doc_id long", [(n,) for n in [*listed_ids, 63, None, 999]])
    assert values(filter_by_ids(documents, ids_df), "doc_id") == listed_ids
    remaining_df = exclude_by_ids(documents, ids_df)
    assert values(remaining_df, "doc_id") == other_ids
    assert remaining_df.columns == documents.columns


def test_dense_id_list_above_broadcast_threshold_does_not_shuffle_documents(
    spark, set_conf
):
    set_conf(
        {BROADCAST_BYTES.key: "40000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    documents = spark.range(100_000).toDF("doc_id")
    remaining_df = exclude_by_ids(documents, documents.filter("doc_id % 2 = 0"))
    plan = remaining_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    assert (
        remaining_df.count() == remaining_df.filter("doc_id % 2 = 1").count() == 50_000
    )
