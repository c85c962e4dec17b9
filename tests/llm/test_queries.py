"""Tests for the corpus queries on the sample tables, against reference SQL or held-out labels."""

import zlib

import pandas as pd
import pytest

from gustline.llm import queries
from gustline.plain_sql import load_statement
from tests.comparing import assert_same_rows, run_sql, submit_queries


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    with submit_queries(
        request, lambda name: getattr(queries, name)(spark, sample_dir)
    ) as futures:
        yield futures


def join_with_input(future, sample_dir: str, table_name: str) -> pd.DataFrame:
    return (
        future.result()
        .to_pandas()
        .merge(pd.read_parquet(f"{sample_dir}/{table_name}.parquet"))
    )


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "near_duplicate_components", "benchmark_overlap"]
)
def test_query_matches_reference_sql(results, name, sample_dir):
    assert_same_rows(results[name].result(), run_sql(load_statement(name), sample_dir))


@pytest.mark.parametrize(
    ("name", "label", "folds", "fold"),
    [("toxicity_scores", "toxic", 5, 0), ("quality_scores", "quality", 4, 2)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    results, sample_dir, name, label, folds, fold
):
    joined_df = join_with_input(results[name], sample_dir, "labels")
    assert list(joined_df.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in joined_df.doc_id
    ]
    assert joined_df.score.between(0, 1).all()
    held_out_df = joined_df[joined_df.held_out]
    assert (held_out_df.predicted == held_out_df[label]).groupby(
        held_out_df[label]
    ).mean().min() >= 0.85


@pytest.mark.parametrize("name", ["line_rule_verdicts"])
def test_line_rules_agree_with_quality_labels(results, sample_dir, name):
    joined_df = join_with_input(results[name], sample_dir, "labels")
    assert (
        joined_df[(joined_df.quality == 1) & ~joined_df.base_failed].kept.mean() >= 0.99
    )
    assert joined_df[joined_df.quality == 0].kept.mean() <= 0.1


@pytest.mark.parametrize("name", ["secret_spans"])
def test_model_detected_secrets_exclude_plain_words(results, sample_dir, name):
    flagged_df = join_with_input(results[name], sample_dir, "documents").query(
        "spans != ''"
    )
    assert len(flagged_df) > 0
    for row in flagged_df.itertuples():
        spans = [span.split(":") for span in row.spans.split(",")]
        model_matches = [
            row.text[int(start) : int(end)]
            for kind, start, end in spans
            if kind == "random"
        ]
        assert (
            len(spans) - len(model_matches) == row.n_assign + row.n_access + row.n_hex
        )
        assert not any(map(str.isalpha, model_matches))


@pytest.mark.parametrize("name", ["source_mix"])
def test_source_mix_matches_cyclic_weights(results, name):
    mix_df = results[name].result().to_pandas()
    sources_df = mix_df.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    weights = [i % 3 + 1 for i in range(len(sources_df))]
    expected_targets = [
        mix_df["size"].sum() * weight / sum(weights) for weight in weights
    ]
    assert list(sources_df.target) == pytest.approx(expected_targets)
    assert (sources_df.taken - sources_df.target).abs().max() <= 0.5
    assert (mix_df.taken <= 3 * mix_df["size"]).all()
