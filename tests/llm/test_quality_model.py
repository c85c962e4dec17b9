"""The quality classifier. The junk is made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import quality_model
from gustline.llm.quality_model import (
    STATISTICS,
    FourierFeatures,
    describe,
    fit_isotonic_regression,
    train_quality,
    with_statistics,
)
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    random_prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0).of(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_regression_matches_least_squares_solution(rng):
    bins = [(float(score), rng.randint(0, 1 + score // 8), 5) for score in range(30)]

    def pooled_mean(first: int, last: int) -> float:
        return sum(score_bin[1] for score_bin in bins[first : last + 1]) / (
            5 * (last - first + 1)
        )

    expected = [
        max(min(pooled_mean(a, b) for b in range(n, 30)) for a in range(n + 1))
        for n in range(30)
    ]
    assert np.interp(range(30), *fit_isotonic_regression(bins)) == pytest.approx(
        expected
    )


def test_describe_computes_text_statistics():
    stats = dict(
        zip(STATISTICS, describe(pa.array(["b", "b b b b.\nb b b b.\nAB 12", None]))[1])
    )
    assert stats["log_words"] == pytest.approx(np.log(11))
    assert stats["distinct_words"] == stats["stuttered_words"] == 0.4
    assert stats["distinct_lines"] == pytest.approx(2 / 3)
    assert stats["finished_lines"] == 18 / 24
    assert stats["capitals"] == stats["digits"] == pytest.approx((2 / 24) ** 0.5)


def test_classifies_held_out_documents_regardless_of_partitioning(
    spark, rng, monkeypatch
):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:40] * 9,
    ]
    texts = [random_prose(rng, rng.randrange(40, 200)) for _ in range(400)]
    texts = [
        text if n % 4 else rng.choice(corruptions)(text) for n, text in enumerate(texts)
    ]
    documents_df = with_statistics(make_documents_df(spark, texts))
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(300)])

    def score_held_out() -> list[float]:
        scored_df = train_quality(documents_df, labels_df).score(
            documents_df.filter("doc_id >= 300")
        )
        return [score for _, score in values(scored_df, "doc_id", "quality")]

    scores = score_held_out()
    assert [score >= 0.7 for score in scores] == [n % 4 > 0 for n in range(300, 400)]
    monkeypatch.setattr(quality_model, "_ROWS_PER_TASK", 10)
    assert score_held_out() == pytest.approx(scores, abs=1e-2)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1), (2, None), (None, 0)], 1.0)]
)
def test_scoring_handles_edge_case_rows_and_missing_classes(spark, labels, score):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "long " * 400_000), (1, ""), (1, "")]
    documents_df = with_statistics(
        with_conflicting_columns(
            make_documents_df_with_ids(spark, rows), "quality", "statistics"
        )
    )
    model = train_quality(
        documents_df, make_df(spark, LABEL_SCHEMA, labels), n_features=32
    )
    assert values(model.score(documents_df), "quality") == [score] * len(rows)
    assert model.score(documents_df.limit(0)).isEmpty()
