"""Toxic passages. The insults are made up for the tests."""

import random

import pytest

from gustline.llm.toxicity import maximal_segments, train_toxicity
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    random_prose,
    with_conflicting_columns,
)

INSULTS = ["zworg", "yxkül", "vuxxhead", "vuxxheads"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_segments(scores: list[float], low: int, high: int) -> list[tuple]:
    """Find the maximum-sum segment by brute force (shortest on ties), then recurse on both sides."""
    segments = [
        (a, b, sum(scores[a : b + 1])) for a in range(low, high) for b in range(a, high)
    ]
    best = max(
        segments,
        key=lambda segment: (segment[2], segment[0] - segment[1]),
        default=(0, 0, 0),
    )
    if best[2] <= 0:
        return []
    return [
        *reference_segments(scores, low, best[0]),
        best,
        *reference_segments(scores, best[1] + 1, high),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    clean_texts = [random_prose(rng, 120) for _ in range(300)]
    toxic_passages = [" ".join(rng.choices(INSULTS, k=3)) for _ in range(50)]
    toxic_texts = [
        f"{random_prose(rng, 60)} {passage}! {random_prose(rng, 60)}"
        for passage in toxic_passages
    ]
    duplicate_texts = [f"{toxic_texts[0]} harmless bystander"] * 200
    texts = [*clean_texts, *EDGE_CASE_TEXTS, *toxic_texts, *duplicate_texts]
    labels = [
        (n, int(n >= len(clean_texts) + len(EDGE_CASE_TEXTS)))
        for n in range(len(texts))
    ]
    return train_toxicity(
        make_documents_df(spark, texts),
        make_df(spark, LABEL_SCHEMA, [*labels, (0, None)]),
    )


def test_maximal_segments_match_brute_force(rng):
    for _ in range(400):
        scores = [
            rng.choice([-1, -1, -1, 1, 2, 3, 5]) for _ in range(rng.randrange(30))
        ]
        positions = [position for position, score in enumerate(scores) if score > 0]
        actual = maximal_segments(
            positions, [scores[position] for position in positions], -1
        )
        assert actual == reference_segments(scores, 0, len(scores))


def test_learns_only_insults_despite_duplicate_documents(model):
    assert {term for term in model.log_odds if not term.endswith("-")} == set(INSULTS)


def test_finds_all_toxic_passages_in_long_text(spark, model, rng):
    passages = ["ZWORG, ba zworg yxkül", "Yxkül—vuxxheadish zworg"]
    text = f"İ𝒳 {random_prose(rng, 50_000)} {passages[0]}. {random_prose(rng, 50_000)} “{passages[1]}”"
    single_insult_text = f"{random_prose(rng, 100_000)} zworg"
    scored = collect_by_id(
        model.score(
            make_documents_df(
                spark, [text, single_insult_text, random_prose(rng, 100_000)]
            )
        )
    )
    toxic, single_insult, clean = (scored[n]["toxicity"] for n in range(3))
    assert [text[span["start"] : span["end"]] for span in toxic["passages"]] == passages
    assert 0 == clean["score"] <= single_insult["score"] < 0.5 < toxic["score"] <= 1


def test_remove_toxic_preserves_edge_case_rows_and_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "bafo"),
        (7, "lemu"),
        (7, "lemu"),
        (8, "zworg zworg"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "toxicity"
    )
    filtered_df = model.remove_toxic(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert values(filtered_df, "doc_id") == [None, *range(len(EDGE_CASE_TEXTS)), 7, 7]
    assert model.score(documents_df.limit(0)).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_score_is_zero_when_a_training_class_is_missing(spark, labels):
    documents_df = make_documents_df(spark, ["zworg zworg"])
    untrained = train_toxicity(documents_df, make_df(spark, LABEL_SCHEMA, labels))
    assert untrained.score(documents_df).first().toxicity.score == 0
