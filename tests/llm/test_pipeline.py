"""The whole pipeline on a corpus with planted cases, all made up for the test."""

from pathlib import Path

import pytest

import corpus_pipeline
from gustline.sources.scratch import materialize
from tests.building import make_df, values
from tests.llm.corpus import random_prose, with_conflicting_columns, split_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, documents: list, labels: list, items: list) -> str:
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, documents), "toxicity", "secrets"
        ),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", enumerate(items)),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, rng, tmp_path):
    item = random_prose(rng, 30)
    texts = {n: random_prose(rng, 120) for n in range(200)}
    texts |= {n: f"{random_prose(rng, 100)} zworg yxkul zworg" for n in range(200, 240)}
    labels = [(n, int(n >= 200)) for n in range(235)]
    texts |= {
        300: texts[0].upper(),
        301: f"{texts[1]} more",
        302: f"{random_prose(rng, 90)} {item}",
    }
    texts |= {
        303: "password = 'hunter22'",
        304: None,
        305: "",
        306: random_prose(rng, 30_000),
        None: "x",
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(spark, tmp_path, [*rows, rows[5]], labels, [item])

    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_removals = [set(range(200, 240)), {300, 301}, {302}, set()]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, expected_removals):
        input_ids, docs = values(docs, "doc_id"), materialize(
            stage(spark, docs, data_dir)
        )
        assert values(docs, "doc_id") == [
            doc_id for doc_id in input_ids if doc_id not in removed_ids
        ]
        assert docs.dtypes == original.dtypes
    changed = values(docs.subtract(original), "doc_id", "text", "n_chars")
    assert changed == [(303, "password = '[SECRET]'", 21)]

    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    n_words = sum(len(split_words(text)) for text in set(values(docs, "text")))
    assert abs(sum(len(split_words(row.text)) for row in mixed) - n_words) <= 2
    assert all(row.n_chars == len(row.text) for row in mixed)


def test_empty_corpus_returns_empty_shards(spark, tmp_path):
    shards = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert shards.isEmpty()
    assert {"doc_id", "text", "shard", "position"} <= set(shards.columns)


def test_toxicity_model_trains_on_labelled_table_regardless_of_input(
    spark, rng, tmp_path
):
    def make_row(doc_id: int, is_toxic: bool) -> tuple:
        return (
            doc_id,
            random_prose(rng, 100) + " zworg yxkul zworg" * is_toxic,
            None,
            None,
            None,
        )

    labels = [(n, int(n >= 200)) for n in range(240)]
    data_dir = write_tables(
        spark, tmp_path, [make_row(*label) for label in labels], labels, []
    )
    unseen_docs = make_df(
        spark, DOCUMENT_SCHEMA, [make_row(1000, True), make_row(1001, False)]
    )
    assert values(
        corpus_pipeline.remove_toxic(spark, unseen_docs, data_dir), "doc_id"
    ) == [1001]


def test_run_cleans_up_intermediate_checkpoints(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda _, docs, __: docs)] * 3
    )
    data_dir = write_tables(spark, tmp_path, [(1, "a", None, None, 1)], [], [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert values(corpus_pipeline.run(spark, data_dir), "doc_id") == [1]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_publish_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    input_counts = []

    def flaky_stage(_, docs, __):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise OSError("a crash made up for the test")
        return docs.union(docs)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, flaky_stage) for name in "abc"]
    )
    data_dir = write_tables(spark, tmp_path, [(1, "a", None, None, 1)], [], [])
    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.publish(spark, data_dir, f"{data_dir}/output")
    results = corpus_pipeline.publish(spark, data_dir, f"{data_dir}/output")
    assert {name: df.count() for name, df in results.items()} == {
        "a": 2,
        "b": 4,
        "c": 8,
    }
    assert input_counts == [1, 2, 2, 4]
