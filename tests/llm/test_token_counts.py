"""Tests for token counts and incremental totals across inserts, updates and deletes."""

from collections import Counter

import pytest
from pyspark.sql.functions import udf

from gustline.llm import token_counts
from gustline.llm.token_counts import TokenLedger, count_tokens
from gustline.llm.vocabularies import Vocabulary
from tests.building import make_df, values
from tests.llm.corpus import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, text string"
COUNT_SCHEMA = (
    "doc_id long, tokenizer string, source string, lang string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_counts_tokens_without_truncation_for_all_vocabulary_formats(spark):
    filenames = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
    vocabularies = [Vocabulary.load(filename) for filename in filenames]
    texts = [None, "", "Hello world", "the" + " the" * 49_999, "<|endoftext|>"]
    documents_df = make_df(
        spark, DOCUMENT_SCHEMA, [(n, None, None, text) for n, text in enumerate(texts)]
    )
    counts_df = count_tokens(
        with_conflicting_columns(documents_df, "n_tokens", "tokenizer").coalesce(1),
        vocabularies,
    )
    rows = values(counts_df, "tokenizer", "doc_id", "n_tokens")
    for vocabulary in vocabularies:
        *plain_counts, special_count = (
            count for version, _, count in rows if version == vocabulary.version
        )
        assert plain_counts == [0, 0, 2, 50_000]
        assert special_count > 1


def test_vocabulary_version_changes_with_content():
    assert Vocabulary("v.json", b"one").version != Vocabulary("v.json", b"two").version
    with pytest.raises(ValueError, match="doesn't end in"):
        Vocabulary.load("v.txt", "anywhere")


def test_totals_match_full_recount_after_each_batch(spark, ledger, rng):
    assert ledger.totals().isEmpty()
    state = {}
    for batch_id in range(0, 8, 2):
        deleted_ids = rng.choices([None, *range(25)], k=7)
        upserts = {
            (rng.randrange(20), rng.choice("vw")): (
                rng.choice(["a", None]),
                "en",
                rng.randrange(9),
            )
            for _ in range(15)
        }
        state = {
            key: entry for key, entry in state.items() if key[0] not in deleted_ids
        } | upserts
        counts_df = make_df(
            spark, COUNT_SCHEMA, [(*key, *entry) for key, entry in upserts.items()] * 2
        )
        assert ledger.commit(
            batch_id, counts_df, make_df(spark, "doc_id long", zip(deleted_ids))
        )

        document_totals, token_totals = Counter(), Counter()
        for (_, tokenizer), (source, lang, n_tokens) in state.items():
            document_totals[source, lang, tokenizer] += 1
            token_totals[source, lang, tokenizer] += n_tokens
        expected = [
            (*group, document_totals[group], token_totals[group])
            for group in document_totals
        ]
        assert Counter(values(ledger.totals())) == Counter(expected)


def test_commit_is_atomic_and_idempotent(spark, ledger, monkeypatch):
    first_df, second_df = (
        make_df(spark, COUNT_SCHEMA, [(1, "v", source, "en", 5)]) for source in "ab"
    )
    ledger.commit(1, first_df)

    def fail(*_):
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(token_counts, "create_marker", fail)
        ledger.commit(2, second_df)
    assert values(ledger.totals()) == [("a", "en", "v", 1, 5)]

    reopened = TokenLedger(spark, ledger.folder)
    applied = [
        reopened.commit(2, second_df),
        reopened.commit(2, second_df),
        reopened.commit(1, first_df),
    ]
    assert applied == [True, False, False]
    assert values(reopened.totals()) == [("b", "en", "v", 1, 5)]
    with pytest.raises(ValueError, match="older"):
        reopened.commit(0, first_df)


def test_commit_handles_empty_batches_duplicate_keys_and_null_ids(spark, ledger):
    ledger.commit(0)
    rows = [
        (1, "v", "a", None, 3),
        (1, "v", "b", None, 4),
        *[(None, "v", "b", None, 10)] * 2,
    ]
    ledger.commit(1, make_df(spark, COUNT_SCHEMA, rows))
    assert values(ledger.totals()) == [("b", None, "v", 3, 24)]


def test_commit_evaluates_updated_counts_once(spark, ledger):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("long")
    def n_tokens(doc_id):
        udf_calls.add(1)
        return doc_id

    ledger.commit(0, make_counts_df(spark, dict.fromkeys(range(10), 1)))
    updates_df = make_counts_df(spark, dict.fromkeys(range(4), 0))
    ledger.commit(1, updates_df.withColumn("n_tokens", n_tokens("doc_id")))
    assert values(ledger.totals(), "n_documents", "n_tokens") == [(10, 12)]
    assert udf_calls.value == 4


def test_batches_before_latest_snapshot_are_not_reread(spark, tmp_path):
    ids = [-(2**63), -1, 0, 5, 2**40, 2**63 - 1]
    ledger = TokenLedger(spark, str(tmp_path), balance_every=2)
    ledger.commit(0, make_counts_df(spark, dict.fromkeys([*ids, None], 10)))
    ledger.commit(
        1, make_counts_df(spark, {ids[0]: 1, ids[-1]: 2}), make_counts_df(spark, {0: 0})
    )
    # Corrupt the earlier batch files so that any attempt to read them fails.
    for file in tmp_path.glob("batches/*/entries/*.parquet"):
        file.write_bytes(b"not parquet")

    ledger.commit(
        2,
        make_counts_df(spark, {ids[0]: 100, 0: 1000}),
        make_counts_df(spark, {ids[-1]: 0}),
    )
    ledger.commit(3, deleted=make_counts_df(spark, {5: 0, None: 0}))
    assert values(ledger.totals(), "n_documents", "n_tokens") == [(5, 1130)]


def make_counts_df(spark, tokens_by_id: dict):
    rows = [
        (doc_id, "v", "web", "en", n_tokens)
        for doc_id, n_tokens in tokens_by_id.items()
    ]
    return make_df(spark, COUNT_SCHEMA, rows)
