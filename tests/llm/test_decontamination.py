"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re

from gustline.llm.decontamination import Decontaminator, winnow_fingerprints
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    ascii_lower,
    make_documents_df_with_ids,
    random_prose,
    random_words,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_search(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(len(item), 13)
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(str(item_id))
    return len(words), hit_positions, sorted(matched_ids - {"None"})


def test_finds_every_occurrence_of_every_ngram(spark, rng, either_route):
    # With a two-word vocabulary, k-grams repeat within windows and most fingerprint matches are
    # false positives.
    items = [random_words(rng, size) for size in (1, 2, 3, 5, 7, 8, 12, 13, 14, 40, 40)]
    items += [rng.choices("xy", k=size) for size in (9, 13, 30)] + [
        ["z"] * 20,
        ["w"] * 6,
    ]
    texts = [*EDGE_CASE_TEXTS, "z " * 12, "z " * 50, "w " * 17]
    texts += [" ".join(rng.choices("xy", k=300)) for _ in range(15)]
    for _ in range(80):
        words = []
        for item in rng.sample(items, 3):
            words += random_words(rng, rng.randrange(4))
            words += item[rng.randrange(2) : rng.randrange(11, 45)]
        texts.append(rng.choice([" ", ", ", "_\n"]).join(words).title())
    rows = [(5 * n, " ".join(item)) for n, item in enumerate(items)]
    rows += [rows[9], (999, rows[9][1]), (0, "é"), (None, "one"), (7, None), (8, "?!")]

    benchmark = make_df(spark, BENCHMARK_SCHEMA, rows)
    report = collect_by_id(
        Decontaminator().report(make_documents_df(spark, texts), benchmark)
    )
    for doc_id, text in enumerate(texts):
        row = report[doc_id]
        hit_positions = {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        }
        assert (row["n_words"], hit_positions, row["items"]) == reference_search(
            text, rows
        )
        assert row["n_hit"] == len(hit_positions)


def test_finds_ngrams_across_block_boundaries(spark, rng):
    items = [random_prose(rng, 13), random_prose(rng, 11)]
    texts = [f"{'x ' * offset}{item} x" for offset in range(235, 260) for item in items]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    report = Decontaminator().report(make_documents_df(spark, texts), benchmark)
    assert [n_hit for _, n_hit in values(report, "doc_id", "n_hit")] == [13, 11] * 25


def test_winnowing_keeps_about_two_in_seven_hashes(spark, rng):
    df = make_df(spark, "key int, text string", [(1, random_prose(rng, 7000))])
    assert 1850 < winnow_fingerprints(df, [13], context_words=1).count() < 2150


def test_contamination_threshold_is_five_percent_of_words(spark, rng):
    item = random_prose(rng, 13)
    rows = [
        (1, f"{random_prose(rng, 247)} {item}"),
        (2, f"{random_prose(rng, 248)} {item}"),
    ]
    rows += [(3, item), (3, item), (4, f"{random_prose(rng, 100_000)} {item}")]
    rows += [(5, None), (5, None), (None, "")]
    documents = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "hits", "window", "n_words"
    )
    benchmark = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, [(1, item)]), "item", "window"
    )
    assert (
        collect_by_id(Decontaminator().report(documents, benchmark))[4]["n_hit"] == 13
    )
    clean_df = Decontaminator().decontaminate(documents, benchmark)
    assert clean_df.columns == documents.columns
    assert values(clean_df, "doc_id") == [None, 2, 4, 5, 5]


def test_handles_empty_documents_or_benchmark(spark):
    documents = make_documents_df(spark, ["a b"])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    report = Decontaminator().report(documents, benchmark.limit(0))
    assert values(report) == [(0, 2, [], [], 0, False)]
    assert Decontaminator().report(documents.limit(0), benchmark).isEmpty()


def test_documents_with_null_ids_are_checked_independently(spark, rng):
    item = random_prose(rng, 20)
    clean_text = random_prose(rng, 20)
    documents = make_documents_df_with_ids(
        spark, [(None, item), (None, clean_text), (None, None)]
    )
    clean_df = Decontaminator().decontaminate(
        documents, make_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert values(clean_df, "text") == [None, clean_text]
