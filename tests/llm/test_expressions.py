"""Tests for the shared expressions and batch kernels, checked against plain Python."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col

from gustline.llm.batches import Words, iter_chunk_slices
from gustline.llm.documents import get_valid_labels, sample_by_id, exclude_by_ids
from gustline.llm.expressions import (
    lower_ascii,
    merge_spans,
    running_totals,
    substrings,
)
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df_with_ids,
    random_prose,
    with_conflicting_columns,
    split_words,
)

SPANS_TYPE = "array<struct<start:long,end:long>>"


def test_running_totals_handles_any_array_length(spark, rng):
    arrays = [
        [rng.randrange(9) for _ in range(size)] for size in (0, 1, 2, 3, 4, 9, 10, 5000)
    ]
    df = make_df(spark, "numbers array<int>", [(numbers,) for numbers in arrays])
    actual = [row[0] for row in df.select(running_totals(col("numbers"))).collect()]
    assert actual == [list(accumulate(numbers)) for numbers in arrays]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    span_lists = [[(7, 9), (0, 5), (1, 2), (5, 6), (7, 8)], []]
    df = make_df(spark, f"spans {SPANS_TYPE}", [(spans,) for spans in span_lists])
    merged = df.select(merge_spans(col("spans"))).collect()
    assert [list(map(tuple, row[0])) for row in merged] == [[(0, 6), (7, 9)], []]


def test_substrings_indexes_by_code_point_and_preserves_byte_order_marks(spark):
    text = "﻿a𝒳﻿é￾"
    spans = [(0, 2), (2, 2), (2, 3), (3, 6), (5, 6), (6, 6)]
    df = make_df(spark, f"text string, spans {SPANS_TYPE}", [(text, spans)])
    actual = df.select(substrings(col("text"), col("spans"))).first()[0]
    assert actual == [text[start:end] for start, end in spans]


def test_lowercases_only_ascii_letters(spark):
    df = make_df(spark, "text string", [("ABC",), ("ÉİKK",)])
    assert values(df.select(lower_ascii(col("text")).alias("text"))) == ["abc", "ÉİkK"]


def test_tokenizes_batch_with_one_hash_per_distinct_word(rng):
    texts = [*EDGE_CASE_TEXTS, random_prose(rng, 3000), "x" * 999]
    texts.append("a a\x00 abcdefgh abcdefghi abcdefghabcdefgh")
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_batch_without_words_has_empty_shingle_sets():
    words = Words.of(pa.array([None, " "], pa.string()))
    assert [len(shingles) for shingles in words.shingle_sets(5)] == [0, 0]
    assert not len(words.strings())


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * 700_000, None, "b" * 3_000_000, "c", "d"])
    assert list(iter_chunk_slices(texts)) == [slice(0, 3), slice(3, 5)]


def test_exclude_by_ids_preserves_all_columns(spark, either_route):
    documents = with_conflicting_columns(
        make_documents_df_with_ids(spark, [(1, "a"), (None, "b"), *[(2, "c")] * 300])
    )
    remaining_df = exclude_by_ids(
        documents, make_df(spark, "doc_id long", [(2,), (2,), (None,)])
    )
    assert remaining_df.columns == documents.columns
    assert values(remaining_df, "text") == ["a", "b"]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).toDF("doc_id")
    sample = values(sample_by_id(df, 40))
    assert len(sample) == 40
    assert sample == values(sample_by_id(df.repartition(3), 40))


def test_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    labels = make_df(spark, "doc_id long, toxic int", rows)
    assert values(get_valid_labels(labels, "toxic")) == [(1, 1), (5, 0)]
