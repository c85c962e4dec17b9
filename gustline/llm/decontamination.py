"""Detect benchmark passages in training documents by winnowing, using only Spark functions.

Follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Only the minimum k-gram hash in each sliding window of words is kept. A window shared by two
texts yields the same fingerprint in both, so joining on fingerprints has no false negatives. Each
hit is then extended to the surrounding windows, which are compared word for word.

Documents are scanned once and never shuffled. A bounded-size Bloom filter selects the fingerprints
that may occur in the benchmark, and only these are passed downstream, with a few words of context.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    nvl,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gustline.llm.documents import row_key, exclude_by_ids
from gustline.llm.expressions import (
    array_sum,
    let,
    lower_ascii,
    find_matches,
    merge_spans,
    bit_mask,
    sequence_from_one,
    or_empty,
    span,
)
from gustline.operators.lookup import join_lookup
from gustline.sources.scratch import materialize, materialize_scoped

# Digits, lowercase ASCII letters, and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Block size in words. Texts are winnowed in blocks so that no row has to hold a whole text.
_BLOCK_WORDS = 256
# The Bloom filter has at most 2^20 rows of 64 bits each, regardless of benchmark size.
_SLOT_BITS = 20


@dataclass(frozen=True)
class Decontaminator:
    """Measures each document's overlap with a benchmark of `item_id` and `text` rows.

    Matching ignores ASCII case, punctuation and whitespace. Null and empty texts have no words, and
    texts are never truncated. Duplicate rows count once in both inputs. An item with a null id
    still matches words but isn't listed in the report. Other columns are ignored.

    Attributes:
        window_words: Sliding window size in words. A shorter item forms a single window.
        percent: Minimum percentage of matched words for a document to count as contaminated.
    """

    window_words: int = 13
    percent: int = 5

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("window_words must be positive")

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a contamination report with one row per distinct `doc_id` and text.

        Includes `n_words`; `spans`, the zero-based, end-exclusive word ranges covered by matching
        windows; `n_hit`, the number of words in those spans; `items`, the ids of the items with a
        matching window, sorted as strings; and `contaminated`.
        """
        spark = documents.sparkSession
        return materialize_scoped(
            spark, lambda: self._report(documents, benchmark).drop("content")
        )

    def decontaminate(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents whose id is flagged as contaminated, preserving all columns.

        A document with a null id is evaluated on its own text.
        """

        def doc_id_or_hash(content_hash: Column) -> Column:
            return coalesce("doc_id", content_hash).alias("doc_id")

        def find_contaminated_ids() -> DataFrame:
            report = self._report(documents, benchmark)
            return report.filter("contaminated").select(doc_id_or_hash(col("content")))

        contaminated_ids = materialize_scoped(
            documents.sparkSession, find_contaminated_ids
        )
        keyed_docs = documents.select(
            doc_id_or_hash(xxhash64("text")), struct("*").alias("row")
        )
        return exclude_by_ids(keyed_docs, contaminated_ids).select("row.*")

    def _report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        texts = documents.select(row_key("text").alias("key"), "text")
        windows = materialize(self._windows(benchmark))
        # Safe to collect: at most one row per length up to the window size.
        sizes = windows.select("reach", "length").distinct().collect() or [(1, 1)]
        prefix_lengths = sorted({prefix_length for prefix_length, _ in sizes})
        max_length = max(length for _, length in sizes)
        n_shifts = prefix_lengths[-1] - _kgram_size(prefix_lengths[-1]) + 1
        benchmark_fingerprints = materialize(
            _prefix_fingerprints(windows, prefix_lengths)
        )
        candidates = materialize(
            _prefilter_fingerprints(
                winnow_fingerprints(texts, prefix_lengths, n_shifts - 1 + max_length),
                benchmark_fingerprints,
            )
        )
        hits = join_lookup(
            candidates.filter("context IS NOT NULL"),
            benchmark_fingerprints,
            ["fingerprint"],
        )
        items_by_window = materialize(
            windows.groupBy("window").agg(collect_set("item").alias("items"))
        )
        matches = materialize(
            _extend_hits(hits, n_shifts, items_by_window.select("window"))
        )

        word_counts = candidates.filter("start = 0").select("key", "n_words").distinct()
        matched_spans = matches.groupBy("key").agg(
            flatten(collect_list("places")).alias("places")
        )
        matched_items = (
            join_lookup(matches.select("key", "window"), items_by_window, ["window"])
            .select("key", explode("items").alias("item"))
            .groupBy("key")
            .agg(sort_array(collect_set("item")).alias("items"))
        )
        n_hit = col("n_hit")
        return (
            word_counts.join(matched_spans, "key", "left")
            .join(matched_items, "key", "left")
            .select(
                "key.*",
                "n_words",
                coalesce(merge_spans(col("places")), array()).alias("spans"),
                coalesce("items", array()).alias("items"),
            )
            .withColumn(
                "n_hit", array_sum(col("spans"), lambda s: s["end"] - s["start"])
            )
            .withColumn(
                "contaminated",
                (n_hit > 0) & (100 * n_hit >= self.percent * col("n_words")),
            )
        )

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        """Return each `item`'s distinct windows, with their `length` and prefix length (`reach`).

        A short item is looked up by its first 1, 2, 4, ... words, so documents are winnowed with
        only a few window sizes, regardless of how many distinct item lengths there are.
        """

        def build_windows(words: Column) -> Column:
            length = least(F.size(words), lit(self.window_words))
            starts = sequence_from_one(F.size(words) - length + 1)
            return transform(
                starts, lambda pos: array_join(F.slice(words, pos, length), " ")
            )

        length = col("length")
        power_of_two = F.pow(2, F.length(F.bin(length)) - 1).cast("int")
        item = col("item_id").cast("string").alias("item")
        return (
            benchmark.select(
                item, explode(let(_words(), build_windows)).alias("window")
            )
            .filter("window != ''")
            .distinct()
            .withColumn("length", F.size(split("window", " ")))
            .withColumn(
                "reach",
                when(length < self.window_words, power_of_two).otherwise(length),
            )
        )


def winnow_fingerprints(
    texts: DataFrame, window_sizes: Sequence[int], context_words: int
) -> DataFrame:
    """Compute winnowing fingerprints covering every sliding window of each size in `window_sizes`.

    Each row has its text's `key` and `n_words`, a `fingerprint`, the `start` of the first window
    with that minimum k-gram hash, and the `context` words from that position. Every text has a row
    with `start` 0, with a null fingerprint if necessary.
    """
    max_window_size = max(window_sizes)

    def split_into_blocks(words: Column) -> Column:
        def build_block(offset: Column) -> Column:
            block_words = F.slice(
                words,
                offset + 1,
                _BLOCK_WORDS + max(max_window_size, context_words) - 1,
            )
            n_words = F.size(words).cast("long").alias("n_words")
            return struct(n_words, offset.alias("offset"), block_words.alias("words"))

        return transform(
            _range_from_zero(F.size(words), step=_BLOCK_WORDS), build_block
        )

    # Use one row per word and one column per neighbour so the remaining steps support codegen.
    positions = _range_from_zero(least(F.size("hashes"), lit(_BLOCK_WORDS)))
    neighbours = {
        f"word_{n}": get("hashes", col("at") + (n - 1))
        for n in range(max_window_size + 1)
    }
    word_hashes = list(map(col, neighbours))
    min_hashes = {
        f"least_{size}": _min_kgram_hash(word_hashes[1:], size) for size in window_sizes
    }

    def select_fingerprint(size: int) -> Column:
        """Emit the minimum hash if it just entered the window or the previous minimum just left."""
        min_hash = col(f"least_{size}")
        k = _kgram_size(size)
        outgoing = _kgram_hash(word_hashes[:k])
        incoming = _kgram_hash(word_hashes[size - k + 1 : size + 1])
        is_new = (incoming == min_hash) | nvl(outgoing <= min_hash, lit(True))
        return when(word_hashes[size].isNotNull() & is_new, min_hash)

    return (
        texts.select("key", inline(let(_words(), split_into_blocks)))
        .withColumn("hashes", _hash_words(col("words")))
        .withColumn("at", explode(positions))
        .withColumns(neighbours | {"start": col("offset") + col("at")})
        .withColumns(min_hashes)
        .withColumn(
            "fingerprint", explode(array(*map(select_fingerprint, window_sizes)))
        )
        .filter("fingerprint IS NOT NULL OR start = 0")
        .withColumn("context", F.slice("words", col("at") + 1, context_words))
        .select("key", "n_words", "fingerprint", "start", "context")
    )


def _words() -> Column:
    return find_matches(lower_ascii(or_empty("text")), _WORD)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _range_from_zero(stop: Column, step: int = 1) -> Column:
    """Return the range from 0 to `stop` (exclusive), always including 0."""
    return sequence(lit(0), greatest(stop - 1, lit(0)), lit(step))


def _kgram_size(window_size: int) -> int:
    """Return the k-gram size used to winnow windows of `window_size` words, e.g. 8 for 13."""
    return window_size - max(1, window_size // 2) + 1


def _kgram_hash(hashes: Sequence[Column]) -> Column:
    """Combine consecutive word hashes into one. The bit shifts make it order-sensitive."""
    shifted = (
        shiftleft(word_hash, position) for position, word_hash in enumerate(hashes)
    )
    return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted)


def _min_kgram_hash(hashes: Sequence[Column], window_size: int) -> Column:
    k = _kgram_size(window_size)
    kgram_hashes = [
        _kgram_hash(hashes[start : start + k]) for start in range(window_size - k + 1)
    ]
    return least(*kgram_hashes) if len(kgram_hashes) > 1 else kgram_hashes[0]


def _prefix_fingerprints(
    windows: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Fingerprint each window's first `reach` words; collect window `lengths` per `fingerprint`."""
    word_hashes = [get("hashes", position) for position in range(max(prefix_lengths))]
    prefix_hashes = (
        when(col("reach") == n, _min_kgram_hash(word_hashes, n)) for n in prefix_lengths
    )
    return (
        windows.withColumn("hashes", _hash_words(split("window", " ")))
        .groupBy(coalesce(*prefix_hashes).alias("fingerprint"))
        .agg(collect_set("length").alias("lengths"))
    )


def _prefilter_fingerprints(
    fingerprints: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Apply the benchmark Bloom filter. Keep each text's first row, with null context on a miss."""
    bloom_hash = xxhash64("fingerprint")
    slot = shiftrightunsigned(bloom_hash, 64 - _SLOT_BITS)
    bits = bit_mask(bloom_hash).bitwiseOR(bit_mask(shiftright(bloom_hash, 6)))
    bloom_filter = benchmark_fingerprints.groupBy(slot.alias("slot")).agg(
        bit_or(bits).alias("mask")
    )
    might_match = col("mask").bitwiseAND(bits) == bits
    return (
        fingerprints.join(broadcast(bloom_filter), slot == col("slot"), "left")
        .filter(might_match | (col("start") == 0))
        .withColumn("context", when(might_match, col("context")))
        .select(*fingerprints.columns)
    )


def _extend_hits(
    hits: DataFrame, n_shifts: int, distinct_windows: DataFrame
) -> DataFrame:
    """Verify the windows around each hit; collect their spans (`places`) per document and `window`.

    A fingerprint covers at most `n_shifts` consecutive windows, the first beginning at its `start`.
    """

    def build_shifted_candidates(shift: Column) -> Column:
        def build_candidate(length: Column) -> Column:
            start = col("start") + shift
            words = F.slice("context", shift + 1, length)
            window = when(shift + length <= F.size("context"), array_join(words, " "))
            return struct(
                span(start, start + length).alias("place"), window.alias("window")
            )

        return transform("lengths", build_candidate)

    candidates = flatten(
        transform(_range_from_zero(lit(n_shifts)), build_shifted_candidates)
    )
    return (
        join_lookup(
            hits.select("key", inline(candidates)), distinct_windows, ["window"]
        )
        .groupBy("key", "window")
        .agg(collect_set("place").alias("places"))
    )
