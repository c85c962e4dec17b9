"""Toxic passage detection using maximal scoring segments of token log-odds.

Each token is scored by its log-odds in toxic versus clean documents, smoothed with a Dirichlet
prior so that rare terms score lower than frequent ones. The Ruzzo-Tompa algorithm (1999) finds all
maximal segments in linear time. As the scores are log-odds, n clean tokens are expected to contain
at most n * exp(-s) segments that reach score s by chance (Karlin and Altschul, 1990). A passage is
significant if this E-value is below 1, and a document's evidence is the sum of its passages' scores
in excess of that threshold. A Gumbel CDF fitted to the labels maps the evidence to a probability.
As a result, a long text neither dilutes a toxic passage nor gets flagged for an isolated word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    least,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from gustline.llm.batches import (
    Words,
    byte_lookup_table,
    to_list_array,
    iter_chunk_slices,
)
from gustline.llm.documents import get_valid_labels, sample_by_id, exclude_by_ids
from gustline.operators.lookup import join_lookup
from gustline.sources.scratch import materialize, scratch_scope

_TOKEN_BYTES = byte_lookup_table(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_STEM_LETTERS, _STEM_MARK = (4, 5, 6, 7), "-"
# Family-wise error rate for selecting toxic terms, applied per group of equally frequent terms.
_SIGNIFICANCE = 0.05
# Number of smallest shingles in a signature. Examples that share one count as near-duplicates.
_SIGNATURE_SHINGLES = 3
# Calibration priors: a result with a 1-in-20 chance of occurring at random is equally likely to be
# toxic or clean, and 1 label in 200 is wrong.
_PRIOR_LOCATION = math.log(20)
_LABEL_NOISE = 0.005

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic words and stems, a default token score, and calibration parameters."""

    log_odds: dict[str, float]
    other_score: float
    location: float = _PRIOR_LOCATION
    scale: float = 1.0

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace `toxicity`, a struct of `score` (0 to 1), `evidence` and `passages`.

        Each passage has a `start` and exclusive `end` in code points, and its `log_odds`. Scoring
        uses only the text, untruncated. Texts that are null, empty or have no toxic token score 0.
        Duplicate rows and all other columns are preserved. Requires no shuffle.
        """
        predict_udf = arrow_udf(
            lambda texts: self._verdicts(texts), from_arrow_type(_PREDICTION_TYPE)
        )
        return documents.withColumn("toxicity", predict_udf(col("text").cast("string")))

    def remove_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below `threshold`, with their original columns."""
        scored = self.score(documents.select("text", struct("*").alias("document")))
        return scored.where(col("toxicity.score") < threshold).select("document.*")

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        predictions = [
            pred
            for rows in iter_chunk_slices(texts)
            for pred in self._judge(texts[rows])
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    def _judge(self, texts: pa.Array) -> Iterator[dict]:
        tokens = _tokenize(texts)
        scores = self._token_scores(tokens)
        toxic_positions = np.flatnonzero(scores > 0)
        bounds = toxic_positions.searchsorted(tokens.offsets)
        for text_index, n_tokens in enumerate(tokens.counts.tolist()):
            positions = toxic_positions[bounds[text_index] : bounds[text_index + 1]]
            if not len(positions):
                yield {"score": 0.0, "passages": []}
                continue
            segments = maximal_segments(
                positions.tolist(), scores[positions].tolist(), self.other_score
            )
            threshold = math.log(n_tokens)
            significant = [segment for segment in segments if segment[2] > threshold]
            excess_scores = [
                total - threshold for _, _, total in significant or segments
            ]
            evidence = sum(excess_scores) if significant else max(excess_scores)
            yield {
                "score": float(_gumbel_cdf(evidence, self.location, self.scale)),
                "evidence": evidence,
                "passages": list(_to_code_point_spans(tokens, text_index, significant)),
            }

    def _token_scores(self, tokens: Words) -> np.ndarray:
        vocabulary = pa.array(list(self.log_odds), pa.large_string())
        score_lookup = np.array([*self.log_odds.values(), self.other_score])
        words = tokens.strings().dictionary_encode()
        term_scores = [
            score_lookup[
                pc.index_in(terms, vocabulary).fill_null(len(vocabulary)).to_numpy()
            ]
            for terms in (words.dictionary, *_stems(words.dictionary))
        ]
        return np.max(term_scores, axis=0)[words.indices.to_numpy()]


@scratch_scope()
def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    max_terms: int = 50_000,
    prior_count: float = 0.1,
    min_log_odds: float = 3.0,
    gap_cost: float = 0.02,
) -> ToxicityModel:
    """Train a model on the documents that have a `toxic` label of 0 or 1.

    Null and conflicting labels are skipped, and near-duplicates are counted once. If either class
    has no examples, the model has no toxic terms and scores every document 0.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        max_terms: Maximum number of terms in the model; the most significant are kept.
        prior_count: Dirichlet pseudocount added to every term's count in each class.
        min_log_odds: Minimum log-odds of a term. Weaker terms indicate a topic or language rather
            than toxicity.
        gap_cost: Penalty on each non-toxic token, so that distant passages aren't merged.
    """
    sampled_labels = materialize(
        sample_by_id(materialize(get_valid_labels(labels, "toxic")), max_examples)
    )
    texts = documents.select("doc_id", col("text").cast("string"))
    examples = _deduplicate_examples(join_lookup(texts, sampled_labels, ["doc_id"]))
    counts = materialize(
        examples.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    is_word = ~col("term").endswith(_STEM_MARK)
    aggregates = F.sum("toxic"), F.sum("clean"), F.count("*")
    *totals, n_words = counts.where(is_word).agg(*aggregates).first()
    if not all(totals):
        return ToxicityModel({}, -gap_cost)
    class_totals = dict(zip(("toxic", "clean"), totals))
    pooled_rate = (col("toxic") + col("clean")) / sum(totals)

    def smoothed_rate(label: str) -> Column:
        return (col(label) + prior_count) / (
            class_totals[label] + prior_count * n_words
        )

    def log_likelihood_ratio(label: str) -> Column:
        return zeroifnull(
            col(label) * log(col(label) / (pooled_rate * class_totals[label]))
        )

    counts = counts.withColumn("total", col("toxic") + col("clean"))
    candidate_terms = counts.withColumns(
        {
            "log_odds": log(smoothed_rate("toxic") / smoothed_rate("clean")),
            "surprise": log_likelihood_ratio("toxic") + log_likelihood_ratio("clean"),
        }
    ).where(col("log_odds") >= min_log_odds)
    terms = (
        join_lookup(
            candidate_terms, materialize(counts.groupBy("total").count()), ["total"]
        )
        .where(col("surprise") >= log(col("count") / _SIGNIFICANCE))
        .orderBy(desc("surprise"), "term")
        .limit(max_terms)
        .collect()
    )
    words = [row for row in terms if not row.term.endswith(_STEM_MARK)]
    other_rates = {
        label: (n - sum(row[label] for row in words) + 1) / (n + 1)
        for label, n in class_totals.items()
    }
    other_score = math.log(other_rates["toxic"] / other_rates["clean"]) - gap_cost
    model = ToxicityModel({row.term: row.log_odds for row in terms}, other_score)
    return _calibrate(model, examples)


def maximal_segments(
    positions: list[int], scores: list[float], other_score: float
) -> list[tuple[int, int, float]]:
    """Return (first position, last position, total score) for every maximal scoring segment.

    The sequence has the positive `scores` at the ascending `positions`, and `other_score`
    elsewhere. Runs in linear time.
    """
    # Each segment holds its first and last position, the cumulative sums before and after it, and
    # the index of the nearest preceding segment that starts at a lower cumulative sum.
    segments: list[tuple[int, int, float, float, int]] = []
    cumulative_sum, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        first, start_sum = position, cumulative_sum + other_score * (
            position - prev_position - 1
        )
        cumulative_sum = start_sum + score
        prev_position = position
        predecessor = len(segments) - 1
        while True:
            while predecessor >= 0 and segments[predecessor][2] >= start_sum:
                predecessor = segments[predecessor][4]
            if predecessor < 0 or segments[predecessor][3] >= cumulative_sum:
                break
            merge_index = predecessor
            first, _, start_sum, _, predecessor = segments[merge_index]
            del segments[merge_index:]
        segments.append((first, position, start_sum, cumulative_sum, predecessor))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    ]


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, preserving code point offsets."""
    normalized = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")
    return Words.of(pc.utf8_lower(normalized), _TOKEN_BYTES)


def _stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield word prefixes of several lengths, used as stems to match inflected forms."""
    empty, marker = pa.array(["", _STEM_MARK], pa.large_string())
    for length in _STEM_LETTERS:
        # Padding keeps a short word from being counted under the same stem at several lengths.
        prefixes = pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length)
        yield pc.binary_join_element_wise(prefixes, empty, marker)


def _to_code_point_spans(
    tokens: Words, text_index: int, segments: list[tuple[int, int, float]]
) -> Iterator[dict]:
    def count_code_points(start_byte: int, end_byte: int) -> int:
        return int(np.count_nonzero(tokens.data[start_byte:end_byte] >> 6 != 0b10))

    byte_offset = tokens.text_offsets[text_index]
    end = 0
    for first, last, total in segments:
        start = end + count_code_points(byte_offset, tokens.starts[first])
        byte_offset = tokens.ends[last]
        end = start + count_code_points(tokens.starts[first], byte_offset)
        yield {"start": start, "end": end, "log_odds": total}


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the `text` and `label` of the lowest `doc_id` in each group of near-duplicates.

    Otherwise, the words of a heavily duplicated text would be learned as toxic.
    """

    @arrow_udf("array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            s
            for rows in iter_chunk_slices(texts)
            for s in Words.of(texts[rows]).shingle_sets(5)
        )
        return to_list_array(
            [shingles[:_SIGNATURE_SHINGLES].copy() for shingles in shingle_sets]
        )

    with_signatures = materialize(
        examples.withColumn("shingles", compute_signatures("text"))
    )
    doc_shingles = with_signatures.select(
        "doc_id", "label", explode("shingles").alias("shingle")
    )
    keys = ["label", "shingle"]
    buckets = doc_shingles.groupBy(*keys).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    members = join_lookup(doc_shingles, materialize(buckets.where("size > 1")), keys)
    return exclude_by_ids(with_signatures, members.where("doc_id != first")).select(
        "text", "label"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies per batch, and their sums by stem."""

    def count_document_frequencies(chunk: pa.RecordBatch) -> pa.Table:
        tokens = _tokenize(chunk["text"])
        words = tokens.strings().dictionary_encode()
        occurrences = np.sort(
            words.indices.to_numpy().astype(np.int64) * len(chunk) + tokens.owners
        )
        word_ids, text_indices = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) > 0], len(chunk)
        )
        is_toxic = chunk["label"].to_numpy()[text_indices] == 1
        toxic_counts = np.bincount(word_ids[is_toxic], minlength=len(words.dictionary))
        clean_counts = np.bincount(word_ids[~is_toxic], minlength=len(words.dictionary))
        return pa.table(
            {"term": words.dictionary, "toxic": toxic_counts, "clean": clean_counts}
        )

    def sum_by_term(table: pa.Table) -> pa.Table:
        grouped = table.group_by("term", use_threads=False)
        sums = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
        return sums.rename_columns(table.column_names)

    for batch in batches:
        word_counts = sum_by_term(
            pa.concat_tables(
                count_document_frequencies(batch[rows])
                for rows in iter_chunk_slices(batch["text"])
            )
        )
        stem_counts = (
            sum_by_term(word_counts.set_column(0, "term", stems))
            for stems in _stems(word_counts["term"])
        )
        for table in (word_counts, *stem_counts):
            yield from table.set_column(
                0, "term", table["term"].cast(pa.string())
            ).to_batches()


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the Gumbel location and scale by grid search for the maximum a posteriori estimate."""
    # The CDF is flat far beyond the grid, so evidence can be capped to bound the histogram's size.
    rounded = least(F.round("toxicity.evidence", 1), lit(200.0))
    evidence_bin = when(col("toxicity.evidence").isNotNull(), rounded)
    histogram = model.score(examples).groupBy(evidence_bin, "label").count().collect()
    bins = np.array([row for row in histogram if None not in row], float).reshape(-1, 3)
    evidence, label, count = bins.T

    def log_posterior(params: tuple[float, float]) -> float:
        location, scale = params
        toxic_prob = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * _gumbel_cdf(
            evidence, location, scale
        )
        log_prior = (
            -(((location - _PRIOR_LOCATION) / 2) ** 2 + (2 * math.log(scale)) ** 2) / 2
        )
        return log_prior + count @ np.log(
            np.where(label == 1, toxic_prob, 1 - toxic_prob)
        )

    # Locations are non-negative, so a document without a significant passage is never flagged.
    grid = [
        (tenths / 10, 2 ** (step / 2))
        for tenths in range(0, 400, 2)
        for step in range(-2, 9)
    ]
    location, scale = max(grid, key=log_posterior)
    return replace(model, location=location, scale=scale)


def _gumbel_cdf(value: np.ndarray | float, location: float, scale: float) -> np.ndarray:
    return np.exp(-np.exp(np.minimum((location - value) / scale, 50.0)))
