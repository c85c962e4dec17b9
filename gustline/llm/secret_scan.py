"""Secret detection and redaction using only built-in Spark functions.

Three regexes match well-known credential formats. In addition, every long sequence of key
characters is scored by two first-order Markov models, one trained on random strings and one on
ordinary identifiers, and is flagged as a secret if it is much more likely under the first.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    elt,
    exists,
    explode,
    get,
    greatest,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gustline.llm.documents import sample_by_id
from gustline.llm.expressions import (
    let,
    find_matches,
    merge_spans,
    sequence_from_one,
    or_empty,
    running_totals,
    span,
    substrings,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"

# Key characters, grouped into the classes that the models back off to for unseen bigrams.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_PADDING = "={0,2}"
_CLASS_SMOOTHING_WEIGHT = 0.3
_ASCII_SIZE = 128


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with regexes and a pair of trained character bigram models.

    Attributes:
        log_ratios: For each ASCII bigram, the log ratio of its transition probability in random
            strings to that in identifiers.
        min_length: Minimum length for a candidate string to be scored.
        min_log_ratio: Minimum log-likelihood ratio, in nats, to flag a candidate as a secret.
        min_log_ratio_per_pair: Minimum ratio per bigram, so that length alone isn't enough.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_log_ratio: float = 10.0
    min_log_ratio_per_pair: float = 0.4

    @classmethod
    def train(cls, samples: DataFrame) -> "SecretScanner":
        """Fit both models on the `sample` and `is_random` columns.

        Rows with a null are skipped. If either class is missing, only the regexes detect secrets.
        """
        candidates = find_matches(col("sample"), f"{_KEY_CHARACTER}+{_PADDING}")
        bigrams = (
            samples.filter("is_random IS NOT NULL")
            .select("is_random", explode(candidates))
            .select("is_random", explode(_bigram_codes(col("col"))).alias("pair"))
        )
        counts = {True: Counter(), False: Counter()}
        # Safe to collect: at most one row per label and bigram of key characters.
        for is_random, bigram, count in (
            bigrams.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][bigram] = count
        log_ratios = [0.0] * _ASCII_SIZE**2
        if all(counts.values()):
            identifier_probs = _transition_probabilities(counts[False])
            for bigram, random_prob in _transition_probabilities(counts[True]).items():
                log_ratios[bigram] = round(
                    math.log(random_prob / identifier_probs[bigram]), 3
                )
        return cls(tuple(log_ratios))

    def log_ratio(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio of a string of key characters. Positive favors random."""
        lookup = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _bigram_codes(candidate), lit(0.0), lambda acc, bigram: acc + lookup[bigram]
        )

    def spans(self, text: Column, *, whole_matches: bool = False) -> Column:
        """Return each secret's `kind`, `start` and exclusive `end`, sorted by start and kind.

        Offsets are in code points. The kinds are:

        - `assign`: a value of six or more characters assigned to a password, token or key.
        - `access`: an access key id.
        - `hex`: 24 or more lowercase hexadecimal digits.
        - `random`: a string classified as random, unless a regex matched exactly the same span.

        Args:
            whole_matches: Start an `assign` span at the key name instead of the value.
        """

        def is_random(candidate: Column) -> Column:
            scaled_threshold = (F.length(candidate) - 1) * self.min_log_ratio_per_pair
            return self.log_ratio(candidate) >= greatest(
                scaled_threshold, lit(self.min_log_ratio)
            )

        def find_sorted_spans(content: Column) -> Column:
            candidate_pattern = (
                f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{self.min_length},}}{_PADDING}"
            )
            all_spans = concat(
                _find_match_spans(
                    content, "assign", _ASSIGNMENT, _is_long_enough, group=2
                ),
                _find_match_spans(content, "access", _ACCESS_KEY),
                _find_match_spans(content, "hex", _HEX),
                _find_match_spans(content, "random", candidate_pattern, is_random),
            )
            secrets = let(sort_array(all_spans), _deduplicate_spans)
            return (
                sort_array(transform(secrets, _expand_to_full_match))
                if whole_matches
                else secrets
            )

        return transform(
            let(or_empty(text), find_sorted_spans),
            lambda secret: struct(
                *(secret[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def scan(self, documents: DataFrame, *, whole_matches: bool = False) -> DataFrame:
        """Add or replace `secrets` with the spans found in the full `text` (empty if it is null).

        Duplicate rows and all other columns are preserved. Requires no shuffle.
        """
        spans = self.spans(col("text"), whole_matches=whole_matches)
        return documents.withColumn("secrets", explode(array(spans)))

    def redact(self, documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace each merged secret span in `text`. Null and secret-free texts are unchanged."""
        text = col("text")

        def replace_spans(spans: Column) -> Column:
            starts = concat(array(lit(0)), spans["end"])
            ends = concat(spans["start"], array(F.length(text)))
            return when(size(spans) == 0, text).otherwise(
                array_join(substrings(text, zip_with(starts, ends, span)), placeholder)
            )

        redacted_text = let(merge_spans(self.spans(text)), replace_spans)
        return documents.withColumn("text", explode(array(redacted_text)))


def generate_training_samples(
    documents: DataFrame, max_documents: int = 1000
) -> DataFrame:
    """Generate synthetic training samples from at most `max_documents` unlabelled documents.

    Negative samples are pairs of the documents' words, formatted as identifiers. Positive (random)
    samples are digests of the same words, in encodings commonly used for keys.
    """
    words = find_matches(
        or_empty("text"), r"(?<![\p{L}\p{N}])[A-Za-z]{2,20}(?![\p{L}\p{N}])"
    )

    def split_into_pairs(items: Column) -> Column:
        pair_indices = sequence_from_one(shiftright(size(items), 1))
        return transform(pair_indices, lambda i: F.slice(items, 2 * i - 1, 2))

    word_pairs = sample_by_id(documents.select("doc_id", "text"), max_documents).select(
        explode(let(array_distinct(words), split_into_pairs)).alias("pair")
    )
    first, second = col("pair")[0], col("pair")[1]
    pair_hash = pmod(xxhash64("pair"), lit(2**31 - 1)).cast("int")
    numeric_part = pmod(F.hash("pair"), lit(10_000)).cast("string")
    identifiers = [
        concat(first, second),
        concat(first, initcap(second)),
        concat(initcap(first), initcap(second)),
        concat_ws("_", first, second),
        concat_ws("-", first, second),
        concat_ws("/", first, second, numeric_part),
        upper(concat_ws("_", first, second)),
        concat_ws("-", numeric_part, pair_hash.cast("string")),
    ]
    digest = sha2(concat_ws(" ", "pair"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    keys = [
        left(digest, lit(32)),
        base64,
        translate(base64, "+/=", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]

    def build_sample(variants: list[Column], is_random: bool) -> Column:
        sample = elt(pair_hash % len(variants) + 1, *variants)
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return word_pairs.distinct().select(
        inline(array(build_sample(identifiers, False), build_sample(keys, True)))
    )


def _bigram_codes(text: Column) -> Column:
    """Encode each character bigram of an ASCII string as one integer."""
    return let(
        transform(split(text, ""), lambda character: F.ascii(character)),
        lambda codes: transform(
            sequence_from_one(size(codes) - 1),
            lambda i: codes[i - 1] * _ASCII_SIZE + codes[i],
        ),
    )


def _transition_probabilities(counts: Mapping[int, int]) -> dict[int, float]:
    """Return P(second | first) for each bigram, interpolated with a character-class model."""
    class_by_code = {
        ord(character): members
        for members in _CHARACTER_CLASSES
        for character in members
    }
    char_totals = Counter()
    class_totals = Counter()
    class_bigrams = Counter()
    for bigram, count in counts.items():
        first, second = divmod(bigram, _ASCII_SIZE)
        char_totals[first] += count
        class_totals[class_by_code[first]] += count
        class_bigrams[class_by_code[first], class_by_code[second]] += count

    def estimate_probability(first: int, second: int) -> float:
        source = class_by_code[first]
        target = class_by_code[second]
        class_prob = (class_bigrams[source, target] + 1) / (
            class_totals[source] + len(_CHARACTER_CLASSES)
        )
        # The floor stops one rare bigram, such as a digit inside a name, from dominating the score.
        backoff_prob = (0.96 * class_prob + 0.01) / len(target)
        bigram_prob = (counts.get(first * _ASCII_SIZE + second, 0) + backoff_prob) / (
            char_totals[first] + 1
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * backoff_prob
            + (1 - _CLASS_SMOOTHING_WEIGHT) * bigram_prob
        )

    return {
        a * _ASCII_SIZE + b: estimate_probability(a, b)
        for a in class_by_code
        for b in class_by_code
    }


def _is_long_enough(value: Column) -> Column:
    return F.length(value) >= _MIN_ASSIGNED_VALUE_LENGTH


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda _: lit(True),
    group: int = 0,
) -> Column:
    """Return the spans of regex matches, or of a trailing capture group, that satisfy `predicate`.

    Spark doesn't return match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them. This is skipped for the many texts without a secret.
    """

    def build_spans(values: Column, is_accepted: Column) -> Column:
        full_matches = find_matches(text, pattern) if group else values
        offset_deltas = zip_with(
            F.slice(split(text, pattern), 1, size(values)),
            full_matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        lengths = zip_with(
            values,
            full_matches,
            lambda value, match: struct(
                F.length(value).alias("value"), F.length(match).alias("match")
            ),
        )
        spans = zip_with(
            lengths,
            running_totals(offset_deltas),
            lambda length, end: struct(
                (end - length["value"]).alias("start"),
                lit(KINDS.index(kind)).alias("rank"),
                end.alias("end"),
                lit(kind).alias("kind"),
                (end - length["match"]).alias("match_start"),
            ),
        )
        accepted_spans = F.filter(spans, lambda _, i: is_accepted[i])
        return when(array_contains(is_accepted, True), accepted_spans).otherwise(
            array()
        )

    return let(
        find_matches(text, pattern, group),
        lambda values: let(
            transform(values, lambda value: predicate(value)),
            lambda mask: build_spans(values, mask),
        ),
    )


def _expand_to_full_match(secret: Column) -> Column:
    return secret.withField("start", secret["match_start"])


def _deduplicate_spans(spans: Column) -> Column:
    """Drop `random` spans that duplicate a regex match.

    `spans` must be sorted, which puts any such match within the few preceding elements.
    """

    def should_keep(current: Column, index: Column) -> Column:
        preceding = array(*(get(spans, index - lag) for lag in range(1, len(KINDS))))
        is_duplicate = exists(
            preceding,
            lambda other: other["start"].eqNullSafe(current["start"])
            & (other["end"] == current["end"]),
        )
        return (current["kind"] != "random") | ~is_duplicate

    return F.filter(spans, should_keep)
