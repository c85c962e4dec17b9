"""Line-level cleaning and document-level quality rules, using only built-in Spark functions.

All rules are row-level expressions, so no shuffle is needed.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gustline.llm.expressions import (
    WHITESPACE,
    WORD,
    array_sum,
    count_matches,
    ngram_hashes,
    let,
    find_matches,
    or_empty,
)

_SYMBOLS = "#*$%&|<>"
_SENTENCE_MARK = "[.!?…。！？]"
_TERMINAL_PUNCTUATION = rf"""[.!?…。！？:;]["'”’»)\]]*+{WHITESPACE}*+\z"""
_REPEATED_PUNCTUATION = "[!?]{2,}"
_MENU_SEPARATOR = " [|>»›·•/] "

# A line consisting only of one of these labels is treated as a link or button.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# A short line containing one of these phrases is treated as a legal notice or banner.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)


@dataclass(frozen=True)
class LineRules:
    """Removes non-prose lines and rejects documents that lose too much text as a result.

    Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are always kept.
    Any other line is removed by the first of these rules that it fails:

    - `navigation`: the line is a menu, a breadcrumb trail or a standalone link label.
    - `boilerplate`: the line is short and contains a boilerplate phrase.
    - `punctuation`: the line has too many symbols or runs of `!` and `?`, or lacks terminal
      punctuation. A long line needs no terminal punctuation if it has a sentence mark elsewhere.

    Attributes:
        max_lost_percent: Maximum percentage of characters a document can lose and still be kept.
        min_words: Minimum word count per document, regardless of line quality.
        max_repeat_percent: Maximum percentage of a document's words in repeated n-grams,
            regardless of line quality.
        repeat_window: N-gram size, in words, for the repetition check.
        short_line_words: Maximum word count for a line to be considered short.
        max_litter_percent: Maximum number of symbols and runs of `!` and `?` per 100 words
            in a line.
    """

    max_lost_percent: int = 50
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    short_line_words: int = 20
    max_litter_percent: int = 30
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add the cleaned text, quality metrics and pass/fail flags to each document.

        Columns computed from the original text: `n_words`; `word_chars` (code points in words);
        `n_symbols`; `n_dup_lines` (non-blank lines that duplicate an earlier line);
        `n_repeat_words` (words in repeated n-grams); and `base_failed`. Columns produced by
        cleaning: `clean_text`; `removed_for` (the rule each removed line failed); `lost_share`;
        and `kept`.

        Null text is treated as empty and rejected. Long texts are evaluated without truncation.
        All input rows, including duplicates, are preserved along with their columns, except that
        the columns listed above are overwritten.
        """
        evaluated_df = documents.select(
            struct("*").alias("document"),
            inline(array(let(or_empty("text"), self._assessment))),
        )
        added_columns = evaluated_df.select("counts.*", "cleaning.*").columns
        passthrough_columns = [
            col("document")[name].alias(name)
            for name in documents.drop(*added_columns).columns
        ]
        n_words = col("n_words")
        lost_share = col("lost_share")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (
            evaluated_df.select(*passthrough_columns, "counts.*", "cleaning.*")
            .withColumn("base_failed", (n_words < self.min_words) | is_repetitive)
            .withColumn(
                "kept",
                ~col("base_failed") & (lost_share <= self.max_lost_percent / 100),
            )
        )

    def _assessment(self, text: Column) -> Column:
        def tokenize_line(line: Column) -> Column:
            return struct(line.alias("text"), find_matches(line, WORD).alias("words"))

        return let(
            transform(split(text, "\n"), tokenize_line),
            lambda lines: struct(
                self._counts(text, lines).alias("counts"),
                self._cleaning(lines).alias("cleaning"),
            ),
        )

    def _counts(self, text: Column, lines: Column) -> Column:
        non_blank_lines = F.filter(lines, lambda line: size(line["words"]) > 0)["text"]
        n_dup_lines = let(
            non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
        )
        return let(
            flatten(lines["words"]),
            lambda words: struct(
                size(words).cast("long").alias("n_words"),
                length(array_join(words, "")).cast("long").alias("word_chars"),
                _count_symbols(text).alias("n_symbols"),
                n_dup_lines.cast("long").alias("n_dup_lines"),
                _count_repeated_ngram_words(words, self.repeat_window).alias(
                    "n_repeat_words"
                ),
            ),
        )

    def _cleaning(self, lines: Column) -> Column:
        def build_result(failed_rules: Column) -> Column:
            retained_lines = F.filter(
                lines["text"], lambda _, i: failed_rules[i].isNull()
            )
            total_chars = array_sum(lines["text"], length)
            removed_chars = total_chars - array_sum(retained_lines, length)
            return struct(
                array_join(retained_lines, "\n").alias("clean_text"),
                F.filter(failed_rules, lambda rule: rule.isNotNull()).alias(
                    "removed_for"
                ),
                (removed_chars / greatest(total_chars, lit(1))).alias("lost_share"),
            )

        return let(transform(lines, lambda line: self._failed_rule(line)), build_result)

    def _failed_rule(self, line: Column) -> Column:
        text = line["text"]
        n_words = size(line["words"])
        is_short = n_words <= self.short_line_words
        # Separators count as words, so this matches menus with up to four words per entry.
        is_menu = count_matches(text, _MENU_SEPARATOR) >= greatest(
            lit(2), (n_words - 4) / 5
        )
        is_label = is_short & text.rlike(
            rf"\A\W*+{_build_phrase_pattern(self.navigation_labels)}\W*+\z"
        )
        noise_count = _count_symbols(text) + count_matches(text, _REPEATED_PUNCTUATION)
        is_noisy = 100 * (noise_count - 1) > self.max_litter_percent * n_words
        is_sentence = (~is_short & text.rlike(_SENTENCE_MARK)) | text.rlike(
            _TERMINAL_PUNCTUATION
        )
        return (
            when(n_words == 0, lit(None))
            .when(is_label | is_menu, "navigation")
            .when(
                is_short & text.rlike(_build_phrase_pattern(self.boilerplate_phrases)),
                "boilerplate",
            )
            .when(is_noisy | ~is_sentence, "punctuation")
        )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_symbols(text: Column) -> Column:
    return count_matches(text, f"[{_SYMBOLS}]")


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once, comparing n-grams by hash."""

    def count_covered_words(starts: Column) -> Column:
        # Count each n-gram's words only up to the next start; `least` ignores the final null gap.
        word_counts = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
        )
        return array_sum(word_counts)

    def count_repeated_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            ngram_hash = ngram["hash"]
            return (ngram_hash == get(sorted_ngrams, i - 1)["hash"]) | (
                ngram_hash == get(sorted_ngrams, i + 1)["hash"]
            )

        return let(
            sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            count_covered_words,
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeats, let(sort_array(ngrams), count_repeated_words)
        ).otherwise(0)

    return let(ngram_hashes(words, ngram_size), count_from_hashes)
