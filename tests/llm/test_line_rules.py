"""Line-first quality rules. The junk lines are made up for the tests."""

from collections import Counter

from gustline.llm.line_rules import LineRules
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    random_prose,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def run_line_rules(spark, texts: list) -> list[dict]:
    rows_by_id = collect_by_id(LineRules().apply(make_documents_df(spark, texts)))
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_counts_match_reference_implementation(spark, rng):
    fragments = ["a ", "a ", "b ", "b\n", "a\r\n", " \n", "𝒳#<\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)),
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        f"{random_prose(rng, 60_000)}\n" * 2 + random_prose(rng, 60_000),
    ]
    for text, row in zip(texts, run_line_rules(spark, texts)):
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            text or ""
        )
        assert not (row["kept"] and row["base_failed"])


def test_rules_remove_matching_lines_and_preserve_prose(spark, rng):
    reason_by_line = {
        "Home | News | About us | Contact.": "navigation",
        "» Read more...": "navigation",
        "© 2024 Nobody. All Rights Reserved.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "$$$ win ### big ***.": "punctuation",
    }
    valid_lines = [
        random_prose(rng, 72),
        "",
        'It costs $5, they said: "Really?"\r',
        random_prose(rng, 30) + " and so",
    ]
    (row,) = run_line_rules(
        spark, ["\n".join([valid_lines[0], *reason_by_line, *valid_lines[1:]])]
    )
    assert row["removed_for"] == list(reason_by_line.values())
    assert row["clean_text"] == "\n".join(valid_lines)
    assert row["kept"]


def test_rejects_document_when_over_half_its_text_is_removed(spark, rng):
    text = random_prose(rng, 30)
    rows = run_line_rules(
        spark, [f"{text}\n{'x' * (len(text) + n_extra)}" for n_extra in (0, 1)]
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_preserves_all_rows_and_passthrough_columns(spark):
    documents = make_documents_df_with_ids(spark, [(None, None), (1, "a."), (1, "a.")])
    cleaned = LineRules().apply(
        with_conflicting_columns(documents, "kept", "N_WORDS", "counts", "cleaning")
    )
    assert len({name.lower() for name in cleaned.columns}) == len(cleaned.columns)
    assert values(cleaned, "doc_id", "counts", "n_words", "clean_text", "kept") == [
        (None, "counts", 0, "", False),
        *[(1, "counts", 1, "a.", False)] * 2,
    ]
    assert not uses_python_udf(cleaned)
    assert LineRules().apply(documents.limit(0)).isEmpty()
