"""Secret scanning. Every credential here is made up for the tests."""

import random
import re
import string
from hashlib import sha256

import pytest

from gustline.llm.queries import secret_spans
from gustline.llm.secret_scan import SecretScanner, generate_training_samples
from tests.building import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    random_prose,
    uses_python_udf,
    random_words,
    with_conflicting_columns,
)

SAMPLE_SCHEMA = "sample string, is_random boolean"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def pattern_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_scanner(spark, scanner: SecretScanner, texts: list) -> list[list[tuple]]:
    rows = collect_by_id(scanner.scan(make_documents_df(spark, texts)))
    return [
        [tuple(span.values()) for span in rows[n]["secrets"]] for n in range(len(texts))
    ]


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    rng = random.Random(3)
    corpus_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *(random_prose(rng, 400) for _ in range(60))]
    )
    return SecretScanner.train(generate_training_samples(corpus_df))


def test_pattern_spans_match_reference_regex_search(spark, scanner, rng):
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "APIKEY",
            "ſecret",
            "toKen",
            "=",
            ":",
            " ",
            '"',
            "'",
        ),
        *(
            "AKIA",
            "AKIA" + "Z" * 15,
            "Q7",
            "0123456789ab",
            "abcde",
            "f",
            ".",
            "\n",
            "𝒳",
            "é",
        ),
        *("token=", "secret: "),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    texts += ["token:token:abcdefg", f"é {'0a' * 12} " * 20_000]
    spans_per_text = run_scanner(spark, scanner, texts)
    for text, spans in zip(texts, spans_per_text):
        assert [span for span in spans if span[0] != "random"] == pattern_spans(
            text or ""
        )
    assert {kind for spans in spans_per_text for kind, *_ in spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_models_distinguish_unseen_keys_from_identifiers(spark, scanner, rng):
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    identifiers = [
        rng.choice(["", "_", "-", "/"]).join(random_words(rng, 8)) for _ in range(200)
    ]
    identifiers += [
        "getUserAccountBalance",
        "SPDX-License-Identifier",
        "2024-09-02/4111111111111111",
    ]
    spans_per_text = run_scanner(
        spark, scanner, [f"é={candidate}." for candidate in keys + identifiers]
    )
    assert sum(
        spans == [("random", 2, 34)] for spans in spans_per_text[: len(keys)]
    ) >= 0.97 * len(keys)
    assert not any(spans_per_text[len(keys) :])


def test_training_labels_determine_random_string_detection(spark):
    samples = [("ab" * 50, True), ("aa" * 50, False), (None, True), ("bb", None)]
    trained = SecretScanner.train(make_df(spark, SAMPLE_SCHEMA, samples))
    assert run_scanner(spark, trained, ["ab" * 9, "aa" * 9]) == [
        [("random", 0, 18)],
        [],
    ]
    untrained = SecretScanner.train(
        generate_training_samples(make_documents_df(spark, []))
    )
    assert run_scanner(spark, untrained, ["ab" * 9, "token=abcdef"]) == [
        [],
        [("assign", 6, 12)],
    ]


def test_redact_merges_overlapping_secrets_and_preserves_other_data(spark, scanner):
    text_with_secrets = f'𝒳 token = "{"0a" * 16}" and q8Zr1KxV0pWm4TbY7uJc2HsD'
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, text_with_secrets),
        (9, text_with_secrets),
        (None, "passwd=hunter22"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "secrets", "col"
    )
    redacted_df = scanner.redact(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert values(redacted_df, "doc_id", "text") == [
        (None, "passwd=[SECRET]"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, '𝒳 token = "[SECRET]" and [SECRET]')] * 2,
    ]
    assert not uses_python_udf(redacted_df)
    assert scanner.scan(documents_df.limit(0)).isEmpty()


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        "𝒳 Token = 'abcdef'": "assign:2:17",
        f"secret:{'0a' * 12}": "assign:0:31,hex:7:31",
        f"AKIA{'Z' * 11}TOKEN=abcdef": "access:0:20,assign:15:27",
        "token=short": "",
        None: "",
    }
    make_documents_df(spark, list(expected)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_by_id(secret_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected.values()):
        assert rows[doc_id]["base_sha256"] == sha256(spans.encode()).hexdigest()
        assert rows[doc_id]["n_assign"] == spans.count("assign")
        assert set(spans.split(",")) <= set(rows[doc_id]["spans"].split(","))
