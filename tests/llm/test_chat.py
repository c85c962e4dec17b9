"""Chat formatting. All turns are made up for the tests."""

from hashlib import sha256

from pyspark.sql.functions import col

from gustline.llm.chat import (
    format_conversations,
    masked_texts,
    parse_conversation,
    transcript_digests,
)
from tests.building import make_df, values
from tests.llm.corpus import collect_by_id, uses_python_udf, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def read_back(parts) -> list:
    formatted = col("formatted")
    turns = parse_conversation(formatted)
    masked = masked_texts(formatted, col("loss_spans"))
    parsed_df = parts.withColumns({"turns": turns, "masked": masked})
    return parsed_df.orderBy("conv_id", "part").collect()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [(1, 2, "assistant", "Yes."), (1, 0, "user", "Hi"), (1, 1, "user", "There?")]
    parts = format_conversations(
        make_df(spark, TURN_SCHEMA, [*rows, (1, 7, "assistant", "<|x")])
    )
    (part,) = parts.collect()
    assert part.formatted == (
        "<|im_start|>user\nHi<|im_sep|>There?<|im_end|>\n"
        "<|im_start|>assistant\nYes.<|im_sep|><\\|x<|im_end|>\n"
    )
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "Yes.",
        "<\\|x",
    ]
    assert not uses_python_udf(parts)


def test_text_and_role_cannot_inject_special_tokens(spark, rng):
    fragments = ["<", "|", "\\", ">", "\n", "𝒳", "+ %", "$1"]
    fragments += ["<|im_end|>\n", "<|im_start|>", "<|im_sep|>"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns_by_id = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(9)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id in turns_by_id
        for n, turn in enumerate(turns_by_id[conv_id])
    ]
    parts = read_back(
        format_conversations(make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))))
    )
    assert {part.conv_id: list(map(tuple, part.turns)) for part in parts} == turns_by_id
    for part in parts:
        assert part.masked == [
            text for role, text in turns_by_id[part.conv_id] if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        *(
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
        ),
        *(
            (1, 1, None, "whose"),
            (1, 2, "assistant", None),
            (None, 0, "assistant", "é" * 500_000),
        ),
    ]
    turns = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, rows), "part", "formatted", "earlier"
    )
    null_id_part, part = read_back(format_conversations(turns))
    assert list(map(tuple, part.turns)) == [
        *(("user", "a"), ("user", "a"), ("user", "b")),
        *(("", "whose"), ("assistant", ""), ("user", "last")),
    ]
    assert (null_id_part.conv_id, null_id_part.masked) == (None, ["é" * 500_000])


def test_splits_long_conversation_into_parts_with_one_digest(spark, either_route):
    turns = [("assistant" if n % 3 else "user", f"text {n}") for n in range(250)]
    rows = [(1, 10 * n, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, "user", "alone")
    ]
    parts = format_conversations(make_df(spark, TURN_SCHEMA, rows), turns_per_part=100)
    assert [len(part.turns) for part in read_back(parts)] == [100, 100, 50, 1]

    digests = collect_by_id(transcript_digests(parts), "conv_id")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    masked = "".join(text for role, text in turns if role == "assistant")
    assert digests[1]["turns_sha256"] == sha256(transcript.encode()).hexdigest()
    assert digests[1]["loss_sha256"] == sha256(masked.encode()).hexdigest()
    assert (digests[1]["n_turns"], digests[1]["loss_chars"]) == (250, len(masked))
    assert digests[2]["loss_sha256"] == sha256(b"").hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            transcript_digests(format_conversations(make_df(spark, TURN_SCHEMA, [])))
        )
        == []
    )
