"""Turning rows of conversation turns into training text with a loss mask, by expressions only.

    <|im_start|>user
    Hello<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Adjacent turns of one role are merged into one message, with a separator that keeps them apart. No
text can forge a marker: wherever `<` is followed by any backslashes and `|`, one more backslash is
put in. Roles are percent-encoded. So `parse` recovers every turn exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zeroifnull,
    zip_with,
)

from gustline.llm.expressions import let, or_empty, running_totals, span, substrings
from gustline.operators.crowding import apply_with_skew_split, find_skewed_keys
from gustline.operators.running import RunningAggregate, with_running_aggregates

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"


def format_conversations(
    turns: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `n_parts`, `formatted` and `loss_spans`, the code points of the texts
    spoken in `loss_roles`. A conversation with more than `turns_per_part` turns goes on in further
    parts, each well-formed by itself, so that no task has to hold all of it.

    Turns are sorted by `turn`, nulls last, and ties by role and text. Repeated rows all stay, and
    no text is shortened. A null role or text is empty, and rows without a `conv_id` are one
    conversation. Other columns are ignored.
    """
    turn = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    rows = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))

    def collect_parts(some: DataFrame, is_crowded: bool) -> DataFrame:
        counts = {
            over: RunningAggregate("sum", lit(1), over) for over in ("before", "all")
        }
        return (
            with_running_aggregates(
                some, ["conversation"], ["turn"], counts, in_blocks=is_crowded
            )
            .withColumn("part", floor(zeroifnull("before") / turns_per_part))
            .withColumn("n_parts", ceil(col("all") / turns_per_part))
            .groupBy("conversation", "part", "n_parts")
            .agg(sort_array(collect_list("turn")).alias("turns"))
        )

    parts = apply_with_skew_split(
        rows, find_skewed_keys(rows, ["conversation"]), collect_parts
    )
    rendered = let(
        _build_segments(_group_turns_into_messages(col("turns")), loss_roles),
        _render_segments,
    )
    return parts.select(
        "conversation.conv_id", "part", "n_parts", inline(array(rendered))
    )


def transcript_digests(parts: DataFrame) -> DataFrame:
    """Read formatted parts back, to prove that they hold what went in. One row per `conv_id`.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_sha256`
    covers the texts under the loss mask, which have `loss_chars` code points. SHA-256 can't be
    merged from pieces, so for this check the parts of a long conversation do meet in one task.
    """
    formatted = col("formatted")
    line_feed = lit("\n")
    read = struct(
        "part",
        parse_conversation(formatted).alias("turns"),
        masked_texts(formatted, col("loss_spans")).alias("masked"),
    )

    def digests(in_order: Column) -> Column:
        turns = flatten(in_order["turns"])
        masked = array_join(flatten(in_order["masked"]), "")
        lines = transform(
            turns, lambda t: concat(t["role"], line_feed, t["text"], line_feed)
        )
        return struct(
            size(turns).cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length(masked).cast("long").alias("loss_chars"),
            sha2(masked, 256).alias("loss_sha256"),
        )

    # A conversation in one part is digested where it is, and its text isn't shuffled again.
    is_whole = col("n_parts") == 1
    gathered = parts.groupBy("conv_id").agg(
        F.max(when(is_whole, let(array(read), digests))).alias("done"),
        sort_array(collect_list(when(~is_whole, read))).alias("parts"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
    done = coalesce("done", let(col("parts"), digests))
    return gathered.select("conv_id", inline(array(done)), "formatted_chars")


def parse_conversation(formatted: Column) -> Column:
    """The `role` and `text` of every turn of a formatted conversation."""

    def turns_of(message: Column) -> Column:
        role = url_decode(substr(message[0], lit(len(START) + 1)))
        return transform(
            split(message[1], re.escape(SEPARATOR)),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.filter(split(formatted, re.escape(END)), lambda message: message != "")
    return flatten(
        transform(messages, lambda each: let(split(each, "\n", 2), turns_of))
    )


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return transform(substrings(formatted, loss_spans), lambda text: unescape(text))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _group_turns_into_messages(turns: Column) -> Column:
    """Fold sorted turns into messages: a `role` with the `texts` that it said in a row."""

    def add(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        continues = last["role"].eqNullSafe(turn["role"])
        closed = F.slice(messages, 1, size(messages) - continues.cast("int"))
        said = when(continues, last["texts"]).otherwise(array())
        texts = concat(said, array(turn["text"]))
        return concat(
            closed, array(struct(turn["role"].alias("role"), texts.alias("texts")))
        )

    return aggregate(
        turns, array().cast("array<struct<role:string,texts:array<string>>>"), add
    )


def _build_segments(messages: Column, loss_roles: Sequence[str]) -> Column:
    """Each escaped `text`, with the markers `before` and `after` it."""

    def pieces_of(message: Column) -> Column:
        role, texts = message["role"], message["texts"]
        header = concat(lit(START), url_encode(role), lit("\n"))
        return transform(
            texts,
            lambda text, number: struct(
                when(number == 0, header).otherwise(SEPARATOR).alias("before"),
                escape(text).alias("text"),
                when(number == size(texts) - 1, END).otherwise("").alias("after"),
                role.isin(*loss_roles).alias("has_loss"),
            ),
        )

    return flatten(transform(messages, pieces_of))


def _render_segments(pieces: Column) -> Column:
    def placed(piece: Column, piece_end: Column) -> Column:
        end = piece_end - length(piece["after"])
        return when(piece["has_loss"], span(end - length(piece["text"]), end))

    def joined(written: Column) -> Column:
        ends = running_totals(transform(written, lambda each: length(each)))
        spans = F.filter(zip_with(pieces, ends, placed), lambda each: each.isNotNull())
        return struct(
            array_join(written, "").alias("formatted"), spans.alias("loss_spans")
        )

    return let(
        transform(pieces, lambda p: concat(p["before"], p["text"], p["after"])), joined
    )
