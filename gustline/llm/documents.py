"""Helpers for applying narrow id and label tables to wide document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from gustline.llm.expressions import bit_mask
from gustline.operators.lookup import join_lookup
from gustline.sources.scratch import materialize

_HASH_RANGE = 2**40


def row_key(*content_cols: str) -> Column:
    """Build a non-null composite key that distinguishes documents with duplicate or null ids."""
    return struct("doc_id", xxhash64(*content_cols).alias("content"))


def exclude_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `ids`, preserving all columns. Null ids are kept."""
    return (
        _with_id_membership(documents, ids)
        .filter("is_listed IS NOT TRUE")
        .select("document.*")
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose `doc_id` is in `ids`, preserving all columns. Null ids are dropped."""
    return _with_id_membership(documents, ids).filter("is_listed").select("document.*")


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample the rows of up to `size` ids, choosing the smallest id hashes."""
    id_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE))
    # Prefilter so the input to the final sort is independent of the number of partitions.
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    ids = (
        df.filter(id_hash < fraction * _HASH_RANGE).select("doc_id").dropna().distinct()
    )
    return df.join(
        broadcast(ids.orderBy(id_hash, "doc_id").limit(size)), "doc_id", "left_semi"
    )


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` of 0 or 1 per `doc_id`, dropping nulls and ids with conflicting labels."""
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return (
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def _with_id_membership(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each `document` with `is_listed`: true if its id is in `ids`, else false or null.

    The ids are encoded as one bitmask per 64 consecutive values. For dense ids, this allows
    broadcasting up to 64 times as many, so the join doesn't have to shuffle the document text.
    """
    doc_id = col("doc_id").cast("long")
    slot = shiftright(doc_id, 6).alias("slot")
    bit = bit_mask(doc_id)
    masks = materialize(ids.groupBy(slot).agg(bit_or(bit).alias("mask")))
    keyed_docs = documents.select(slot, "doc_id", struct("*").alias("document"))
    is_listed = (col("mask").bitwiseAND(bit) != 0).alias("is_listed")
    return join_lookup(keyed_docs, masks, ["slot"], "left").select(
        "document", is_listed
    )
