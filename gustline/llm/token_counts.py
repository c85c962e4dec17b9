"""Incrementally maintained token totals by source, language and tokenizer version.

Only new and updated texts are tokenized. Each batch reverses its documents' previous counts, adds
their new counts, and applies the delta to the latest totals.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    lit,
    nvl,
    shiftright,
    struct,
    when,
)

from gustline.llm.vocabularies import Vocabulary
from gustline.sources.scratch import materialize, scratch_scope
from gustline.sources.storage import create_marker, list_entry_names, exists

_GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
# The ids affected by a batch are looked up with at most 2^5 + 1 range predicates.
_RANGE_BITS = 5


def count_tokens(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return `doc_id`, `source`, `lang` and `n_tokens` for each row and `tokenizer` version.

    Texts are not truncated, and a null text has zero tokens. Other columns are ignored.
    """

    def build_count_struct(vocabulary: Vocabulary) -> Column:
        @arrow_udf("long")
        def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = vocabulary.counter()
            for texts in batches:
                yield pa.array(
                    [counter(text.as_py() or "") for text in texts], pa.int64()
                )

        version = lit(vocabulary.version).alias("tokenizer")
        return struct(
            version, count_tokens_udf(col("text").cast("string")).alias("n_tokens")
        )

    counts = inline(array(*map(build_count_struct, vocabularies)))
    return documents.select("doc_id", "source", "lang", counts)


class TokenLedger:
    """A single-writer, file-based ledger of each batch's signed entries and resulting totals.

    Each batch is written under a unique name and becomes visible only once a marker file of that
    name exists in `commits`. Commits are therefore atomic and idempotent.

    Entries contain no text and are sorted by id, so looking up a batch's previous counts reads
    only the Parquet pages that overlap its id ranges.

    Args:
        balance_every: Number of batches between snapshots of every document's net count. Later
            batches start from these balances, so their cost doesn't grow with the ledger's history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, balance_every: int = 32
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.balance_every = balance_every

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` per `source`, `lang` and `tokenizer`.

        Groups with null keys are included.
        """
        return self._read("totals", _TOTALS_SCHEMA, list(self._commits().values())[-1:])

    @scratch_scope()
    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed. Return whether it was applied.

        Args:
            batch_id: Must be greater than every earlier batch id, as in `foreachBatch`.
            counts: Output of `count_tokens` for new and updated documents. Rows are upserted by
                document and tokenizer, which may move a document to another group. Among
                duplicates, the highest count is kept. Rows with a null id are simply appended,
                since they can't be referenced later.
            deleted: The `doc_id`s to delete across all tokenizers before `counts` is applied.
                Unknown, null and duplicate ids are tolerated.
        """
        commits = self._commits()
        if batch_id in commits:
            return False
        if batch_id < max(commits, default=0):
            raise ValueError(f"batch {batch_id} is older than the ledger's last batch")
        prior_batches = list(commits.values())
        batch_name = f"{batch_id}-{uuid4().hex}"
        empty_df = self._read("entries", _ENTRIES_SCHEMA, [])
        history, batches_since_snapshot = self._history(prior_batches)

        entries = empty_df if counts is None else _as_entries(counts)
        if prior_batches:
            # Materialize to avoid tokenizing the texts again when looking up the updated ids.
            upserts = materialize(entries)
            deleted = empty_df if deleted is None else deleted
            entries = upserts.unionByName(
                _build_reversal_entries(history, upserts, deleted)
            )
        entries.sortWithinPartitions("doc_id").write.parquet(
            self._path(batch_name, "entries")
        )

        deltas = self._read("entries", _ENTRIES_SCHEMA, [batch_name])
        totals = self._read("totals", _TOTALS_SCHEMA, prior_batches[-1:]).unionByName(
            deltas.drop("doc_id")
        )
        _net_totals(totals, _GROUP_KEYS).write.parquet(self._path(batch_name, "totals"))
        if batches_since_snapshot + 1 >= self.balance_every:
            balances = _net_totals(
                history.unionByName(deltas), ("doc_id", *_GROUP_KEYS)
            )
            balances.sort("doc_id").write.parquet(self._path(batch_name, "balances"))
        create_marker(self.spark, f"{self.folder}/commits/{batch_name}")
        return True

    def _history(self, batches: Sequence[str]) -> tuple[DataFrame, int]:
        """Return the latest snapshot plus all later entries, and the number of batches since it."""
        remaining, delta_batches = list(batches), []
        while remaining and not exists(
            self.spark, self._path(remaining[-1], "balances")
        ):
            delta_batches.append(remaining.pop())
        balances = self._read("balances", _ENTRIES_SCHEMA, remaining[-1:])
        return balances.unionByName(
            self._read("entries", _ENTRIES_SCHEMA, delta_batches)
        ), len(delta_batches)

    def _commits(self) -> dict[int, str]:
        """Map committed batch ids to batch names, in ascending id order."""
        names = list_entry_names(self.spark, f"{self.folder}/commits")
        return dict(sorted((int(name.partition("-")[0]), name) for name in names))

    def _path(self, batch: str, table: str) -> str:
        return f"{self.folder}/batches/{batch}/{table}"

    def _read(self, table: str, schema: str, batches: Sequence[str]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(self._path(b, table) for b in batches)
        )


def _as_entries(counts: DataFrame) -> DataFrame:
    """Convert token counts to one positive ledger entry per document and tokenizer."""
    typed_counts = counts.select(
        col("doc_id").cast("long"),
        *(col(name).cast("string") for name in _GROUP_KEYS),
        col("n_tokens").cast("long"),
    )
    has_null_id = col("doc_id").isNull()
    version = struct("n_tokens", "source", "lang")
    n_documents = when(has_null_id, col("rows")).otherwise(1)
    return (
        typed_counts.groupBy("doc_id", "tokenizer", when(has_null_id, version))
        .agg(F.max(version).alias("version"), count("*").alias("rows"))
        .select("doc_id", "tokenizer", "version.*", n_documents.alias("n_documents"))
        .withColumn("n_tokens", nvl("n_tokens", lit(0)) * col("n_documents"))
    )


def _build_reversal_entries(
    history: DataFrame, upserts: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return negative entries that cancel the current counts of updated and deleted documents."""
    affected_keys = upserts.select(
        "doc_id", col("tokenizer").alias("revised")
    ).unionByName(
        deleted.select(col("doc_id").cast("long")).distinct(), allowMissingColumns=True
    )
    join_condition = expr("doc_id = id AND (revised IS NULL OR revised = tokenizer)")
    affected_keys = materialize(affected_keys.filter("doc_id IS NOT NULL"))
    candidates = history.filter(_id_range_predicate(affected_keys))
    matched = candidates.join(
        affected_keys.withColumnRenamed("doc_id", "id"), join_condition, "left_semi"
    )
    return _net_totals(matched, ("doc_id", *_GROUP_KEYS)).withColumns(
        {name: -col(name) for name in ("n_documents", "n_tokens")}
    )


def _id_range_predicate(ids: DataFrame) -> Column:
    """Build a range predicate covering every `doc_id` in `ids`, for Parquet page skipping."""
    bounds = F.min("doc_id"), F.max("doc_id")
    min_id, max_id = ids.agg(*bounds).first()
    if min_id is None:
        return lit(False)
    shift = max((max_id - min_id).bit_length() - _RANGE_BITS, 0)
    ranges = ids.groupBy(shiftright("doc_id", shift)).agg(*bounds).collect()
    return reduce(
        operator.or_, (col("doc_id").between(low, high) for _, low, high in ranges)
    )


def _net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed entries by key and drop groups whose net document count is zero."""
    sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return entries.groupBy(*keys).agg(*sums).filter("n_documents != 0")
