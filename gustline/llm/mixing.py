"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

Each source's documents are concatenated in a seeded random order, repeated as needed, and split
into blocks with a fixed word count, giving each source an exact block quota. Quotas are then split
down a binary tree over the shards: at each node, a multivariate hypergeometric sample determines
how many of each source's blocks go to the left child. This gives the same distribution as a global
shuffle of all blocks without performing one. Each shard takes its own range of every source's
permuted blocks and shuffles its documents locally.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nvl,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gustline.llm.documents import row_key
from gustline.llm.expressions import (
    WHITESPACE,
    WORD,
    array_sum,
    count_matches,
    let,
    find_matches,
    or_empty,
    array_scan,
)
from gustline.operators.lookup import join_lookup
from gustline.operators.running import RunningAggregate, with_running_aggregates
from gustline.sources.scratch import materialize, materialize_scoped

# A prime larger than any block count, so multiplying by it modulo the block count is a permutation.
_PRIME = 2**61 - 1
# Hypergeometric sampling considers outcomes within this many standard deviations of the mean;
# the remaining tail probability is below double precision.
_DEVIATIONS = 12
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text.

    Attributes:
        sizes: One row per document: `key`, `source` and `size` in words.
        sources: One row per `source`: `weight`, `source_size`, `target` words and block `quota`.
        draws: One row per sampled occurrence of a document: `key`, `epoch`, `words` sampled,
            `shard` and `position` within the shard.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and sampled word count (`taken`).

        Also includes its `source` and that source's `source_size` and `target`.
        """
        sampled_words_df = self.draws.groupBy("key").agg(F.sum("words").alias("taken"))
        return (
            _join_on_source(self.sizes, self.sources)
            .join(sampled_words_df, "key", "left")
            .fillna({"taken": 0})
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def shards(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled occurrence, partitioned by shard and sorted by position.

        Expects the documents that `sizes` was computed from. Adds or replaces `shard`, `position`,
        `epoch` and `words`. Each source's last document is truncated at the target word count.
        """
        draw_fields = ("shard", "position", "epoch", "words")
        draw_struct = struct(*draw_fields, "size")
        draws_by_key_df = self.draws.groupBy("key").agg(
            collect_list(draw_struct).alias("uses")
        )
        keyed_df = documents.select(
            _document_key().alias("key"), struct("*").alias("document")
        )
        text = col("document.text")
        n_words = col("words")
        truncated_text = array_join(
            F.slice(
                find_matches(text, f"{WHITESPACE}*+{WORD}"), 1, n_words.cast("int")
            ),
            "",
        )
        document_columns = {
            name: col("document")[name] for name in documents.drop(*draw_fields).columns
        }
        document_columns["text"] = when(
            n_words < col("size"), truncated_text
        ).otherwise(text)
        return (
            join_lookup(keyed_df, materialize(draws_by_key_df), ["key"])
            .select("document", inline("uses"))
            .select(
                *(value.alias(name) for name, value in document_columns.items()),
                *draw_fields,
            )
            .repartition("shard")
            .dropDuplicates(["shard", "position"])
            .sortWithinPartitions("shard", "position")
        )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Count the words in each document, splitting on ASCII whitespace.

    Null and empty texts have size 0 and are never sampled. Rows are deduplicated on `doc_id`,
    `source` and `text`. A null ID or source is treated as a regular value.
    """
    size = count_matches(or_empty("text"), WORD).alias("size")
    return materialize(
        documents.select(_document_key().alias("key"), "source", size).distinct()
    )


@dataclass(frozen=True)
class MixPlanner:
    """Plans a mix. The same documents, weights and seed produce the same mix on any cluster.

    Attributes:
        budget: Size of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum number of times a document can be sampled. Any resulting shortfall in
            a source is redistributed to the other sources by weight.
        max_sources: Maximum number of sources, enforced because the tree root stores one count
            per source.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    blocks_per_shard: int = 256
    seed: int = 0
    max_sources: int = 10_000

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "sizes must be positive, and the budget must not be negative"
            )

    def plan(self, sizes: DataFrame, weights: DataFrame) -> MixPlan:
        """Plan a mix from the output of `compute_document_sizes` and a `weight` per `source`.

        Each source contributes its target, rounded to the nearest word. Sources without a positive
        weight contribute nothing, and if a source has several weights the largest is used. The mix
        is empty if the corpus has no words.
        """
        sources = materialize(self._targets(sizes, weights))
        draws = materialize_scoped(
            sizes.sparkSession, lambda: self._draws(sizes, sources)
        )
        return MixPlan(sizes, sources, draws)

    def _targets(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        source_sizes_df = materialize(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        if source_sizes_df.count() > self.max_sources:
            raise ValueError(f"more than {self.max_sources} sources; raise max_sources")
        weight = col("weight")
        valid_weights_df = weights.filter((weight > 0) & (weight < math.inf))
        source_weights_df = valid_weights_df.groupBy("source").agg(
            F.max(weight.cast("double")).alias("weight")
        )

        # Water-filling: sources are exhausted in order of capacity / weight. For each source,
        # assume all earlier ones are exhausted and compute the words per unit weight left for the
        # rest. The correct assumption yields the highest rate.
        capacity = col("source_size") * self.max_epochs
        exhaustion_window = Window.orderBy(
            try_divide(capacity, weight).asc_nulls_last(), "source"
        )
        full_window = exhaustion_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        exhausted_capacity = (
            F.sum(capacity).over(
                exhaustion_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - capacity
        )
        remaining_weight = F.sum(weight).over(
            exhaustion_window.rowsBetween(0, Window.unboundedFollowing)
        )
        word_budget = self.budget * F.sum("source_size").over(full_window)
        uncapped_target = nvl(weight * F.max("rate").over(full_window), lit(0.0))
        return (
            _join_on_source(source_sizes_df, materialize(source_weights_df), "left")
            .withColumn("rate", (word_budget - exhausted_capacity) / remaining_weight)
            .withColumn("target", least(uncapped_target, capacity))
            .withColumn("number", row_number().over(Window.orderBy("source")) - 1)
            .withColumn("target_words", F.round("target").cast("long"))
            .withColumn("quota", ceil(col("target_words") / self.block_words))
            .drop("rate")
        )

    def _draws(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        shard_window = Window.partitionBy("shard").orderBy(
            self._hash("key", "epoch"), "key", "epoch"
        )
        return (
            self._uses(sizes, sources)
            .join(self._dealt_blocks(sources), ["number", "block"])
            .withColumn("position", row_number().over(shard_window) - 1)
            .select("key", "size", "epoch", "words", "shard", "position")
        )

    def _uses(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Return each sampled occurrence of a document with the source `block` it starts in."""
        eligible_df = _join_on_source(
            sizes.filter("size > 0"), sources.filter("quota > 0")
        ).select(
            "key",
            "size",
            "number",
            "source_size",
            "target_words",
            self._hash("key").alias("lot"),
        )
        aggregates = {"before": RunningAggregate("sum", "size", "before")}
        offsets_df = with_running_aggregates(
            eligible_df, ["number"], ["lot", "key"], aggregates, in_blocks=True
        )
        n_epochs = ceil(col("target_words") / col("source_size")).cast("int")
        start_offset = col("epoch") * col("source_size") + nvl("before", lit(0))
        return (
            offsets_df.withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
            .withColumn("words", least("size", col("target_words") - start_offset))
            .withColumn("block", floor(start_offset / self.block_words))
            .filter("words > 0")
        )

    def _dealt_blocks(self, sources: DataFrame) -> DataFrame:
        """Assign every `block` of each source to a `shard`."""
        n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
        n_shards = max(1, math.ceil(n_blocks / self.blocks_per_shard))
        shard_quotas_df = split_quotas(sources, n_shards, self.seed)
        last_index = col("first") + col("count") - 1
        permuted_index = col("turn").cast("decimal(18,0)") * _PRIME + self._hash(
            "number"
        )
        return (
            join_lookup(shard_quotas_df, sources.select("number", "quota"), ["number"])
            .withColumn("turn", explode(sequence("first", last_index)))
            .select(
                "shard",
                "number",
                pmod(permuted_index, "quota").cast("long").alias("block"),
            )
        )

    def _hash(self, *columns: str) -> Column:
        return xxhash64(lit(self.seed), *columns)


def split_quotas(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Randomly split each source's `quota` across equal-sized shards.

    Sources are identified by `number` (0, 1, ...). Returns an index range, as `first` and `count`,
    per `shard` and `number`. Each of a source's indices in [0, quota) belongs to exactly one shard.
    A tree node lists only the sources it has blocks from, so no level has more entries than there
    are blocks.
    """
    full_quota = _quota_struct(col("number"), lit(0), col("quota"))
    root_df = sources.filter("quota > 0").agg(
        sort_array(collect_list(full_quota)).alias("shares")
    )
    nodes_df = root_df.select(
        lit(0).alias("shard"), lit(n_shards).alias("width"), "shares"
    )
    children = inline(_split_node(seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.select(children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition("shard")
    return nodes_df.select("shard", inline("shares"))


def _quota_struct(source_number: Column, first: Column, count: Column) -> Column:
    first = first.cast("long")
    count = count.cast("long")
    return struct(
        source_number.alias("number"), first.alias("first"), count.alias("count")
    )


def _split_node(seed: int) -> Column:
    """Split a node covering `width` shards from `shard` into two children; leaves pass through."""
    field_names = ("shard", "width", "shares")
    shard, width, shares = map(col, field_names)
    left_width = shiftright(width, 1)
    counts = shares["count"]

    def build_node(
        first_shard: Column, n_shards: Column, node_shares: Column
    ) -> Column:
        values = (
            first_shard,
            n_shards,
            F.filter(node_shares, lambda share: share["count"] > 0),
        )
        return struct(*(value.alias(name) for value, name in zip(values, field_names)))

    def build_left_share(share: Column, left_count: Column) -> Column:
        return _quota_struct(share["number"], share["first"], left_count)

    def build_right_share(share: Column, left_count: Column) -> Column:
        return _quota_struct(
            share["number"], share["first"] + left_count, share["count"] - left_count
        )

    def build_children(left_counts: Column) -> Column:
        return array(
            build_node(
                shard, left_width, zip_with(shares, left_counts, build_left_share)
            ),
            build_node(
                shard + left_width,
                width - left_width,
                zip_with(shares, left_counts, build_right_share),
            ),
        )

    left_capacity = let(
        array_sum(counts),
        lambda n: floor(n / width) * left_width + least(n % width, left_width),
    )
    sampled_counts = multivariate_hypergeometric(
        counts, left_capacity, xxhash64(lit(seed), shard, width)
    )
    return when(width > 1, let(sampled_counts, build_children)).otherwise(
        array(struct(*field_names))
    )


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample `n_draws` items without replacement and return the count per category."""

    def build_state(
        n_sampled: Column, population: Column, remaining_draws: Column
    ) -> Column:
        return struct(
            n_sampled.alias("taken"),
            population.alias("pool"),
            remaining_draws.alias("to_draw"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        # The population shrinks after every non-empty category, so each gets a distinct seed.
        population = acc["pool"]
        remaining_draws = acc["to_draw"]
        return let(
            _hypergeometric(
                population, count, remaining_draws, xxhash64(seed, population)
            ),
            lambda n_sampled: build_state(
                n_sampled, population - count, remaining_draws - n_sampled
            ),
        )

    initial_state = build_state(lit(0), array_sum(counts), n_draws)
    state_type = "struct<taken:long,pool:long,to_draw:long>"
    return array_scan(counts, initial_state, state_type, sample_category)["taken"]


def _hypergeometric(
    population: Column, n_successes: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample from a hypergeometric distribution using the Gumbel-max trick.

    The outcome that maximizes log-probability plus Gumbel noise is an exact sample. Probabilities
    of consecutive outcomes have a simple ratio, so no factorials are needed.
    """
    mean = n_draws * (n_successes / greatest(population, lit(1)))
    margin = _DEVIATIONS * (sqrt(mean) + 2)
    lower_bound = greatest(
        lit(0), n_draws + n_successes - population, floor(mean - margin)
    )
    upper_bound = least(n_successes, n_draws, ceil(mean + margin))

    def score_outcome(log_weight: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        return struct((log_weight - log(-log(uniform))).alias("score"), k.alias("hits"))

    def build_state(log_weight: Column, best_outcome: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best_outcome.alias("leader"))

    def update_state(acc: Column, k: Column) -> Column:
        ratio = (
            (n_successes - k + 1)
            / k
            * (n_draws - k + 1)
            / (population - n_successes - n_draws + k)
        )
        return let(
            acc["log_weight"] + log(ratio),
            lambda log_weight: build_state(
                log_weight, greatest(acc["leader"], score_outcome(log_weight, k))
            ),
        )

    initial_state = build_state(lit(0.0), score_outcome(lit(0.0), lower_bound))
    remaining_outcomes = F.filter(
        sequence(lower_bound, upper_bound), lambda _, i: i > 0
    )
    return aggregate(remaining_outcomes, initial_state, update_state)["leader"]["hits"]


def _document_key() -> Column:
    return row_key("source", "text")


def _join_on_source(
    df: DataFrame, per_source_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on `source`."""
    join_key = struct("source")
    lookup_df = per_source_df.withColumn("wrapped", join_key).drop("source")
    joined_df = join_lookup(
        df.withColumn("wrapped", join_key), lookup_df, ["wrapped"], how
    )
    return joined_df.drop("wrapped")
