"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical sets and prune sets with too many unshared shingles. This needs less than
   a third of each set, and leaves only the part of the corpus with repeated content.
2. Sort the shingles of the remaining sets in one global order, rarest first. Two similar sets must
   share a shingle in their prefixes, where boilerplate is least likely to appear.
3. Assign each shingle an owner, the lowest-id set that contains it, and group sets by the owners of
   their prefix shingles. Near-duplicates share a few owners, so a set is replicated to few groups.
4. Partition the groups into tiles of bounded size, and search each tile with a prefix tree.

Shingles are compared by hashes of at least 57 bits. Nothing is sampled or capped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from gustline.llm.batches import Words, to_list_array, iter_chunk_slices
from gustline.llm.documents import filter_by_ids, exclude_by_ids
from gustline.llm.prefix_tree import OrderedSet, PrefixTree
from gustline.operators.components import component_roots
from gustline.operators.crowding import apply_with_skew_split, find_skewed_keys
from gustline.operators.lookup import join_lookup, with_group_stats
from gustline.sources.scratch import materialize, materialize_scoped

# The prefix filter extends the minimum safe prefix by the set size divided by this value.
_PREFIX_MARGIN_DIVISOR = 20
# Fixed per-set overhead used when sizing tiles, measured in shingles.
_SET_OVERHEAD = 512

_Matches = Iterator[tuple[int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class JaccardJoin:
    """Finds near-duplicate documents by the Jaccard similarity of their shingle sets.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle forms a
    single shingle. A null or blank text has no shingles and matches nothing. Texts are never
    truncated. Rows that share a `doc_id` are treated as one document, represented by their largest
    set; rows with a null id match nothing. Other columns are ignored.

    Attributes:
        percent: Minimum similarity (intersection over union, in percent) for two sets to match.
        tile_shingles: Approximate number of shingles per prefix tree. Does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    tile_shingles: int = 200_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_shingles < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent must lie in 1..100")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `n_shingles` and `component_id` (the smallest connected id) for each `doc_id`.

        The cost of a large near-duplicate cluster is linear in its size: once most of a group is
        known to be connected, only the remaining members are compared against the whole group.
        """

        def build_components() -> DataFrame:
            membership, members = self._prepare(documents)
            roots = self._roots(members).toDF("set_id", "root")
            return membership.join(roots, "set_id", "left").select(
                "doc_id", "n_shingles", coalesce("root", "set_id").alias("component_id")
            )

        return materialize_scoped(documents.sparkSession, build_components)

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the mapping of documents to distinct sets, and all matching pairs of those sets.

        The mapping has `doc_id`, `n_shingles` and `set_id`, the smallest id with the same set. The
        pairs have the set ids `low` < `high` and their `similarity`. The pair count is quadratic in
        the size of a near-duplicate cluster, so prefer `components` if clusters are all you need.
        """
        membership, members = self._prepare(documents)
        tiles = self._against_all(members, members)
        pairs = self._search(
            tiles, _all_edges, "low long, high long, similarity double"
        )
        return membership, pairs.distinct()

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, preserving all columns."""
        return exclude_by_ids(
            documents, self.components(documents).filter("doc_id != component_id")
        )

    def _prepare(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-set mapping and the candidate groups of sets to compare."""
        spark = documents.sparkSession
        texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        screened = materialize_scoped(spark, lambda: self._screen(texts))
        ordered = materialize_scoped(spark, lambda: self._ordered_sets(texts, screened))
        members = ordered.select(
            "set_id", "size", "elements", explode("owners").alias("owner")
        )
        return screened.select("doc_id", "n_shingles", "set_id"), self._sliced(
            members, least=2
        )

    def _shingled(
        self, texts: DataFrame, prefix_length: Callable[[int], int]
    ) -> DataFrame:
        """Replace `text` with its set size, fingerprint and `prefix_length(size)` lowest hashes."""
        shingle_words = self.shingle_words

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_chunk_slices(batch["text"])
            ):
                sets = Words.of(pc.ascii_lower(chunk["text"])).shingle_sets(
                    shingle_words
                )
                yield (
                    chunk.drop_columns("text")
                    .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
                    .append_column(
                        "fingerprint", pa.array(map(xxh3_128_digest, sets), pa.binary())
                    )
                    .append_column(
                        "shingles",
                        to_list_array([s[: prefix_length(len(s))] for s in sets]),
                    )
                )

        added_fields = "n_shingles long, fingerprint binary, shingles array<long>"
        return texts.mapInArrow(
            shingle_batches, f"{texts.drop('text').schema.toDDL()}, {added_fields}"
        )

    def _screen(self, texts: DataFrame) -> DataFrame:
        """Apply the prefix filter, returning each document's `set_id` and a `may_link` flag.

        If two sets match, their k smallest shared shingles lie in the first `size - overlap + k` of
        each. A set therefore can't match if too few of its prefix shingles occur in other prefixes.
        """
        prefixes = materialize(
            self._shingled(texts, partial(_prefix_length, self.percent))
        )
        sets = materialize(_with_set_ids(prefixes))
        shared_counts = (
            _find_shared_shingles(
                exclude_by_ids(prefixes, sets.filter("doc_id != set_id"))
            )
            .groupBy("doc_id")
            .count()
        )
        min_shared = 1 + floor(
            self._least_overlap(col("n_shingles")) / _PREFIX_MARGIN_DIVISOR
        )
        may_link = (zeroifnull("count") >= min_shared).alias("may_link")
        return sets.join(shared_counts, "doc_id", "left").select(
            *sets.columns, may_link
        )

    def _ordered_sets(self, texts: DataFrame, screened: DataFrame) -> DataFrame:
        """Return each candidate set's shared `elements`, rarest first, and its prefix `owners`."""
        candidates = screened.filter("may_link AND doc_id = set_id")
        # Only duplicate ids need a fingerprint to select their representative set.
        representatives = candidates.filter("is_repeated").select(
            "doc_id", col("fingerprint").alias("chosen")
        )
        texts = join_lookup(
            filter_by_ids(texts, candidates), representatives, ["doc_id"], "left"
        )
        sets = self._shingled(texts, lambda size: size).filter(
            "(fingerprint = chosen) IS NOT FALSE"
        )
        sets = materialize(sets.select("doc_id", "shingles"))
        # Pack the log2 document frequency and the hash into a single sort key.
        frequency_bits = shiftleft(floor(log2("holders")), 57)
        element = frequency_bits.bitwiseOR(shiftrightunsigned("shingle", 7)).alias(
            "element"
        )
        prefix_length = (
            F.size("entries") - self._least_overlap(col("n_shingles")).cast("int") + 1
        )
        return (
            _find_shared_shingles(sets)
            .groupBy("doc_id")
            .agg(sort_array(collect_set(struct(element, "owner"))).alias("entries"))
            .join(screened.select("doc_id", "n_shingles"), "doc_id")
            .filter(prefix_length > 0)
            .select(
                col("doc_id").alias("set_id"),
                col("n_shingles").alias("size"),
                col("entries.element").alias("elements"),
                array_distinct(F.slice("entries.owner", 1, prefix_length)).alias(
                    "owners"
                ),
            )
        )

    def _least_overlap(self, size: Column) -> Column:
        return ceil(size * self.percent / 100)

    def _sliced(self, members: DataFrame, least: int = 1) -> DataFrame:
        """Hash-partition each group into `n_slices` slices; drop groups under `least` members."""
        group_cost = F.sum(col("size") + _SET_OVERHEAD)
        n_slices = F.least(ceil(group_cost / self.tile_shingles), count("*"))
        groups = members.groupBy("owner").agg(
            n_slices.alias("n_slices"), count("*").alias("n")
        )
        groups = materialize(groups.filter(col("n") >= least).drop("n"))
        return join_lookup(members.drop("n_slices"), groups, ["owner"]).withColumn(
            "slice", pmod(xxhash64("set_id"), "n_slices")
        )

    def _roots(self, members: DataFrame) -> DataFrame:
        """Map each matched set to the smallest set id in its connected component."""
        # Compare each slice with itself and its parent (slice // 2) to connect a cluster's slices.
        self_tiles = _assign_to_tile(
            members, col("slice"), lit(0), stored=True, probing=True
        )
        child_members = members.filter("slice > 0")
        parent_slice = shiftright("slice", 1)
        parent_probes = _assign_to_tile(
            child_members, parent_slice, lit(0), stored=False, probing=True
        )
        roots = self._connect(self_tiles.union(parent_probes))

        large_groups = members.filter("n_slices > 2")
        if large_groups.isEmpty():
            return roots
        remaining_members = materialize(_exclude_largest_component(large_groups, roots))
        if remaining_members.isEmpty():
            return roots
        probes = join_lookup(large_groups, remaining_members, ["owner", "set_id"])
        return self._connect(self._against_all(probes, large_groups), known=roots)

    def _connect(self, tiles: DataFrame, known: DataFrame | None = None) -> DataFrame:
        edges = self._search(tiles, _spanning_edges, "node long, root long")
        return component_roots(
            edges if known is None else edges.union(known), "node", "root"
        )

    def _against_all(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Build the tiles that compare each probe against all members of its group."""
        probes = self._sliced(probes.withColumnRenamed("n_slices", "n_rows"))
        column_counts = materialize(
            probes.groupBy("owner").agg(F.max("n_slices").alias("n_columns"))
        )
        build_side = join_lookup(members, column_counts, ["owner"]).withColumn(
            "column", _explode_range("n_columns")
        )
        probe_side = probes.withColumn("row", _explode_range("n_rows"))
        return _assign_to_tile(
            build_side, col("slice"), col("column"), stored=True, probing=False
        ).union(
            _assign_to_tile(
                probe_side, col("row"), col("slice"), stored=False, probing=True
            )
        )

    def _search(
        self,
        tiles: DataFrame,
        build_edges: Callable[[pa.Table, _Matches], pa.Table],
        schema: str,
    ) -> DataFrame:
        percent = self.percent
        return tiles.groupBy("owner", "row", "column").applyInArrow(
            lambda tile: build_edges(tile, _find_tile_matches(tile, percent)), schema
        )


def _prefix_length(percent: int, size: int) -> int:
    min_overlap = -(-size * percent // 100)
    return size - min_overlap + 1 + size // _PREFIX_MARGIN_DIVISOR


def _with_set_ids(prefixes: DataFrame) -> DataFrame:
    """Return one row per document with `set_id`, the smallest id that has an identical set."""
    largest_set = F.max(struct("n_shingles", "fingerprint")).alias("set")
    sets = prefixes.groupBy("doc_id").agg(
        largest_set, (count("*") > 1).alias("is_repeated")
    )
    sets = materialize(sets.select("doc_id", "set.*", "is_repeated"))
    has_id = col("doc_id").isNotNull()
    canonical_ids = (
        sets.filter(has_id & (col("n_shingles") > 0))
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_lookup(
        sets, materialize(canonical_ids), ["fingerprint"], "left"
    ).select(*sets.columns, when(has_id, coalesce("first", "doc_id")).alias("set_id"))


def _find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return each set's shared shingles with their document frequency (`holders`) and `owner`."""
    shingles = sets.select("doc_id", explode("shingles").alias("shingle"))
    stats = {"holders": count("*"), "owner": F.min("doc_id")}

    def add_shingle_stats(df: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            return with_group_stats(
                df, ["shingle"], *(stats[name].alias(name) for name in stats)
            )
        shingle_window = Window.partitionBy("shingle")
        return df.withColumns(
            {name: stats[name].over(shingle_window) for name in stats}
        )

    return apply_with_skew_split(
        shingles, find_skewed_keys(shingles, ["shingle"]), add_shingle_stats
    ).filter("holders > 1")


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _assign_to_tile(
    members: DataFrame, row: Column, column: Column, *, stored: bool, probing: bool
) -> DataFrame:
    return members.select(
        "owner",
        row.cast("long").alias("row"),
        column.cast("long").alias("column"),
        lit(stored).alias("is_stored"),
        lit(probing).alias("is_probing"),
        "set_id",
        "size",
        "elements",
    )


def _exclude_largest_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members outside their group's largest connected component."""
    member_roots = (
        members.select("owner", "set_id")
        .join(roots.toDF("set_id", "root"), "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
    )
    member_roots = materialize(member_roots)
    sizes = member_roots.groupBy("owner", "root").count()
    largest_components = sizes.groupBy("owner").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    remaining_members = join_lookup(
        member_roots, materialize(largest_components), ["owner"]
    ).filter("root != main")
    return remaining_members.select("owner", "set_id")


def _find_tile_matches(tile: pa.Table, percent: int) -> _Matches:
    """Yield a tile's build-side rows, each with its matching probe rows and their overlap sizes."""
    element_lists = tile["elements"].combine_chunks()
    vocabulary, element_ids = np.unique(
        element_lists.flatten().to_numpy(), return_inverse=True
    )
    elements = np.split(
        element_ids, np.cumsum(element_lists.value_lengths().to_numpy())[:-1]
    )
    sets = list(map(OrderedSet, elements, tile["size"].to_pylist()))
    build_rows = np.flatnonzero(tile["is_stored"].to_pylist())
    probe_rows = np.flatnonzero(tile["is_probing"].to_pylist())
    tree = PrefixTree([sets[row] for row in build_rows], len(vocabulary))
    for build_index, probe_indices, overlaps in tree.search(
        [sets[row] for row in probe_rows], percent
    ):
        yield build_rows[build_index], probe_rows[probe_indices], overlaps


def _spanning_edges(tile: pa.Table, matches: _Matches) -> pa.Table:
    """Return at most one edge per set, to the smallest set id connected to it within the tile."""
    ids = tile["set_id"].to_numpy()
    roots = ids.copy()
    for row, matched_rows, _ in matches:
        if (roots[matched_rows] != roots[row]).any():
            roots_to_merge = np.append(roots[matched_rows], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})


def _all_edges(tile: pa.Table, matches: _Matches) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    match_arrays = [
        np.stack([np.full_like(matched_rows, row), matched_rows, n])
        for row, matched_rows, n in matches
    ]
    triples = np.hstack([np.empty((3, 0), np.int64), *match_arrays])
    left, right, overlap = triples[:, ids[triples[0]] < ids[triples[1]]]
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table({"low": ids[left], "high": ids[right], "similarity": similarity})
