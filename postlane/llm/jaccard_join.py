"""Near-duplicate detection using an exact Jaccard similarity join, computed as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix ``A``, ``A @ A.T`` holds the intersection size of every document pair.
An edge is a pair that meets the similarity threshold. Only tiles of the product that can contain an edge are computed:

1. Documents with identical shingle sets are deduplicated into a single row, called a *node*.
2. A node's size bounds how many of its shingles a match can lack. Matching nodes must therefore share some of their
   rarest shingles, the *prefix* (Bayardo, Ma and Srikant, 2007; Wang, Li and Feng, 2012).
3. Nodes are grouped into *bands* by the *pivot* of their most frequent prefix column. In a large band, nodes that
   match the pivot are already connected and are not compared pairwise, so a near-duplicate group takes linear time.
4. Prefix overlaps are aggregated per node and band, and candidates below the minimum overlap are pruned.
5. The remaining candidates of each band pair are split into blocks of bounded size. Each task multiplies two blocks
   over all their shingles, applies the threshold, and returns a spanning forest of the resulting edges.

Text is tokenized on whitespace, and only ASCII letters are lowercased. Text shorter than the shingle width yields one
shingle. Null or blank text has no shingles and never matches. Shingles are compared by their 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    split_by_weight,
    concat_ranges,
    run_start_mask,
    split_by_bytes,
)
from postlane.llm.documents import (
    KEY,
    join_by_key,
    deduplicate_by_verdict,
    select_keyed_text,
)
from postlane.llm.shingle_sets import ShingleSets, sort_segments, spanning_forest
from postlane.operators.components import find_connected_components
from postlane.operators.skew import (
    broadcast_if_small,
    salted_left_join,
    with_key_totals,
)
from postlane.scratch import Materialiser, materialise, working_tables

# Index width in bits of the shingle frequency table, and the maximum number of buckets to populate.
_CELL_BITS, _COMMON_SHINGLES = 23, 500_000
_COUNTING_SLICE_BYTES = 4 << 20
# A prefix column ID packs a frequency level above _HASH_BITS bits of the shingle hash. Frequency doubles per level.
_HASH_BITS, _UNSALTED_GRADES = 57, 8
_SIGNATURE_SCHEMA = "doc_id bigint, variant bigint, size bigint, digest binary, least_shared bigint, prefix array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Each block holds about ``block_rows`` nodes or ``block_shingles`` shingles, whichever limit is reached first.
    These two settings bound per-task memory and do not affect the result.
    """

    words: int = 5
    percent: int = 80
    block_rows: int = 512
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must lie between 1 and 100"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-size * self.percent // 100)

    def prefix_size(self, size: np.ndarray) -> np.ndarray:
        return size - self.least_overlap(size) + self._margin(size)

    def least_shared(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set's prefix and the prefix of any matching set."""
        return self._margin(self.least_overlap(size))

    def _margin(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(self.least_overlap(size), 2 + size // 64)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with its ``KEY``, row count (``repeats``), ``n_shingles`` and duplicate group.

    ``component_id`` is the smallest ID in the connected component, and that document is ``kept``. Null IDs sort last.
    """
    with working_tables() as store:
        assignments, nodes = _assign_nodes(docs, similarity, store)
        components = find_connected_components(
            _find_edges(docs, nodes, similarity, store, wants_all=False).select(
                "left", "right"
            )
        )
        with_roots = salted_left_join(
            assignments, components, "node", ["row"]
        ).withColumn("root", F.coalesce("root", "node"))
        documents = store(
            with_roots.groupBy(*KEY, "size", "root").agg(F.count("*").alias("repeats"))
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *KEY)
        groups = with_key_totals(documents, "root", KEY, F.min(sort_key).alias("first"))
        result_cols = F.col("first.doc_id").alias("component_id"), (
            sort_key == F.col("first")
        ).alias("kept")
        return materialise(
            groups.select(
                *KEY, "repeats", F.col("size").alias("n_shingles"), *result_cols
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns."""
    return deduplicate_by_verdict(docs, find_near_duplicate_groups(docs, similarity))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct shingle sets, and a mapping from each row's ``KEY`` to its ``node``.

    Each edge has a ``jaccard`` score and two nodes, with ``left < right``. Exact duplicates add no edges, but the edge
    count is quadratic in the size of a near-duplicate group. Use ``find_near_duplicate_groups`` if only groups matter.
    """
    with working_tables() as store:
        assignments, nodes = _assign_nodes(docs, similarity, store)
        edges = _find_edges(docs, nodes, similarity, store, wants_all=True).where(
            F.col("left") != F.col("right")
        )
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        return materialise(edges.select(*endpoints, "jaccard").distinct()), materialise(
            assignments.select(*KEY, "node")
        )


def _assign_nodes(
    docs: DataFrame, similarity: SimilarityConfig, store: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its ``node`` (the lowest row ID with the same shingle set), and the node signatures."""
    signature_fn = partial(
        _compute_signatures,
        similarity=similarity,
        commonness=_estimate_shingle_frequencies(docs, similarity),
    )
    signatures = store(
        select_keyed_text(docs)
        .mapInArrow(signature_fn, _SIGNATURE_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    assignments = with_key_totals(
        signatures, "digest", ["row"], F.min("row").alias("node")
    )
    assignments = store(
        assignments.select(*KEY, "size", "row", F.coalesce("node", "row").alias("node"))
    )
    duplicates = assignments.where(F.col("row") != F.col("node")).select("row")
    return assignments, signatures.join(
        broadcast_if_small(duplicates), "row", "anti"
    ).withColumnRenamed("row", "node")


def _estimate_shingle_frequencies(
    docs: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Build a fixed-size table of log-scale shingle frequencies, estimated from repeats in neighbouring documents.

    Shingle order does not affect the result, but ordering by frequency keeps boilerplate out of the prefixes.
    """
    recurring = (
        select_keyed_text(docs)
        .select("text")
        .mapInArrow(
            partial(_find_recurring_shingles, similarity=similarity),
            "cell int, times int",
        )
    )
    bucket_counts = recurring.groupBy("cell").agg(F.sum("times").alias("times"))
    top_buckets = (
        bucket_counts.orderBy(F.desc("times"), "cell").limit(_COMMON_SHINGLES).toArrow()
    )
    frequency_levels = np.zeros(1 << _CELL_BITS, np.uint8)
    frequency_levels[top_buckets["cell"].to_numpy()] = 1 + np.log2(
        top_buckets["times"].to_numpy()
    )
    return frequency_levels


def _find_edges(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    store: Materialiser,
    wants_all: bool,
) -> DataFrame:
    """Return all edges if ``wants_all`` is set, otherwise a subset with the same connected components."""
    entries = nodes.select(
        "node", "size", "least_shared", F.explode("prefix").alias("column")
    )
    column_counts = (
        entries.groupBy("column")
        .agg(F.count("*").alias("height"))
        .where(F.col("height") > 1)
    )
    shared_entries = store(_salted_join_by_column(entries, column_counts))

    members = store(_with_pivots(shared_entries))
    member_keys = broadcast_if_small(
        store(nodes.select(*KEY, "node").join(members, "node", "semi"))
    )
    texts = store(
        join_by_key(select_keyed_text(docs), member_keys)
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    pivot_input = members.limit(0) if wants_all else members
    pivot_edges = store(
        _product(
            _build_pivot_candidates(pivot_input, similarity),
            texts,
            similarity,
            wants_all,
        )
    )
    pivot_matches = pivot_edges.select(
        F.col("right").alias("node"), F.lit(1).alias("settled")
    )
    band = F.col("pivot") * 2 + F.coalesce("settled", F.lit(0))
    bands = members.join(pivot_matches, "node", "left").select(
        "node", band.alias("band")
    )
    candidates = store(
        _build_band_candidates(shared_entries.join(bands, "node"), similarity)
    )
    return pivot_edges.union(_product(candidates, texts, similarity, wants_all))


def _salted_join_by_column(entries: DataFrame, columns: DataFrame) -> DataFrame:
    """Join on ``column``, salting the key by its frequency level to spread skewed keys across tasks."""
    salt_bits = F.least(
        F.greatest(F.shiftright("column", _HASH_BITS) - _UNSALTED_GRADES, F.lit(0)),
        F.lit(16),
    )
    num_salts = F.pow(2, salt_bits).cast("bigint")
    replicated = columns.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        entries.withColumn("salt", F.pmod(F.xxhash64("node"), num_salts))
        .join(replicated, ["column", "salt"])
        .drop("salt")
    )


def _with_pivots(shared_entries: DataFrame) -> DataFrame:
    """Prune nodes by prefix overlap, then assign each a pivot: the best-connected node in its most frequent column."""
    node_stats = shared_entries.groupBy("node", "size", "least_shared").agg(
        F.count("*").alias("shared"),
        F.sum("height").alias("reach"),
        F.max(F.struct("height", "column"))["column"].alias("column"),
    )
    members = node_stats.where(F.col("shared") >= F.col("least_shared"))
    scored_entries = shared_entries.select("node", "column").join(
        members.select("node", "reach"), "node"
    )
    pivots = scored_entries.groupBy("column").agg(
        F.max(F.struct("reach", "node"))["node"].alias("pivot")
    )
    return _salted_join_by_column(members, pivots).select("node", "size", "pivot")


def _build_pivot_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate groups that compare a band's pivot with its nodes, for bands larger than one block."""
    large_bands = (
        members.groupBy("pivot")
        .agg(_blocks(F.lit(True), similarity).alias("blocks"))
        .where("blocks > 1")
    )
    pivots = (
        members.drop("pivot")
        .join(large_bands, F.col("node") == F.col("pivot"))
        .withColumn("is_left", F.lit(True))
    )
    large_band_members = salted_left_join(
        members, large_bands, "pivot", ["node"]
    ).dropna(subset="blocks")
    candidates = large_band_members.withColumn("is_left", F.lit(False)).unionByName(
        pivots
    )
    return candidates.selectExpr(
        "pivot AS meeting", "node", "size", "is_left", "NOT is_left AS is_right"
    )


def _build_band_candidates(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each node with the bands that may contain a match. Odd-numbered bands are already internally connected."""
    column_stats = entries.groupBy("column", F.col("band").alias("other")).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.count("*").alias("nodes"),
    )
    band = F.col("band")
    other_band = F.col("other")
    size = F.col("size")
    needs_comparison = (band != other_band) | ((band % 2 == 0) & (F.col("nodes") > 1))
    size_filter = (100 * size >= similarity.percent * F.col("smallest")) & (
        100 * F.col("largest") >= similarity.percent * size
    )
    pairs = _salted_join_by_column(entries, column_stats).where(
        needs_comparison & size_filter
    )
    overlaps = pairs.groupBy("node", "size", "least_shared", "band", "other").count()
    band_pair = F.struct(
        F.least(band, other_band).alias("left"),
        F.greatest(band, other_band).alias("right"),
    ).alias("meeting")
    side_flags = (band <= other_band).alias("is_left"), (band >= other_band).alias(
        "is_right"
    )
    return overlaps.where(F.col("count") >= F.col("least_shared")).select(
        band_pair, "node", "size", *side_flags
    )


def _blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    """Count the blocks needed for a group's nodes matching ``condition``. Integer sums keep retries deterministic."""
    weight = F.greatest(
        "size", F.lit(similarity.block_shingles // similarity.block_rows)
    )
    return F.least(
        F.ceil(F.sum(F.when(condition, weight)) / similarity.block_shingles),
        F.count_if(condition),
    )


def _product(
    meetings: DataFrame, texts: DataFrame, similarity: SimilarityConfig, wants_all: bool
) -> DataFrame:
    """Return the edges from a tiled product of the left and right nodes in each candidate group (``meeting``).

    When a band is compared with itself, all nodes are on both sides and only the upper triangle of tiles is computed.
    """
    block_counts = (
        _blocks(F.col(f"is_{side}"), similarity).alias(f"{side}_blocks")
        for side in ("left", "right")
    )
    candidates = with_key_totals(meetings, "meeting", ["node"], *block_counts).where(
        "left_blocks > 0 AND right_blocks > 0"
    )
    is_left = F.col("is_left")
    is_right = F.col("is_right")
    num_own_blocks = F.when(is_left, F.col("left_blocks")).otherwise(
        F.col("right_blocks")
    )
    num_other_blocks = F.when(is_left, F.col("right_blocks")).otherwise(
        F.col("left_blocks")
    )
    assignments = candidates.join(texts, "node").withColumn(
        "own", F.pmod(F.xxhash64("node"), num_own_blocks)
    )
    assignments = assignments.withColumn(
        "facing", F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    )

    own_block = F.col("own")
    other_block = F.col("facing")
    on_left = is_left & (~is_right | (own_block <= other_block))
    on_right = is_right & (~is_left | (own_block >= other_block))
    tile_key = F.when(on_left, F.array(own_block, other_block)).otherwise(
        F.array(other_block, own_block)
    )
    member = F.struct(
        "node", on_left.alias("is_left"), on_right.alias("is_right"), "text"
    )
    members = F.sort_array(F.collect_list(member)).alias("members")
    tiles = assignments.groupBy("meeting", tile_key).agg(
        F.sum("size").alias("size"), members
    )
    multiply_fn = partial(_multiply_tiles, similarity=similarity, wants_all=wants_all)
    return tiles.select("size", "members").mapInArrow(
        multiply_fn, "left bigint, right bigint, jaccard double"
    )


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).view(np.int64)


def _find_recurring_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch["text"], _COUNTING_SLICE_BYTES):
            hashes = np.sort(
                ShingleSets.of(pc.unique(batch["text"][chunk]), similarity.words).hashes
            )
            buckets, counts = np.unique(
                _cells(hashes[~run_start_mask(hashes)]), return_counts=True
            )
            yield pa.record_batch(
                {"cell": buckets.astype(np.int32), "times": counts.astype(np.int32)}
            )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    commonness: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit digest and prefix of each shingle set."""
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            sets = ShingleSets.of(batch["text"][chunk], similarity.words)
            digests = [
                (
                    hashlib.sha256(sets.hashes[start:stop]).digest()[:16]
                    if stop > start
                    else None
                )
                for start, stop in pairwise(sets.bounds.tolist())
            ]
            frequency_levels = commonness[_cells(sets.hashes)].astype(np.int64)
            columns = frequency_levels << _HASH_BITS | (
                sets.hashes >> np.uint64(64 - _HASH_BITS)
            ).view(np.int64)
            sort_segments(columns, sets.bounds)
            prefix_sizes = similarity.prefix_size(sets.sizes)
            signature = {
                "size": sets.sizes,
                "digest": pa.array(digests, pa.binary()),
                "least_shared": similarity.least_shared(sets.sizes),
                "prefix": to_list_array(
                    columns[concat_ranges(sets.bounds[:-1], prefix_sizes)],
                    lengths_to_offsets(prefix_sizes),
                ),
            }
            yield pa.record_batch(
                {name: batch[name][chunk] for name in KEY} | signature
            )


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, wants_all: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_weight(
            batch["size"].to_numpy(), similarity.block_shingles
        ):
            tiles = batch["members"][chunk]
            *metadata_cols, texts = tiles.flatten().flatten()
            nodes, is_left, is_right = (
                column.to_numpy(zero_copy_only=False) for column in metadata_cols
            )
            sets = ShingleSets.of(texts, similarity.words)
            edges = []
            for start, stop in pairwise(
                lengths_to_offsets(tiles.value_lengths().to_numpy()).tolist()
            ):
                side_indices = (
                    start + np.flatnonzero(mask[start:stop])
                    for mask in (is_left, is_right)
                )
                left, right, jaccard = _find_tile_edges(sets, *side_indices, similarity)
                selected = (
                    slice(None)
                    if wants_all
                    else spanning_forest(left - start, right - start, stop - start)
                )
                edges.append(
                    (nodes[left[selected]], nodes[right[selected]], jaccard[selected])
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*edges))), ["left", "right", "jaccard"]
            )


def _find_tile_edges(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices of pairs that meet the threshold, with their Jaccard similarity."""
    left_sets = sets.take(left)
    right_sets = sets.take(right)
    overlaps = left_sets.overlaps(right_sets)
    union_sizes = left_sets.sizes[:, None] + right_sets.sizes - overlaps
    matches = np.nonzero(100 * overlaps >= similarity.percent * union_sizes)
    return left[matches[0]], right[matches[1]], overlaps[matches] / union_sizes[matches]
