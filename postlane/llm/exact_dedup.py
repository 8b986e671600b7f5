"""Exact deduplication by deterministic block labelling, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer ID. Adjacent IDs
are then paired and labelled in the same way, until each text is reduced to a single ID. Equality is decided by
comparing bytes and never by a hash, so two different texts cannot collide. The texts are shuffled once.

Texts are compared after ASCII lower-casing; null is treated as empty.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlane.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    concat_ranges,
    split_by_bytes,
)
from postlane.llm.documents import KEY, deduplicate_by_verdict, select_keyed_text
from postlane.operators.skew import with_key_totals
from postlane.scratch import Materialiser, materialise, working_tables

BLOCK_BYTES = 2048

# Block metadata: the document's key, row count and block count, and the block's index within the document.
_BLOCK_ORIGIN_SCHEMA = (
    "doc_id bigint, variant bigint, repeats bigint, blocks bigint, place bigint"
)
# Number of low bits of a block ID that hold its rank within the partition. The high bits hold the partition ID.
_RANK_BITS = 36


def find_exact_duplicate_groups(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document with its ``KEY``, its row count in ``repeats``, and its duplicate group.

    In each group the document with the largest ID is marked ``kept``, and ``keep_id`` is that ID; null IDs sort first.
    ``group_size`` is the number of rows in the group, including repeats.
    """
    with working_tables() as checkpoint:
        content_ids = checkpoint(_compute_content_ids(docs, block_bytes, checkpoint))
        aggs = F.max(F.struct(*KEY)).alias("keeper"), F.sum("repeats").alias(
            "group_size"
        )
        groups = with_key_totals(content_ids, "identity", KEY, *aggs)
        keep_id = F.col("keeper.doc_id").alias("keep_id")
        is_kept = (F.struct(*KEY) == F.col("keeper")).alias("kept")
        return materialise(
            groups.select(*KEY, "repeats", keep_id, "group_size", is_kept)
        )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_exact_duplicate_groups``."""
    return deduplicate_by_verdict(docs, find_exact_duplicate_groups(docs, block_bytes))


def _compute_content_ids(
    docs: DataFrame, block_bytes: int, checkpoint: Materialiser
) -> DataFrame:
    """Compute each document's ``identity``: the level at which it is reduced to one block ID, and that ID."""
    blocks = select_keyed_text(docs).mapInArrow(
        partial(_split_into_blocks, block_bytes=block_bytes),
        f"{_BLOCK_ORIGIN_SCHEMA}, block binary",
    )
    levels = [_assign_block_ids(blocks, checkpoint)]
    max_blocks = levels[0].agg(F.max("blocks")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_block_ids(
                _pair_adjacent_ids(levels[-1].where(F.col("blocks") > 1)), checkpoint
            )
        )
    content_ids_by_level = (
        block_ids.where(F.col("blocks") == 1).withColumn(
            "identity", F.struct(F.lit(level).alias("level"), "name")
        )
        for level, block_ids in enumerate(levels)
    )
    return (
        reduce(DataFrame.unionByName, content_ids_by_level)
        .groupBy(*KEY, "identity")
        .agg(F.sum("repeats").alias("repeats"))
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into a new block. A trailing unpaired ID forms its own block."""
    is_left = F.col("place") % 2 == 0
    parent_cols = F.shiftright(F.col("blocks") + 1, 1).alias("blocks"), F.shiftright(
        "place", 1
    ).alias("place")
    id_pair = F.concat_ws(
        ",",
        F.min(F.when(is_left, F.col("name"))),
        F.min(F.when(~is_left, F.col("name"))),
    )
    return block_ids.groupBy(*KEY, *parent_cols).agg(
        F.sum(F.when(is_left, F.col("repeats"))).alias("repeats"),
        id_pair.cast("binary").alias("block"),
    )


def _assign_block_ids(blocks: DataFrame, checkpoint: Materialiser) -> DataFrame:
    """Replace each ``block`` with an ID in ``name``. Two blocks share an ID if and only if they are equal.

    Sorting by hash first keeps the range partition bounds small. Copies of a frequent block are split across
    partitions and get a different ID in each. Such blocks only occur at partition boundaries, so the size of the
    mapping that reconciles their IDs is bounded by the number of partitions.
    """
    metadata_cols = [*KEY, "repeats", "blocks", "place"]
    hashed = blocks.select(*metadata_cols, F.xxhash64("block").alias("hash"), "block")
    sorted_blocks = hashed.repartitionByRange(
        "hash", "doc_id", "place"
    ).sortWithinPartitions("hash", "block")
    block_ids = checkpoint(
        sorted_blocks.mapInArrow(
            _number_sorted_blocks, f"{_BLOCK_ORIGIN_SCHEMA}, name bigint, block binary"
        )
    )
    boundary_blocks = block_ids.where(F.col("block").isNotNull())
    id_mapping = boundary_blocks.select(
        "name", F.min("name").over(Window.partitionBy("block")).alias("united")
    )
    joined = block_ids.where(F.col("place").isNotNull()).join(
        F.broadcast(id_mapping), "name", "left"
    )
    return joined.select(*metadata_cols, F.coalesce("united", "name").alias("name"))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each document into blocks. Repeated rows within a slice are collapsed into a count to avoid skew."""
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            rows = pa.table(batch[chunk].select(KEY)).append_column(
                "row", [np.arange(chunk.start, chunk.stop)]
            )
            distinct = rows.group_by(KEY, use_threads=False).aggregate(
                [("row", "min"), ("row", "count")]
            )
            docs, repeats = (
                batch.take(distinct["row_min"].to_numpy()),
                distinct["row_count"].to_numpy(),
            )
            data, offsets = to_byte_buffer(pc.ascii_lower(docs["text"]))
            block_counts = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
            doc_idx, block_idx = np.repeat(
                np.arange(len(docs)), block_counts
            ), concat_ranges(0, block_counts)
            metadata = {name: docs[name].take(doc_idx) for name in KEY}
            metadata |= {
                "repeats": repeats[doc_idx],
                "blocks": block_counts[doc_idx],
                "place": block_idx,
            }
            block_offsets = np.append(
                offsets[doc_idx] + block_idx * block_bytes, len(data)
            )
            yield pa.record_batch(
                metadata | {"block": from_byte_buffer(data, block_offsets)}
            )


def _number_sorted_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign IDs to a partition's sorted blocks.

    The blocks with the partition's first and last hash are also emitted at the end, as rows with a null ``place``.
    """
    last_id = TaskContext.get().partitionId() << _RANK_BITS
    last_block = None
    boundary_blocks: dict[int, dict[int, bytes]] = {}
    for batch in filter(len, batches):
        blocks, hashes = batch["block"], batch["hash"].to_numpy()
        differs = pc.not_equal(blocks[1:], blocks[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(blocks[0].as_py() != last_block, differs)
        block_ids = last_id + np.cumsum(is_new)
        last_id = block_ids[-1]
        last_block = blocks[-1].as_py()
        boundary_blocks = {
            h: boundary_blocks.get(h, {})
            for h in (min(boundary_blocks, default=hashes[0]), hashes[-1])
        }
        for row in np.flatnonzero(is_new & np.isin(hashes, list(boundary_blocks))):
            boundary_blocks[hashes[row]][int(block_ids[row])] = blocks[row].as_py()
        output = batch.drop_columns(["hash", "block"]).append_column(
            "name", pa.array(block_ids)
        )
        output = output.append_column("block", pa.nulls(len(batch), pa.binary()))
        schema = pa.schema([field.with_nullable(True) for field in output.schema])
        yield output.cast(schema)
    if boundary_blocks:
        rows = [
            {"name": block_id, "block": block}
            for by_id in boundary_blocks.values()
            for block_id, block in by_id.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)
