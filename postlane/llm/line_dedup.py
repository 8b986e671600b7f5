"""Line-level deduplication that removes boilerplate such as menus, footers and licence notices.

Line hashes are counted in levelled sorted runs, so a corpus can be indexed incrementally. Each batch shuffles only
its own hashes: all runs share one bucket layout and are joined without a shuffle. Only DataFrame functions are used.

Text is split on ``\\n``; null or empty text is treated as one empty line. Lines are normalised by trimming whitespace
and lower-casing ASCII letters, then compared by 128-bit hash. Duplicate documents are counted once.
"""

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlane.buckets import BucketSpec
from postlane.folders import HadoopDirectory
from postlane.functions.binding import let
from postlane.llm.documents import (
    KEY,
    WHITESPACE,
    join_by_key,
    select_keyed_text,
    lower_ascii,
)
from postlane.operators.skew import broadcast_or_salted_join, get_num_shuffle_partitions
from postlane.scratch import materialise, temporary_folder, working_tables

_HASH_COLUMNS = ("high", "low")
_RUN_SCHEMA = StructType(
    [StructField(name, LongType()) for name in (*_HASH_COLUMNS, "documents")]
)


@dataclass(frozen=True)
class SortedRun:
    """A directory of sorted line hashes and their document counts for the listed batches."""

    name: str
    level: int
    batches: list[str]


class LineIndex:
    """An incremental index of the lines that occur in at least ``min_documents`` documents across all batches.

    Each batch is written as a level-0 run, and ``fan_in`` runs at one level are compacted into one run at the next.
    Each hash is therefore rewritten once per level, and a batch is joined against a logarithmic number of runs. The
    manifest of active runs is written last, so an interrupted job leaves the index unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_documents: int = 10, fan_in: int = 3
    ) -> None:
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1 and fan_in at least 2")
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._min_documents = min_documents
        self._fan_in = fan_in
        manifest_files = self._folder.names("notes")
        manifest = (
            json.loads(self._folder.read_note(f"notes/{manifest_files[-1]}"))
            if manifest_files
            else {}
        )
        if manifest.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"{path} counts up to {manifest['min_documents']} documents, not {min_documents}"
            )
        self._version = len(manifest_files)
        self._buckets = BucketSpec(
            _HASH_COLUMNS, manifest.get("buckets", get_num_shuffle_partitions(spark))
        )
        self.runs = [SortedRun(**run) for run in manifest.get("runs", [])]

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Add the ``hash_lines`` output for new documents. A batch ID that is already indexed is not counted again."""
        if not any(batch_id in run.batches for run in self.runs):
            self._replace([], self.undecided(lines), level=0, batches=[batch_id])
        self._compact()

    def undecided(self, lines: DataFrame) -> DataFrame:
        """Count ``documents`` per hash in a batch, excluding hashes that already meet the threshold in a single run."""
        counts = (
            lines.select(*_HASH_COLUMNS, *KEY)
            .distinct()
            .groupBy(*_HASH_COLUMNS)
            .agg(F.count("*").alias("documents"))
        )
        pending_counts = self._buckets.deal(counts)
        for run in self.runs:
            common_hashes = self._read(run).where(
                F.col("documents") >= self._min_documents
            )
            pending_counts = pending_counts.join(
                common_hashes.hint("merge"), list(_HASH_COLUMNS), "anti"
            )
        return pending_counts

    def common(self) -> DataFrame:
        """Return the hashes that occur in at least ``min_documents`` documents."""
        return (
            self._merged(self.runs)
            .where(F.col("documents") >= self._min_documents)
            .select(*_HASH_COLUMNS)
        )

    def _compact(self) -> None:
        level = 0
        while any(run.level >= level for run in self.runs):
            runs = [run for run in self.runs if run.level == level]
            level += 1
            if len(runs) >= self._fan_in:
                self._replace(
                    runs,
                    self._merged(runs),
                    level,
                    [batch_id for run in runs for batch_id in run.batches],
                )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        counts = (
            reduce(DataFrame.union, map(self._read, runs))
            if runs
            else self._spark.createDataFrame([], _RUN_SCHEMA)
        )
        return counts.groupBy(*_HASH_COLUMNS).agg(F.sum("documents").alias("documents"))

    def _read(self, run: SortedRun) -> DataFrame:
        return self._buckets.read(
            self._spark, self._folder.path_of(run.name), _RUN_SCHEMA
        )

    def _replace(
        self,
        old_runs: list[SortedRun],
        counts: DataFrame,
        level: int,
        batches: list[str],
    ) -> None:
        new_run = SortedRun(self._folder.reserve("run-"), level, batches)
        self._buckets.write(counts, self._folder.path_of(new_run.name))
        runs = [*(run for run in self.runs if run not in old_runs), new_run]
        manifest = {
            "min_documents": self._min_documents,
            "buckets": self._buckets.count,
            "runs": list(map(asdict, runs)),
        }
        self._folder.write_note(
            f"notes/{self._version:012d}.json", json.dumps(manifest)
        )
        self.runs, self._version = runs, self._version + 1
        for run in old_runs:
            self._folder.discard(run.name)


def hash_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return the document key, zero-based index (``place``) and hash of each line.

    Lines shorter than ``min_length`` characters after trimming are skipped.
    """
    lines = select_keyed_text(docs).select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    trimmed_lines = lines.select(
        *KEY, "place", F.btrim("line", F.lit(WHITESPACE)).alias("key")
    )
    line_hash = let(
        lower_ascii(F.col("key")),
        lambda key: F.struct(
            F.xxhash64(key).alias("high"), F.xxhash64(F.lit("low"), key).alias("low")
        ),
    )
    return trimmed_lines.where(F.length("key") >= min_length).select(
        *KEY, "place", F.inline(F.array(line_hash))
    )


def drop_lines(
    docs: DataFrame, lines: DataFrame, common_hashes: DataFrame
) -> DataFrame:
    """Remove lines whose hash is in ``common_hashes``, given the materialised ``hash_lines`` output for ``docs``.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_dropped`` for every row. Most documents
    lose at least one line, so the dropped positions are never broadcast and the text is shuffled once for the join.
    """
    with working_tables() as store:
        common_flags = store(
            common_hashes.select(
                F.struct(*_HASH_COLUMNS).alias("hash"), F.lit(True).alias("is_common")
            )
        )
        flagged = broadcast_or_salted_join(
            lines.withColumn("hash", F.struct(*_HASH_COLUMNS)),
            common_flags,
            "hash",
            [*KEY, "place"],
        )
        dropped = materialise(
            flagged.where("is_common")
            .groupBy(*KEY)
            .agg(F.collect_set("place").alias("places"))
        )
    dropped_positions = F.coalesce("places", F.array().cast("array<int>"))

    def rebuild_text(all_lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_positions
        )
        return F.struct(
            F.concat_ws(
                "\n", F.transform(retained_positions, lambda pos: all_lines[pos])
            ).alias("text"),
            F.size(all_lines).cast("bigint").alias("n_lines"),
            F.size(dropped_positions).cast("bigint").alias("n_dropped"),
        )

    # Force a shuffle hash join: the positions compress so well that Spark's file-based size estimate would let it
    # broadcast a table twenty times the broadcast threshold.
    joined = join_by_key(select_keyed_text(docs), dropped.hint("shuffle_hash"), "left")
    return joined.select(
        "doc_id", F.inline(F.array(let(F.split("text", "\n"), rebuild_text)))
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1, batches: int = 4
) -> DataFrame:
    """Build a temporary ``LineIndex`` over the corpus in ``batches`` batches and return the ``drop_lines`` result.

    Every occurrence of a common line is removed, including the first. The result does not depend on ``batches``.
    """
    spark = docs.sparkSession
    with working_tables() as store, temporary_folder(spark) as path:
        lines = store(hash_lines(docs, min_length))
        index = LineIndex(spark, path, min_documents)
        for batch_id in range(batches):
            index.add(
                str(batch_id),
                lines.where(F.pmod(F.xxhash64(*KEY), F.lit(batches)) == batch_id),
            )
        return drop_lines(docs, lines, index.common())
