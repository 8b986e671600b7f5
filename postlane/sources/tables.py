"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Plain Parquet supports neither atomic writes nor upserts. Each write therefore goes to a new directory, called a
*part*, and is then committed by writing a small manifest that lists the table's current parts. Readers never see a
partial write, even on object stores.

A write stores only its own rows; parts are merged by ``compact``, which runs as a separate job. Parts that a reader
may be using are not deleted, and ``unused_folders`` lists the candidates for a retention job. A table supports one
writer at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlane.buckets import BucketSpec
from postlane.folders import HadoopDirectory
from postlane.operators import merge, refusal
from postlane.operators.skew import get_num_shuffle_partitions
from postlane.sources import catalog
from postlane.sources.drafts import (
    Draft,
    write_staged_outputs,
    stage_accepted_and_rejected,
)
from postlane.sources.sinks import AppendSink, KeyedSink, LoadId, Rows
from postlane.sources.versions import Part, Version, VersionLog

_PARTS_PREFIX = "parts/"


class Table(AppendSink):
    """A versioned table that supports appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._log = VersionLog(self._folder)
        self._last_taken_over: str | None = None
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._log.current().number > 0

    def has(self, load_id: LoadId) -> bool:
        return self._log.current().has(load_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later writes do not affect the result."""
        return self._rows(self._existing())

    def create(self, schema: StructType, starting_from: str | None = None) -> None:
        """Create the table if it does not exist, either empty or from existing Parquet data."""
        if not self.exists():
            version = Version(
                parts=[self._adopted(starting_from, schema)] if starting_from else []
            )
            version.add_columns(schema)
            self._commit(version)

    def add_to_catalog(self, name: str) -> None:
        """Register the table by name for all sessions that share the catalog. Later writes update the view."""
        version = self._existing()
        catalog.validate_table_name(self.spark, name, self.path)
        version.catalog_names = sorted({*version.catalog_names, name})
        self._commit(version)

    @contextmanager
    def split(self, rows: DataFrame) -> Iterator[tuple[Draft, DataFrame]]:
        """Stage accepted and rejected rows in one job. Accepted rows can be committed as a part without a rewrite."""
        staging_dir = self._folder.reserve(_PARTS_PREFIX)
        accepted, rejected = stage_accepted_and_rejected(
            rows, self._folder.path_of(staging_dir)
        )
        yield accepted, refusal.get_rejections(rejected.read())
        self._folder.discard(
            self._name_of(rejected)
            if accepted.path == self._last_taken_over
            else staging_dir
        )

    def append(self, rows: Rows, load_id: LoadId) -> None:
        if version := self._lacking(load_id):
            version.add_columns(rows.schema)
            self._add(version, Part(self._store(rows)), [load_id])

    def replace(self, rows: Rows, *load_ids: LoadId) -> None:
        """Overwrite the table with the given rows, which may be derived from the table itself."""
        if version := self._lacking(*load_ids):
            was_bucketed = any(part.buckets for part in version.parts)
            version.columns, version.parts, version.generation = (
                [],
                [],
                version.generation + 1,
            )
            version.add_columns(rows.schema)
            version.orders = [
                order
                for order in version.orders
                if set(order) <= set(rows.schema.names)
            ]
            part = (
                self._in_buckets(rows, version.key)
                if was_bucketed
                else Part(self._store(rows))
            )
            self._add(version, part, load_ids)

    def compact(self, below_bytes: int | None = None) -> None:
        """Merge consecutive parts that are smaller than ``below_bytes``, leaving the others untouched.

        Without a threshold, rewrite the whole table so that reads are a plain scan. Date-partitioned tables are skipped.
        """
        version = self._existing()
        if len(version.parts) < 2 or any(part.day for part in version.parts):
            return
        if below_bytes is None:
            rows = self._rows(version)
            version.parts = [
                (
                    self._in_buckets(rows, version.key)
                    if version.key
                    else Part(self._store(rows))
                )
            ]
        else:
            base_parts = version.parts[:1] if version.key else []
            version.parts = [
                *base_parts,
                *self._small_ones_merged(
                    version, version.parts[len(base_parts) :], below_bytes
                ),
            ]
        version.generation += 1
        self._commit(version)

    def unused_folders(self) -> list[str]:
        """List directories of replaced parts and uncommitted writes, safe to delete once no running job uses them."""
        return [self._folder.path_of(name) for name in self._unused_names()]

    def release_unused(self) -> list[str]:
        """Delete the unused directories written by this instance, and return the rest for a retention job."""
        for name in self._unused_names():
            self._folder.discard(name)
        return self.unused_folders()

    def _unused_names(self) -> list[str]:
        active_dirs = {part.folder for part in self._log.current().parts}
        parent_dirs, candidates = {
            directory.rpartition("/")[0] for directory in active_dirs
        }, []
        for directory in (
            _PARTS_PREFIX + name for name in self._folder.names(_PARTS_PREFIX)
        ):
            candidates += (
                [f"{directory}/{name}" for name in self._folder.names(directory)]
                if directory in parent_dirs
                else [directory]
            )
        return [name for name in candidates if name not in active_dirs]

    def _existing(self) -> Version:
        version = self._log.current()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def _lacking(self, *load_ids: LoadId) -> Version | None:
        """Return the current version, or None if the loads are already committed.

        In that case, refresh the catalog, since the original job may have stopped before updating it.
        """
        version = self._log.current()
        if not version.has(*load_ids):
            return version
        catalog.show(self.spark, self._folder, version)
        return None

    def _commit(self, version: Version) -> None:
        self._log.commit(version)
        catalog.show(self.spark, self._folder, version)

    def _add(self, version: Version, part: Part, load_ids: Iterable[LoadId]) -> None:
        version.parts.append(part)
        version.record(load_ids)
        self._commit(version)
        Draft(
            self.spark, self._folder.path_of(part.folder), version.schema
        ).log_as_stored_in(self.path)

    def _adopted(self, path: str, schema: StructType) -> Part:
        return Part(HadoopDirectory(self.spark, path).path)

    def _store(self, rows: Rows) -> str:
        """Store the rows in a directory under the table and return its relative path."""
        if isinstance(rows, Draft) and rows.path.startswith(
            f"{self.path}/{_PARTS_PREFIX}"
        ):
            self._last_taken_over = rows.path
            return self._name_of(rows)
        part_dir = self._folder.reserve(_PARTS_PREFIX)
        if isinstance(rows, Draft):
            self._folder.move_in(rows.path, part_dir)
        else:
            rows.write.parquet(self._folder.path_of(part_dir))
        return part_dir

    def _in_buckets(self, rows: Rows, key: Sequence[str]) -> Part:
        bucket_spec = BucketSpec(tuple(key), get_num_shuffle_partitions(self.spark))
        part_dir = self._folder.reserve(_PARTS_PREFIX)
        bucket_spec.write(
            bucket_spec.deal(rows.read() if isinstance(rows, Draft) else rows),
            self._folder.path_of(part_dir),
        )
        return Part(part_dir, bucket_spec.count, columns=rows.schema.names)

    def _name_of(self, draft: Draft) -> str:
        return draft.path.removeprefix(f"{self.path}/")

    def _small_ones_merged(
        self, version: Version, parts: Sequence[Part], below_bytes: int
    ) -> Iterator[Part]:
        def get_group_key(part: Part) -> tuple[bool, list[str]]:
            return self._folder.size_of(part.folder) < below_bytes, part.newest_by

        for (is_small, newest_by), group in groupby(parts, get_group_key):
            group_parts = list(group)
            if not is_small or len(group_parts) == 1:
                yield from group_parts
            elif version.key:
                query = merge.latest_changes_sql(
                    "{changes}", version.schema.names, version.key, version.orders
                )
                yield Part(
                    self._store(
                        self.spark.sql(
                            query, changes=self._numbered(version, group_parts)
                        )
                    ),
                    0,
                    newest_by,
                )
            else:
                yield Part(
                    self._store(self._scan(version, group_parts).hint("rebalance"))
                )

    def _scan(self, version: Version, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], version.schema).limit(0)
        return self.spark.read.schema(version.schema).parquet(
            *[self._folder.path_of(part.folder) for part in parts]
        )

    def _numbered(self, version: Version, parts: Sequence[Part]) -> DataFrame:
        """Read parts stored under the table in a single scan, tagging each row with its part's position."""
        part_names = F.split(
            F.lit(",".join(part.folder.split("/")[1] for part in parts)), ","
        )
        part_name = F.regexp_extract(
            "_metadata.file_path", rf"/{_PARTS_PREFIX}(\w+)/(label=\w+/)?[^/]+$", 1
        )
        return self._scan(version, parts).withColumn(
            merge.WRITE_COLUMN, F.array_position(part_names, part_name)
        )

    def _rows(self, version: Version) -> DataFrame:
        """Read all parts of a version. For a keyed table, return only the latest row for each key."""
        if not version.key or len(version.parts) < 2:
            return self._scan(version, version.parts)
        base_part, *change_parts = version.parts
        if base_part.buckets:
            bucket_spec = BucketSpec(tuple(version.key), base_part.buckets)
            base_df = bucket_spec.read(
                self.spark, self._folder.path_of(base_part.folder), version.schema
            )
        else:
            base_df = self._scan(version, [base_part])
        query = version.rows_sql("{base}", "{changes}")
        return self.spark.sql(
            query, base=base_df, changes=self._numbered(version, change_parts)
        )


class KeyedTable(Table, KeyedSink):
    """A merge-on-read table with one row per key.

    The initial rows, whether imported or upserted, are hash-bucketed to form the *base*. Later upserts write only
    the incoming rows, and readers shuffle only those to join them with the base. Pass ``in_buckets=False`` to skip
    bucketing for a table that is written only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("site_index",),
        in_buckets: bool = True,
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._wants_buckets = in_buckets

    def upsert(
        self, rows: Rows, *load_ids: LoadId, newest_by: Sequence[str] = ()
    ) -> None:
        """Upsert the rows, one per key, replacing any existing row with the same key.

        The last write wins, regardless of which job made it, unless the existing row also has the ``newest_by``
        columns and its values are greater. A null key fails the write. Drafts skip this check, since the job that
        staged them has already rejected rows with null keys.
        """
        if not (version := self._lacking(*load_ids)):
            return
        version.add_columns(rows.schema)
        if newest_by and list(newest_by) not in version.orders:
            version.orders.append(list(newest_by))
        rows = self._with_keys_checked(rows) if isinstance(rows, DataFrame) else rows
        is_base = self._wants_buckets and not version.parts
        part = (
            self._in_buckets(rows, self.key)
            if is_base
            else Part(self._store(rows), newest_by=list(newest_by))
        )
        self._add(version, part, load_ids)

    def append(self, rows: Rows, load_id: LoadId) -> None:
        self.upsert(rows, load_id)

    def _with_keys_checked(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                name: F.coalesce(name, F.raise_error(f"the key {name} is null"))
                for name in self.key
            }
        )

    def _adopted(self, path: str, schema: StructType) -> Part:
        if not self._wants_buckets:
            return super()._adopted(path, schema)
        return self._in_buckets(
            self._with_keys_checked(self.spark.read.schema(schema).parquet(path)),
            self.key,
        )

    def _commit(self, version: Version) -> None:
        if version.number and version.key != self.key:
            raise ValueError(
                f"{self.path} is keyed by {version.key}, not by {self.key}"
            )
        version.key = self.key
        super()._commit(version)


class DatePartitionedTable(Table):
    """A table partitioned by ``ingest_date``, whose partitions can be read and overwritten independently."""

    def days(self) -> list[date]:
        return sorted(
            date.fromisoformat(part.day) for part in self._log.current().parts
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        version = self._existing()
        selected_days = {day.isoformat() for day in days}
        return self._scan(
            version, [part for part in version.parts if part.day in selected_days]
        )

    def replace_days(self, rows: DataFrame, days: Iterable[date] | None) -> None:
        """Overwrite only the partitions in ``days`` or present in ``rows``, or the whole table if ``days`` is None."""
        version = self._log.current()
        version.add_columns(rows.schema)
        drafts_by_day = write_staged_outputs(
            rows,
            F.col("ingest_date"),
            self._folder.path_of(self._folder.reserve(_PARTS_PREFIX)),
        )
        overwritten_days = {
            *drafts_by_day,
            *(day.isoformat() for day in (self.days() if days is None else days)),
        }
        version.parts = [
            part for part in version.parts if part.day not in overwritten_days
        ]
        version.parts += [
            Part(self._name_of(draft), day=day) for day, draft in drafts_by_day.items()
        ]
        version.generation += 1
        self._commit(version)
        for day, draft in drafts_by_day.items():
            draft.log_as_stored_in(f"{self.path} for {day}")


class StateTable(Table):
    """Streaming state persisted between micro-batches. It has no other readers, so replaced parts are deleted."""

    def replace(self, rows: Rows, *load_ids: LoadId) -> None:
        previous_parts = self._log.current().parts
        super().replace(rows, *load_ids)
        current_parts = self._log.current().parts
        for part in previous_parts:
            if part not in current_parts:
                self._folder.discard(part.folder)
