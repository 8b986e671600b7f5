"""Versioned table metadata that tracks a table's Parquet directories and committed loads."""

import json
import secrets
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructType

from postlane.folders import HadoopDirectory
from postlane.operators.merge import BaseRelation, upsert_sql
from postlane.sources.sinks import LoadId


@dataclass
class Part:
    """A Parquet directory, identified by an absolute path or a path relative to the table."""

    folder: str
    # Number of buckets on the table key, or 0 if the part is not bucketed.
    buckets: int = 0
    # Ordering columns of the upsert that wrote this part, if any.
    newest_by: list[str] = field(default_factory=list)
    # Column names at write time, if the part is bucketed.
    columns: list[str] = field(default_factory=list)
    day: str | None = None


@dataclass
class Version:
    """A snapshot of table metadata. Version 0 means the table does not exist yet."""

    number: int = 0
    columns: list[dict] = field(default_factory=list)
    parts: list[Part] = field(default_factory=list)
    # Last committed load number for each writer.
    loads: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    # The lists of ordering columns used by upserts so far.
    orders: list[list[str]] = field(default_factory=list)
    catalog_names: list[str] = field(default_factory=list)
    table_id: str = field(default_factory=lambda: secrets.token_hex(4))
    # Incremented whenever columns are added or parts are replaced.
    generation: int = 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.columns})

    def add_columns(self, schema: StructType) -> None:
        existing_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        self.generation += not existing_types.keys() >= set(schema.names)
        for column in schema:
            incoming_type = column.dataType.simpleString()
            if column.name not in existing_types:
                self.columns.append(column.jsonValue())
            elif existing_types[column.name] != incoming_type:
                raise TypeError(
                    f"{column.name} is stored as {existing_types[column.name]}, not as {incoming_type}"
                )

    def rows_sql(self, base: str, changes: str) -> str:
        """Build the query for a keyed table's rows from SQL relations for its first part and its later parts."""
        base_relation = BaseRelation(
            base, self.parts[0].columns or self.schema.names, self.parts[0].buckets
        )
        return upsert_sql(
            base_relation, changes, self.schema.names, self.key, self.orders
        )

    def has(self, *load_ids: LoadId) -> bool:
        """Return whether all given loads are committed, or False if none are given."""
        return bool(load_ids) and all(
            self.loads.get(load_id.writer, -1) >= load_id.number for load_id in load_ids
        )

    def record(self, load_ids: Iterable[LoadId]) -> None:
        self.loads.update((load_id.writer, load_id.number) for load_id in load_ids)


class VersionLog:
    """A table's commit log, stored as consecutively numbered JSON files. The highest is the current version."""

    def __init__(self, folder: HadoopDirectory) -> None:
        self._folder = folder
        self._latest = 0

    def current(self) -> Version:
        # Streams add a version file per micro-batch, so find the latest by exponential search instead of listing.
        step = 1
        while step:
            if self._folder.has(_version_file_name(self._latest + step)):
                self._latest, step = self._latest + step, step * 2
            else:
                step //= 2
        if not self._latest:
            return Version()
        metadata = json.loads(self._folder.read_note(_version_file_name(self._latest)))
        return Version(
            **metadata | {"parts": [Part(**part) for part in metadata["parts"]]}
        )

    def commit(self, version: Version) -> None:
        """Commit the version under the next number. Fail if another writer has already committed that number."""
        version.number += 1
        self._folder.write_note(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._latest = version.number


def _version_file_name(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"
