"""Interfaces for the sinks that jobs write to."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.operators import refusal
from postlane.scratch import temporary_folder
from postlane.sources.drafts import Draft, stage_accepted_and_rejected


@dataclass(frozen=True)
class LoadId:
    """An idempotency key that lets a sink distinguish a replayed write from a new one.

    Each writer, such as a stream or a named batch run, numbers its loads in increasing order.
    """

    writer: str
    number: int = 0


# Sink input: any DataFrame, or a draft returned by the same sink's ``split``.
Rows = DataFrame | Draft


class Sink:
    @contextmanager
    def split(self, rows: DataFrame) -> Iterator[tuple[Rows, DataFrame]]:
        """Materialize rows with a ``refusal`` column once, and yield the accepted rows and the rejection records.

        Both are valid only inside the ``with`` block, so write the accepted rows to this sink before it exits.
        """
        with temporary_folder(rows.sparkSession) as path:
            accepted, rejected = stage_accepted_and_rejected(rows, path)
            yield accepted.read(), refusal.get_rejections(rejected.read())


class AppendSink(Sink, ABC):
    @abstractmethod
    def append(self, rows: Rows, load_id: LoadId) -> None:
        """Append the rows atomically, skipping the write if this load is already committed."""


class KeyedSink(Sink, ABC):
    @abstractmethod
    def upsert(
        self, rows: Rows, *load_ids: LoadId, newest_by: Sequence[str] = ()
    ) -> None:
        """Upsert the rows, one per key, replacing any existing row with the same key.

        With ``newest_by``, an existing row is kept if it also has those columns and its values are greater.
        """

    @abstractmethod
    def has(self, load_id: LoadId) -> bool:
        """Return whether the load is known to be committed."""


@dataclass(frozen=True)
class WriterTaggedSink(KeyedSink):
    """A wrapper for a keyed table shared by several jobs. Tags each row with the job name in a ``writer`` column."""

    table: KeyedSink
    writer: str

    def split(self, rows: DataFrame) -> AbstractContextManager[tuple[Rows, DataFrame]]:
        return self.table.split(self._signed(rows))

    def upsert(
        self, rows: Rows, *load_ids: LoadId, newest_by: Sequence[str] = ()
    ) -> None:
        self.table.upsert(
            rows if isinstance(rows, Draft) else self._signed(rows),
            *load_ids,
            newest_by=newest_by
        )

    def has(self, load_id: LoadId) -> bool:
        return self.table.has(load_id)

    def _signed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("writer", F.lit(self.writer))
