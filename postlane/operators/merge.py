"""Upserts: resolve the current row for each key after a series of writes, each with at most one row per key.

All writers share one precedence rule. An incoming row replaces the existing row, unless both use the same *ordering*
and the existing row sorts later. An ordering is a list of columns, such as a message's timestamp and offset, and a
row uses the first ordering whose leading column is non-null. A late-arriving message thus never overwrites a newer
one, while a daily load or a source refresh overwrites any row and is overwritten by the next message.

The rule is expressed in SQL so that catalog views can also apply it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

# Column holding the write sequence number, which increases from oldest to newest.
WRITE_COLUMN = "_write"

Orderings = Sequence[Sequence[str]]


@dataclass(frozen=True)
class BaseRelation:
    """A SQL relation of existing rows. ``filled`` lists columns that may be non-null; bucketing avoids a shuffle."""

    relation: str
    filled: Sequence[str]
    buckets: int


def upsert(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the ``changes`` of a single write into ``stored``, replacing rows with a matching key."""
    return changes.unionByName(
        stored.join(changes, list(key), "anti"), allowMissingColumns=True
    )


def latest_changes_sql(
    changes: str, columns: Sequence[str], key: Sequence[str], orderings: Orderings
) -> str:
    """Build SQL that selects the winning row per key from a relation that includes ``WRITE_COLUMN``."""
    return f"SELECT {_column_list_sql(columns)} FROM ({_winning_rows_sql(changes, key, orderings)})"


def upsert_sql(
    base: BaseRelation,
    changes: str,
    columns: Sequence[str],
    key: Sequence[str],
    orderings: Orderings,
) -> str:
    """Build SQL that selects the result of upserting ``changes`` into ``base``."""
    if base.buckets:
        changes = f"(SELECT /*+ REPARTITION({base.buckets}, {_column_list_sql(key)}) */ * FROM {changes})"
    latest_changes = f"({_winning_rows_sql(changes, key, orderings)})"
    join_condition = " AND ".join(f"old.`{name}` = new.`{name}`" for name in key)
    is_stale = " OR ".join(
        f"{_ordering_index_sql(orderings, 'old.')} = {index} AND new._order = {index} "
        f"AND struct({_column_list_sql(ordering, 'old.')}) > struct({_column_list_sql(ordering, 'new.')})"
        for index, ordering in enumerate(orderings)
        if ordering[0] in base.filled
    )
    if is_stale:
        new_rows = f"{latest_changes} new ANTI JOIN {base.relation} old ON {join_condition} AND ({is_stale})"
        old_rows = f"{base.relation} old ANTI JOIN {latest_changes} new ON {join_condition} AND NOT ({is_stale})"
    else:
        new_rows = latest_changes
        old_rows = f"{base.relation} old ANTI JOIN {changes} new ON {join_condition}"
    return f"SELECT {_column_list_sql(columns)} FROM {new_rows} UNION ALL SELECT {_column_list_sql(columns)} FROM {old_rows}"


def _winning_rows_sql(changes: str, key: Sequence[str], orderings: Orderings) -> str:
    """Build SQL that selects the winning row per key, with the index of its ordering as ``_order``.

    ``_order`` is -1 if the row has no ordering or the key's changes use different orderings. ``_turn`` numbers
    a key's runs of consecutive writes with the same ordering. A key has one row per write, so windows stay small.
    """
    window_prefix = f"PARTITION BY {_column_list_sql(key)} ORDER BY"
    newest_first = ", ".join(
        f"`{name}` DESC" for name in ["_turn", *chain(*orderings), WRITE_COLUMN]
    )
    ordering_index = _ordering_index_sql(orderings)
    ordering_changed = (
        f"{ordering_index} <> lag({ordering_index}) OVER ({window_prefix} {WRITE_COLUMN})"
        if orderings
        else "false"
    )
    run_id = (
        f"count_if(_is_switch) OVER ({window_prefix} {WRITE_COLUMN})"
        if orderings
        else "0"
    )
    return f"""
        SELECT *, IF(_turn = 0, {ordering_index}, -1) AS _order FROM (
            SELECT *, row_number() OVER ({window_prefix} {newest_first}) AS _rank
            FROM (SELECT *, {run_id} AS _turn FROM (SELECT *, {ordering_changed} AS _is_switch FROM {changes}))
        ) WHERE _rank = 1"""


def _ordering_index_sql(orderings: Orderings, prefix: str = "") -> str:
    cases = " ".join(
        f"WHEN {prefix}`{ordering[0]}` IS NOT NULL THEN {index}"
        for index, ordering in enumerate(orderings)
    )
    return f"CASE {cases} ELSE -1 END" if orderings else "-1"


def _column_list_sql(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}`{name}`" for name in names)
