"""Table changes applied by a commit, and a change feed of the affected rows."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from rollbook.operators.compare import DELETED, INSERTED, diff_rows
from rollbook.operators.frames import conform_to_schema, union_all
from rollbook.operators.joins import lookup_join, narrowed, sparse_lookup_join
from rollbook.schema import PRIMARY_KEYS, RANGE_COLUMNS, STORED_TABLES, Tables
from rollbook.scratch import materialize


class TableDelta(NamedTuple):
    """Rows removed from and added to a table. A row that appears unchanged in both cancels out.

    ``by_id`` guarantees that ``removed`` contains every stored row for each of its range-partitioning ids, and that
    ``added`` contains no other ids. The store then rewrites only the ranges containing those ids.
    """

    removed: DataFrame
    added: DataFrame
    by_id: bool = False


@dataclass(frozen=True)
class Change:
    """The operations in one commit, keyed by table name.

    ``delete`` removes stored rows that match one of its rows on all of its columns. ``update`` replaces stored rows by
    primary key. ``append`` inserts rows, whose ``new_ids`` may be known in advance.

    Alternatively, ``replace`` provides a table's full new contents, and ``edits`` the delta from its current contents.
    ``notes`` are small JSON values that record job progress. ``checks`` run while the tables are being written and
    abort the commit by raising. ``staged`` holds additional tables already written for this commit by ``Store.stage``.
    """

    delete: Tables = field(default_factory=dict)
    update: Tables = field(default_factory=dict)
    append: Tables = field(default_factory=dict)
    new_ids: Mapping[str, range] = field(default_factory=dict)
    replace: Tables = field(default_factory=dict)
    edits: Mapping[str, TableDelta] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    checks: Sequence[Callable[[], None]] = ()
    staged: Mapping[str, Any] = field(default_factory=dict)

    def __or__(self, other: Change) -> Change:
        """Merge two changes into a single commit."""
        merged = {
            attr: {**value, **getattr(other, attr)}
            for attr, value in vars(self).items()
            if attr != "checks"
        }
        return Change(**merged, checks=[*self.checks, *other.checks])

    @property
    def table_names(self) -> list[str]:
        return list({**self.replace, **self.delete, **self.update, **self.append})

    def edits_by_id(self, table_name: str) -> bool:
        """Return whether a table replacement can be applied incrementally by replacing the rows for specific ids."""
        return table_name in self.edits and self.edits[table_name].by_id

    def outgoing_keys(self, table_name: str) -> DataFrame | None:
        """Return the keys of rows that are deleted, updated or edited by id, or None if no such operation applies."""
        if self.edits_by_id(table_name):
            return (
                self.edits[table_name]
                .removed.select(RANGE_COLUMNS[table_name])
                .distinct()
            )
        keys = [self.delete[table_name]] if table_name in self.delete else []
        keys += (
            [self.update[table_name].select(*PRIMARY_KEYS[table_name])]
            if table_name in self.update
            else []
        )
        return union_all(keys) if keys else None

    def revised(self, table_name: str, stored: DataFrame) -> DataFrame:
        """Apply the deletes, updates and edits by id to a table's ``stored`` rows."""
        keys = self.outgoing_keys(table_name)
        retained = (
            stored
            if keys is None
            else sparse_lookup_join(stored, keys, keys.columns, "anti")
        )
        incoming = (
            self.edits[table_name].added
            if self.edits_by_id(table_name)
            else self.update.get(table_name)
        )
        return (
            retained
            if incoming is None
            else retained.union(conform_to_schema(incoming, stored.schema))
        )

    def applied_to(self, tables: Tables) -> Tables:
        """Return the tables as they would be after this change."""
        result = ChainMap(dict(self.replace), tables)
        for name in {**self.delete, **self.update}:
            result[name] = self.revised(name, result[name])
        for name, df in self.append.items():
            result[name] = (
                result[name].union(conform_to_schema(df, result[name].schema))
                if name in result
                else df
            )
        return result

    def edit(self, table_name: str, stored: DataFrame) -> TableDelta:
        """Return the delta against a table's ``stored`` rows. A replacement without ``edits`` replaces every row."""
        if table_name in self.replace:
            return self.edits.get(
                table_name, TableDelta(stored, self.replace[table_name])
            )
        keys = self.outgoing_keys(table_name)
        empty_df = stored.limit(0)
        removed = (
            empty_df
            if keys is None
            else lookup_join(narrowed(stored, keys), keys, keys.columns, "semi")
        )
        added = [
            conform_to_schema(op[table_name], stored.schema)
            for op in (self.update, self.append)
            if table_name in op
        ]
        return TableDelta(removed, union_all([empty_df, *added]))


class ChangeFeed:
    """Captures the rows removed from and added to the stored tables, without a full table diff.

    Captured rows belong to the ``scratch_scope`` in which the feed was created, so they outlive the jobs it tracks.
    """

    def __init__(self) -> None:
        self._own_scope = copy_context()
        self._recorded: dict[str, list[DataFrame]] = defaultdict(list)

    def record(self, change: Change, tables: Tables) -> None:
        for name in change.table_names:
            if name in STORED_TABLES and name in tables:
                signed_rows = union_all(
                    conform_to_schema(df, tables[name].schema).select(
                        struct("*").alias("row"), lit(sign).alias("sign")
                    )
                    for df, sign in zip(change.edit(name, tables[name]), (-1, 1))
                )
                self._recorded[name].append(
                    self._own_scope.copy().run(materialize, signed_rows)
                )

    def differences(self) -> dict[str, DataFrame]:
        """Return each table's net changes so far, with columns ``change``, ``old``, ``new`` and ``copies``."""
        return {
            name: _compute_net_changes(union_all(deltas), PRIMARY_KEYS.get(name))
            for name, deltas in self._recorded.items()
        }


def _compute_net_changes(
    signed_rows: DataFrame, primary_key: Sequence[str] | None
) -> DataFrame:
    net_counts = signed_rows.groupBy("row").agg(F.sum("sign").alias("gain"))
    if primary_key:
        return diff_rows(
            net_counts.where("gain < 0").select("row.*"),
            net_counts.where("gain > 0").select("row.*"),
            primary_key,
        )
    return net_counts.where("gain <> 0").selectExpr(
        f"IF(gain < 0, '{DELETED}', '{INSERTED}') AS change",
        "IF(gain < 0, row, NULL) AS old",
        "IF(gain > 0, row, NULL) AS new",
        "abs(gain) AS copies",
    )
