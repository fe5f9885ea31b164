"""A Parquet table that supports upserts and exposes the latest row per key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.folders import Location
from panelcast.operators.frames import add_columns, get_latest_records, union_by_name
from panelcast.sources.commits import CommitLog, LoadId
from panelcast.sources.tables import enforce_schema, to_ddl


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts write deltas, and reads merge them with the base. Keys must not be null.

    Compaction runs once ``max_changes`` deltas have accumulated, which keeps reads cheap. The base is rewritten
    only when the deltas reach half its size.
    """

    folder: Location
    schema: dict[str, str]
    keys: tuple[str, ...]
    max_changes: int = 8

    @property
    def commits(self) -> CommitLog:
        return CommitLog(self.folder)

    def read(self, only: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been committed.

        ``only`` filters rows before any shuffle. It must keep either all versions of a key or none.
        """
        return self._overlay(
            [only(self._read([folder])) for folder in self.commits.folders()]
        )

    def upsert(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key, in one commit. Skip loads already applied."""
        if load_id and self.commits.has_applied(load_id):
            return
        with self.commits.new_folder(load_id) as folder:
            enforce_schema(df, self.schema, "The upsert").write.parquet(folder.path)
        if len(self.commits.folders()) > self.max_changes:
            self.compact()

    def compact(self) -> None:
        folders_to_compact = self.commits.worth_merging()
        with self.commits.new_folder(replace=folders_to_compact) as folder:
            self._overlay(
                [self._read([source]) for source in folders_to_compact]
            ).write.parquet(folder.path)

    def _overlay(self, dfs: list[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = dfs or [self._read([])]
        if not delta_dfs:
            return base_df
        changes_df = union_by_name(
            add_columns(df, {"_age": str(version)})
            for version, df in enumerate(delta_dfs)
        )
        unchanged_df = base_df.join(changes_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(
            get_latest_records(changes_df, self.keys, ("_age",)).drop("_age")
        ).selectExpr(*self.schema)

    def _read(self, folders: list[Location]) -> DataFrame:
        return self.folder.spark.read.schema(to_ddl(self.schema)).parquet(
            *(folder.path for folder in folders)
        )
