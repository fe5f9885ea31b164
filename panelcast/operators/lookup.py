"""Skew-tolerant left joins from a large table to a lookup table of any size with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StringType

from panelcast.limits import MAX_BROADCAST_BYTES
from panelcast.operators.frames import add_columns, aggregate
from panelcast.workspace import checkpoint, checkpoint_with_metrics

_ROW_OVERHEAD_BYTES = 48
_HOT_KEYS = 1024
_MAX_SALTS = 1024


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per join key. Its size is estimated once and reused across joins."""

    table: DataFrame
    keys: tuple[str, ...]
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint a table of scalar columns and estimate its size in the same pass."""
        size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(table.columns))] + [
            f"coalesce(octet_length(`{column.name}`), 0)"
            for column in table.schema
            if isinstance(column.dataType, StringType)
        ]
        table, metrics = checkpoint_with_metrics(
            table, size=f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        )
        return cls(
            table,
            tuple(keys),
            metrics["size"] <= MAX_BROADCAST_BYTES.of(table.sparkSession),
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table onto ``df`` using null-safe key equality.

        The table is broadcast if it fits. Otherwise both sides are shuffled, with hot keys salted. Hot keys cannot
        be detected in a stream, so streaming joins are unsalted and the micro-batch size bounds each task.
        """
        if self.fits_broadcast or df.isStreaming:
            return left_join(df, self.table, self.keys, broadcast=self.fits_broadcast)
        return self._salted_join(df)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Semi join ``df`` to the lookup table, broadcasting it if it fits to avoid a shuffle. Null keys never match."""
        return df.join(
            F.broadcast(self.table) if self.fits_broadcast else self.table,
            list(self.keys),
            "left_semi",
        )

    def _salted_join(self, df: DataFrame) -> DataFrame:
        num_salts = min(_MAX_SALTS, df.sparkSession.sparkContext.defaultParallelism)
        # A random salt distributes even identical rows; checkpointing keeps it stable across task retries.
        df = checkpoint(add_columns(df, {"_drawn": f"int(rand() * {num_salts})"}))
        top_keys = (
            aggregate(df, self.keys, {"_hot": "count(*)"})
            .orderBy(desc("_hot"))
            .limit(_HOT_KEYS)
        )
        hot_keys = checkpoint(top_keys.filter(f"_hot > {num_salts}"))
        salted_df = add_columns(
            left_join(df, hot_keys, self.keys, broadcast=True),
            {"_salt": "nvl2(_hot, _drawn, 0)"},
        )
        replicated_lookup = add_columns(
            left_join(self.table, hot_keys, self.keys, broadcast=True),
            {"_salt": f"explode(sequence(0, nvl2(_hot, {num_salts - 1}, 0)))"},
        )
        return left_join(
            salted_df.drop("_hot", "_drawn"),
            replicated_lookup.drop("_hot"),
            (*self.keys, "_salt"),
        ).drop("_salt")


def join_lookup(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a single-use lookup table; see :meth:`LookupTable.attach_to`."""
    return LookupTable.of(table, keys).attach_to(df)


def left_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], broadcast: bool = False
) -> DataFrame:
    """Perform a null-safe left equi-join. Set ``broadcast`` only if the size of ``table`` is bounded or was checked."""
    key_aliases = {key: f"_their_{key}" for key in keys}
    table = table.toDF(*(key_aliases.get(name, name) for name in table.columns))
    join_condition = " AND ".join(
        f"{left_key} <=> {right_key}" for left_key, right_key in key_aliases.items()
    )
    return df.join(
        F.broadcast(table) if broadcast else table, expr(join_condition), "left"
    ).drop(*key_aliases.values())
