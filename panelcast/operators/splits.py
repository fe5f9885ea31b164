"""Global chronological ordering, train/validation/test splits and cross-validation folds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from panelcast.columns import ROW_ID, START_DATE
from panelcast.functions.literals import double
from panelcast.operators.frames import add_columns, aggregate, with_columns
from panelcast.operators.lookup import left_join
from panelcast.operators.series import number_rows
from panelcast.operators.slices import Ordering
from panelcast.workspace import checkpoint_with_metrics

TRAIN_FRACTION = 0.7
VAL_FRACTION = 0.15


@dataclass(frozen=True)
class SplitSizes:
    train: int
    val: int
    test: int

    @classmethod
    def of(cls, n_rows: int) -> SplitSizes:
        """Compute split sizes in double precision, rounding train and val down, so 90 rows give 62, 13 and 15."""
        train = math.floor(n_rows * TRAIN_FRACTION)
        val = math.floor(n_rows * VAL_FRACTION)
        return cls(train, val, n_rows - train - val)

    @property
    def total(self) -> int:
        return self.train + self.val + self.test


@dataclass(frozen=True)
class Fold:
    """A fold that trains on positions ``[0, test_start)`` and tests on ``[test_start, test_end)``."""

    number: int
    test_start: int
    test_end: int

    @property
    def is_train(self) -> str:
        return f"ord < {self.test_start}"

    @property
    def is_test(self) -> str:
        return f"ord >= {self.test_start} AND ord < {self.test_end}"


def split_label_sql(position: str, row_count: str) -> str:
    """Return SQL that maps a zero-based position in ``row_count`` rows to its split, matching :meth:`SplitSizes.of`."""
    train, val = (
        f"floor({row_count} * {double(fraction)})"
        for fraction in (TRAIN_FRACTION, VAL_FRACTION)
    )
    return (
        f"CASE WHEN {position} < {train} THEN 'train' WHEN {position} < {train} + {val} THEN 'val' "
        f"WHEN {position} IS NOT NULL THEN 'test' END"
    )


@dataclass(frozen=True)
class ChronologicalIndex:
    """A global row index ordered by a non-null ``date`` column, then by ``tiebreakers`` (the last must be unique).

    To avoid a global sort, a row's position is its rank within its date plus the row count of all earlier dates.
    ``offsets`` stores these cumulative counts. It has one row per calendar day, so it is safe to broadcast.
    """

    ordering: Ordering
    offsets: DataFrame
    sizes: SplitSizes

    @classmethod
    def of(
        cls,
        df: DataFrame,
        date: str = START_DATE,
        tiebreakers: Sequence[str] = (ROW_ID,),
        weight: str = "1L",
    ) -> ChronologicalIndex:
        """Build the index from row counts per date. For pre-aggregated input, each row counts as ``weight`` rows."""
        date_counts = aggregate(df, (date,), {"_rows": f"sum({weight})"})
        offsets, metrics = checkpoint_with_metrics(
            add_columns(
                date_counts, {"_first": f"sum(_rows) OVER (ORDER BY {date}) - _rows"}
            ),
            total="coalesce(sum(_rows), 0)",
            longest="coalesce(max(_rows), 0)",
        )
        return cls(
            Ordering((date,), tuple(tiebreakers), metrics["longest"]),
            offsets,
            SplitSizes.of(metrics["total"]),
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add the zero-based ``ord`` and ``split``. ``df`` must contain every indexed row for the dates it covers."""
        ranked = left_join(
            number_rows(df, self.ordering, "_rank"),
            self.offsets,
            self.ordering.keys,
            broadcast=True,
        )
        position = "(_first + _rank - 1)"
        indexed = with_columns(
            ranked,
            {
                "ord": position,
                "split": split_label_sql(position, str(self.sizes.total)),
            },
        )
        return indexed.drop("_rank", "_rows", "_first")

    def add_split(self, df: DataFrame) -> DataFrame:
        """Add only ``split``, without a shuffle, by comparing each row with the first validation and test rows.

        Only the two split boundary dates are numbered. The ``tiebreakers`` columns must be integers.
        """
        (date,) = self.ordering.keys
        split_ends = {
            "train": self.sizes.train,
            "val": self.sizes.train + self.sizes.val,
        }
        is_boundary_date = " OR ".join(
            f"{end} BETWEEN _first AND _first + _rows - 1"
            for end in split_ends.values()
        )
        boundary_date_rows = df.join(
            broadcast(self.offsets.filter(is_boundary_date)), date, "left_semi"
        )
        sort_key = (f"unix_date({date})", *self.ordering.order)
        boundaries = (
            self.number(boundary_date_rows)
            .filter(col("ord").isin(*split_ends.values()))
            .selectExpr("ord", *sort_key)
        )
        boundary_keys = {position: values for position, *values in boundaries.collect()}

        def is_before(position: int) -> str:
            condition = "false"
            for column, value in reversed(
                list(zip(sort_key, boundary_keys.get(position, ())))
            ):
                condition = (
                    f"({column} < {value} OR {column} = {value} AND {condition})"
                )
            return condition

        when_clauses = " ".join(
            f"WHEN {is_before(end)} THEN '{split}'" for split, end in split_ends.items()
        )
        return add_columns(df, {"split": f"CASE {when_clauses} ELSE 'test' END"})


def split_chronologically(
    df: DataFrame, date: str = START_DATE, tiebreakers: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Add the zero-based ``ord`` and ``split``, ordering by the non-null expression ``date``, then ``tiebreakers``."""
    with_date = add_columns(df, {"_date": date})
    return (
        ChronologicalIndex.of(with_date, "_date", tiebreakers)
        .number(with_date)
        .drop("_date")
    )


def split_dates(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``ord`` and ``split`` per series. Expects one row per date ``ds``, which bounds the window partition size."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    numbered = add_columns(
        series,
        {
            "ord": f"bigint(row_number() OVER ({partition_by} ORDER BY ds)) - 1",
            "_dates": f"count(*) OVER ({partition_by})",
        },
    )
    return add_columns(numbered, {"split": split_label_sql("ord", "_dates")}).drop(
        "_dates"
    )


def expanding_folds(n_train: int, n_folds: int = 3) -> list[Fold]:
    """Build expanding-window folds with equal-sized test sets at the end of the train split; empty if too few rows."""
    test_size = n_train // (n_folds + 1)
    test_starts = (
        range(n_train - n_folds * test_size, n_train, test_size) if test_size else ()
    )
    return [
        Fold(number, start, start + test_size)
        for number, start in enumerate(test_starts)
    ]


def assign_folds(numbered: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding ``fold`` and ``role`` (train or test)."""
    role_exprs = (
        f"CASE WHEN {fold.is_train} THEN 'train' WHEN {fold.is_test} THEN 'test' END"
        for fold in folds
    )
    exploded = numbered.selectExpr(
        "*",
        f"posexplode(CAST(array({', '.join(role_exprs)}) AS ARRAY<STRING>)) AS (fold, role)",
    )
    return exploded.filter("role IS NOT NULL")


def sample_evenly(df: DataFrame, ordering: Ordering, sample_size: str) -> DataFrame:
    """Sample ``sample_size`` evenly spaced rows per series, including both ends, with their zero-based ``position``."""
    df = number_rows(df, ordering, "_number", "_size")
    df = add_columns(
        df, {"position": "_number - 1", "_gaps": f"least({sample_size}, _size) - 1"}
    )
    # Sample i is at position floor(i * (size - 1) / gaps), so only the first sample at or after a row can match it.
    sample_index = "(position * _gaps + _size - 2) DIV greatest(_size - 1, 1)"
    is_sampled = f"position = (({sample_index}) * (_size - 1)) DIV greatest(_gaps, 1)"
    return df.filter(is_sampled).drop("_number", "_size", "_gaps")
