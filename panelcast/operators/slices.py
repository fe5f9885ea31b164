"""Handle data skew by splitting series that are too long for one task into contiguous slices.

A hash sample detects oversized series, and every n-th sampled row of such a series becomes a slice boundary.
Boundaries use the full sort key, including the tie-breaker, so a series is split evenly even if all its rows
share one date. Sampling only affects partitioning; results do not depend on it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame

from panelcast.functions.numeric import flag
from panelcast.limits import MAX_UNSPLIT_ROWS
from panelcast.operators.frames import add_columns, aggregate, with_columns
from panelcast.operators.lookup import left_join
from panelcast.workspace import checkpoint_with_metrics

SLICE = "_slice"
IS_SLICED = "_is_cut"

# A series is sliced once it exceeds the table's rows per core, clamped between ``MAX_UNSPLIT_ROWS`` and this value.
MAX_UNSLICED_ROWS = 600_000

# Slice size scales with the table to keep the slice count near this limit, which also bounds the broadcasts here.
MAX_SLICES = 32_768

# Window functions cost far more per shuffled byte than Spark assumes, so their partitions are sized by row count.
# Each sort and window in a task buffers increasingly wide rows, so the upper bound keeps them from spilling.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 200_000

_FAN_OUT = 16
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_SAMPLES_TO_DETECT = 128


@dataclass(frozen=True)
class Ordering:
    """A window specification: rows with equal ``keys`` form a series, sorted ascending by ``order``, nulls first.

    The last ``order`` column must be unique within a series. ``longest`` is an optional upper bound on the series
    length; a small enough bound skips skew detection.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    longest: int | None = None

    def __post_init__(self) -> None:
        if not self.keys or not self.order:
            raise ValueError(
                "An ordering needs at least one key column and one order column"
            )

    def window(self, *extra_keys: str) -> str:
        return f"PARTITION BY {', '.join((*self.keys, *extra_keys))} ORDER BY {', '.join(self.order)}"

    @property
    def position(self) -> str:
        """The sort key as a single comparable struct expression."""
        return f"struct({', '.join(self.order)})"


@dataclass(frozen=True)
class PartitionLayout:
    """The partition count and slice size used to distribute series across tasks.

    Spark chooses the partition count for small tables. If ``slice_rows`` is unset, no series is sliced.
    """

    partitions: int = 0
    slice_rows: int | None = None

    @classmethod
    def of(cls, df: DataFrame, ordering: Ordering) -> PartitionLayout:
        """Choose a layout from the estimated table and longest series sizes, reading only the keys and tie-breaker."""
        spark = df.sparkSession
        max_unsplit_rows = MAX_UNSPLIT_ROWS.of(spark)
        if ordering.longest is not None and ordering.longest <= max_unsplit_rows:
            return cls()
        stride = max(1, max_unsplit_rows // _SAMPLES_TO_DETECT)
        series_sizes = aggregate(
            hash_sample(df, ordering, stride),
            ordering.keys,
            {"_rows": f"count(*) * {stride}"},
        )
        total_rows, max_series_rows = series_sizes.selectExpr(
            "coalesce(sum(_rows), 0)", "coalesce(max(_rows), 0)"
        ).first()

        cores = spark.sparkContext.defaultParallelism
        task_waves = -(-total_rows // (cores * _MAX_PARTITION_ROWS))
        partitions = min(task_waves * cores, total_rows // _MIN_PARTITION_ROWS)
        rows_per_task = max(
            max_unsplit_rows, min(total_rows // cores, MAX_UNSLICED_ROWS)
        )
        if max_series_rows <= rows_per_task:
            return cls(partitions)
        return cls(
            partitions,
            max(1, rows_per_task // _SLICES_PER_TASK, total_rows // MAX_SLICES),
        )

    def shuffle(self, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        return (
            df.repartition(self.partitions, *keys)
            if self.partitions > 1
            else df.repartition(*keys)
        )


def slice_long_series(
    df: DataFrame, ordering: Ordering, slice_rows: int, min_rows: int = 0
) -> DataFrame:
    """Add a zero-based slice index per series in ``SLICE``, and flag series with multiple slices in ``IS_SLICED``.

    Slices contain about ``slice_rows`` rows. All but the last slice of a series contain at least ``min_rows`` rows,
    because each includes at least that many sampled rows.
    """
    boundaries, observed = checkpoint_with_metrics(
        _slice_boundaries(df, ordering, slice_rows, min_rows),
        most="coalesce(max(_cut), 1)",
    )
    steps = takewhile(
        lambda step: step <= observed["most"], (_FAN_OUT**level for level in count())
    )
    df = add_columns(
        df, {"_position": ordering.position, SLICE: "0", IS_SLICED: "false"}
    )
    for step in reversed(list(steps)):
        df = _advance_slice_index(
            df,
            boundaries,
            ordering.keys,
            step,
            choices=min(_FAN_OUT - 1, observed["most"] // step),
        )
    return df.drop("_position")


def _advance_slice_index(
    df: DataFrame, boundaries: DataFrame, keys: tuple[str, ...], step: int, choices: int
) -> DataFrame:
    """Advance each row's slice index by ``step`` for every candidate boundary that sorts before the row.

    The candidates are the next ``choices`` boundaries, spaced ``step`` apart. Searching from coarse to fine steps
    compares each row with only a few dozen boundaries, regardless of how many its series has.
    """
    join_keys = (*keys, SLICE)
    parent_step = step * _FAN_OUT
    candidates = add_columns(
        boundaries.filter(f"_cut % {step} = 0 AND _cut % {parent_step} > 0"),
        {SLICE: f"_cut - _cut % {parent_step}"},
    )
    df = left_join(
        df,
        aggregate(candidates, join_keys, {"_next": "collect_list(_position)"}),
        join_keys,
        broadcast=True,
    )
    n_preceding = " + ".join(
        flag(f"get(_next, {i}) < _position") for i in range(choices)
    )
    updates = {
        SLICE: f"{SLICE} + {step} * ({n_preceding})",
        IS_SLICED: f"{IS_SLICED} OR _next IS NOT NULL",
    }
    return with_columns(df, updates).drop("_next")


def hash_sample(df: DataFrame, ordering: Ordering, stride: int) -> DataFrame:
    """Deterministically sample about one in ``stride`` rows.

    Hashing only the tie-breaker lets Spark push the filter down through joins and aggregations.
    """
    return df.filter(f"pmod(xxhash64({ordering.order[-1]}), {stride}) = 0")


def _slice_boundaries(
    df: DataFrame, ordering: Ordering, slice_rows: int, min_rows: int
) -> DataFrame:
    """Return each long series' upper slice boundaries, numbered from 1. ``MAX_SLICES`` bounds the sample size."""
    samples_per_slice = max(_SAMPLES_PER_SLICE, min_rows)
    sample = add_columns(
        hash_sample(df, ordering, -(-slice_rows // samples_per_slice)),
        {
            "_number": f"row_number() OVER ({ordering.window()})",
            "_sampled": f"count(*) OVER (PARTITION BY {', '.join(ordering.keys)})",
        },
    )
    boundaries = sample.filter(
        f"_number % {samples_per_slice} = 0 AND _sampled > {2 * samples_per_slice}"
    )
    return boundaries.selectExpr(
        *ordering.keys,
        f"int(_number / {samples_per_slice}) AS _cut",
        f"{ordering.position} AS _position",
    )
