"""Build sequence model inputs from a sliding window of preceding rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.columns import ROW_ID, START_DATE
from panelcast.operators.frames import break_codegen_stage
from panelcast.operators.series import add_window_columns
from panelcast.operators.slices import Ordering

SEQUENCE_LENGTH = 7


def time_order(keys: Sequence[str] = ()) -> Ordering:
    """Return a chronological ordering partitioned by ``keys`` and split, so sequences never cross a split.

    Without ``keys``, sequences span all locations.
    """
    return Ordering((*keys, "split"), (START_DATE, ROW_ID))


def sequence_examples(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return one example per row with the IDs and features of the preceding ``length`` rows, oldest first.

    Rows with insufficient history are dropped.
    """

    def build_history_exprs(window: str) -> dict[str, str]:
        def build_lag_array(column: str) -> str:
            return f"array({', '.join(f'lag({column}, {offset}) OVER ({window})' for offset in range(length, 0, -1))})"

        return {
            "history_ids": build_lag_array(ROW_ID),
            "history": build_lag_array("_features"),
        }

    passthrough_cols = (ROW_ID, *keys, "split", "y")
    assembled = df.selectExpr(
        *passthrough_cols, START_DATE, f"array({', '.join(features)}) AS _features"
    )
    examples = add_window_columns(
        break_codegen_stage(assembled),
        time_order(keys),
        (build_history_exprs,),
        reach=length,
    )
    return examples.filter("history_ids[0] IS NOT NULL").select(
        *passthrough_cols, "history_ids", "history"
    )
