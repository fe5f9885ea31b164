"""Label encoding for categorical string columns. Known labels are indexed from 0 in code point order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame

from panelcast.columns import encoded_name
from panelcast.folders import Location
from panelcast.functions.literals import texts
from panelcast.functions.numeric import or_zero
from panelcast.functions.places import label
from panelcast.limits import MAX_INLINE_LABELS
from panelcast.operators.frames import add_columns
from panelcast.operators.lookup import LookupTable
from panelcast.operators.series import number_rows_globally


@dataclass(frozen=True)
class LabelCodes:
    column: str
    known: tuple[str, ...] | LookupTable

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> LabelCodes:
        limit = MAX_INLINE_LABELS.of(df.sparkSession)
        labels_df = df.selectExpr(f"{label(column)} AS _label").distinct()
        first_rows = labels_df.orderBy("_label").take(limit + 1)
        if len(first_rows) <= limit:
            return cls(column, tuple(row["_label"] for row in first_rows))
        codes_df = number_rows_globally(labels_df, ("_label",), "_number").selectExpr(
            "_label", "int(_number - 1) AS _code"
        )
        return cls(column, LookupTable.of(codes_df, ("_label",)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_encoded``. Unseen labels are encoded as 0."""
        if isinstance(self.known, LookupTable):
            joined_df = self.known.attach_to(
                add_columns(df, {"_label": label(self.column)})
            )
            return add_columns(
                joined_df, {encoded_name(self.column): or_zero("_code")}
            ).drop("_label", "_code")
        return add_columns(
            df,
            {
                encoded_name(self.column): or_zero(
                    _label_index_sql(label(self.column), self.known)
                )
            },
        )

    def save(self, folder: Location) -> None:
        is_table = isinstance(self.known, LookupTable)
        if is_table:
            self.known.table.write.mode("overwrite").parquet(
                (folder / f"{self.column}.parquet").path
            )
        (folder / f"{self.column}.json").write_json(
            {"labels": None if is_table else self.known}
        )

    @classmethod
    def load(cls, folder: Location, column: str) -> LabelCodes:
        labels = (folder / f"{column}.json").read_json()["labels"]
        if labels is not None:
            return cls(column, tuple(labels))
        return cls(
            column,
            LookupTable.of(
                folder.spark.read.parquet((folder / f"{column}.parquet").path),
                ("_label",),
            ),
        )


def _label_index_sql(value_expr: str, known_labels: Sequence[str]) -> str:
    """Return a SQL expression for the index of ``value_expr`` in ``known_labels``, or null if it is not found.

    Spark scans arrays and maps linearly. Labels are therefore hash-bucketed by CRC32, so each row needs only one or two
    comparisons regardless of the number of labels.
    """
    buckets = [{} for _ in range(len(known_labels) + 1)]
    for code, name in enumerate(known_labels):
        buckets[crc32(name.encode()) % len(buckets)].setdefault(name, str(code))

    def build_bucket_lookup(bucket_literals: Sequence[str], element_type: str) -> str:
        buckets_expr = f"CAST(array({', '.join(f'array({entries})' for entries in bucket_literals)}) AS ARRAY<ARRAY<{element_type}>>)"
        return f"get({buckets_expr}, int(crc32(binary({value_expr})) % {len(buckets)}))"

    labels_expr = build_bucket_lookup([texts(bucket) for bucket in buckets], "STRING")
    codes_expr = build_bucket_lookup(
        [", ".join(bucket.values()) for bucket in buckets], "INT"
    )
    return f"get({codes_expr}, int(array_position({labels_expr}, {value_expr})) - 1)"
