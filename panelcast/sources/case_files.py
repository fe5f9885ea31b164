"""Ingest case report CSV files: validate each line, store valid lines and quarantine the rest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.columns import LOCATION_ID, TARGET
from panelcast.folders import Location
from panelcast.functions.literals import text, texts
from panelcast.functions.numeric import or_zero
from panelcast.functions.parsing import split_csv_line, parse_as, unquote
from panelcast.functions.places import build_location_key
from panelcast.operators.frames import add_columns, aggregate, fill_zero
from panelcast.sources.commits import CommitLog
from panelcast.sources.outcomes import (
    ACCEPTED,
    REJECTED,
    read_outcome,
    write_by_outcome,
)
from panelcast.sources.tables import SOURCE_COLUMNS, to_ddl

BAD_SHAPE = "bad_shape"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
REASONS = (BAD_SHAPE, BAD_DATE, BAD_NUMBER)

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "NaN")

# Lowercase header names. ``Year`` is renamed because Spark's case-insensitive names clash with the ``year`` feature.
HEADER_NAMES = {**{name: name for name in SOURCE_COLUMNS}, "source_year": "year"}

LINE_SCHEMA = {
    "file_id": "bigint",
    "received_at": "timestamp_ntz",
    "line_no": "int",
    **SOURCE_COLUMNS,
    LOCATION_ID: "string",
    "reason": "string",
    "raw_line": "string",
}
AUDIT_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "n_accepted": "bigint",
    **{f"n_{reason}": "bigint" for reason in REASONS},
    "total_cases": "double",
}

_TASK_BYTES = 256 * 2**20
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_fields(
    df: DataFrame,
    cells: dict[str, str],
    is_well_shaped: str,
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Parse the expressions in ``cells`` into typed source columns and set ``reason`` to the first failed check."""
    df = add_columns(df, {f"_cell_{name}": cell for name, cell in cells.items()})
    is_missing = {
        name: f"coalesce(_cell_{name}, '') IN ({texts(missing)})"
        for name in SOURCE_COLUMNS
    }
    value_exprs = {
        name: f"if({is_missing[name]}, NULL, {parse_as(f'_cell_{name}', dtype)})"
        for name, dtype in SOURCE_COLUMNS.items()
    }

    def build_parse_error_condition(*dtypes: str) -> str:
        names = (name for name, dtype in SOURCE_COLUMNS.items() if dtype in dtypes)
        return " OR ".join(
            f"({name} IS NULL AND NOT {is_missing[name]})" for name in names
        )

    reason = (
        f"CASE WHEN ({is_well_shaped}) IS NOT TRUE THEN '{BAD_SHAPE}' WHEN {build_parse_error_condition('date')} THEN '{BAD_DATE}' "
        f"WHEN {build_parse_error_condition('int', 'bigint', 'double')} THEN '{BAD_NUMBER}' END"
    )
    return add_columns(add_columns(df, value_exprs), {"reason": reason})


def split_lines(files: DataFrame) -> DataFrame:
    """Explode file contents into one row per non-empty line after the header.

    Each row includes its file's header metadata: the field count (``width``) and each source column's index (``at``).
    """
    content = (
        f"if(startswith(content, '{_BYTE_ORDER_MARK}'), substr(content, 2), content)"
    )
    files = files.selectExpr(
        "file_id",
        "received_at",
        rf"split(replace({content}, '\r\n', '\n'), '\n') AS lines",
    )
    header = (
        f"transform({split_csv_line('lines[0]')}, name -> lower({unquote('name')}))"
    )
    positions = ", ".join(
        f"int(array_position(header, {text(name)})) - 1"
        for name in HEADER_NAMES.values()
    )
    files = add_columns(
        add_columns(files, {"header": header}),
        {"width": "size(header)", "at": f"array({positions})"},
    )
    lines = files.selectExpr(
        "file_id",
        "received_at",
        "width",
        "at",
        "posexplode_outer(lines) AS (index, line)",
    )
    return lines.filter("index > 0 AND line <> ''")


def split_and_rebalance_lines(files: DataFrame) -> DataFrame:
    """Split files into lines, repartitioning the lines of oversized files to avoid skew.

    Input too small to give every core its own split is repartitioned in full. The content is scanned for its size
    only when the on-disk file sizes are unavailable or inconclusive.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if paths := files.inputFiles():
        listing = files.sparkSession.read.load(paths, format="binaryFile")
        total_bytes, max_bytes = listing.selectExpr(
            "sum(length)", "max(length)"
        ).first()
        if total_bytes <= parallelism * _TASK_BYTES:
            return split_lines(files).repartition(parallelism)
        if max_bytes <= _TASK_BYTES:
            return split_lines(files)
    size = "coalesce(octet_length(content), 0)"
    total_bytes, max_bytes, n_full_splits = files.selectExpr(
        *(
            or_zero(agg_expr)
            for agg_expr in (
                f"sum({size})",
                f"max({size})",
                f"sum({size} DIV {_TASK_BYTES})",
            )
        )
    ).first()
    if total_bytes <= parallelism * _TASK_BYTES:
        return split_lines(files).repartition(parallelism)
    if max_bytes <= _TASK_BYTES:
        return split_lines(files)
    regular_df, oversized_df = (
        split_lines(files.filter(f"{size} {op} {_TASK_BYTES}")) for op in ("<=", ">")
    )
    return regular_df.unionByName(oversized_df.repartition(2 * n_full_splits))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines into ``LINE_SCHEMA`` rows. Rejected rows have a ``reason`` and a ``raw_line``."""
    lines = add_columns(lines, {"cells": split_csv_line("line")})
    cells = {
        name: unquote(f"get(cells, at[{index}])")
        for index, name in enumerate(HEADER_NAMES)
    }
    validated_df = parse_fields(
        lines, cells, is_well_shaped="array_size(cells) = width"
    )
    derived_exprs = {
        "line_no": "index + 1",
        LOCATION_ID: build_location_key(),
        "raw_line": "nvl2(reason, line, NULL)",
    }
    return add_columns(validated_df, derived_exprs).selectExpr(*LINE_SCHEMA)


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per file, including files with no data lines."""
    agg_exprs = {
        "n_accepted": "count_if(reason IS NULL)",
        **{f"n_{reason}": f"count_if(reason = '{reason}')" for reason in REASONS},
        "total_cases": f"sum({TARGET}) FILTER (WHERE reason IS NULL)",
    }
    file_stats = aggregate(lines, ("file_id",), agg_exprs)
    return fill_zero(
        files.select("file_id", "file_name").join(file_stats, "file_id", "left"),
        agg_exprs,
    )


@dataclass(frozen=True)
class CaseFileStore:
    """Stores accepted lines, quarantined lines and audit records. Each load appends to all three atomically.

    Each load creates a batch folder. Once there are more than ``max_batches``, small recent batches are compacted.
    """

    folder: Location
    max_batches: int = 32

    def load(self, files: DataFrame) -> None:
        """Load files whose ``file_id`` is not yet in the audit table."""
        commit_log = CommitLog(self.folder)
        if commit_log.folders():
            files = files.join(self.audit(), "file_id", "left_anti")
            if files.isEmpty():
                return
        with commit_log.new_folder() as batch:
            write_by_outcome(
                validate_lines(split_and_rebalance_lines(files)),
                batch / "lines",
                REASONS,
            )
            audit_files(files, self._read([batch], "lines", LINE_SCHEMA)).write.parquet(
                (batch / "audit").path
            )
        if len(commit_log.folders()) > self.max_batches:
            batches_to_compact = commit_log.worth_merging()
            with commit_log.new_folder(replace=batches_to_compact) as batch:
                write_by_outcome(
                    self._read(batches_to_compact, "lines", LINE_SCHEMA),
                    batch / "lines",
                    REASONS,
                )
                self._read(batches_to_compact, "audit", AUDIT_SCHEMA).write.parquet(
                    (batch / "audit").path
                )

    def accepted(self) -> DataFrame:
        return self._lines(ACCEPTED).drop("reason", "raw_line")

    def quarantine(self) -> DataFrame:
        return self._lines(REJECTED).select("file_id", "line_no", "raw_line", "reason")

    def audit(self) -> DataFrame:
        return self._read(CommitLog(self.folder).folders(), "audit", AUDIT_SCHEMA)

    def _read(
        self, batches: Sequence[Location], table: str, schema: dict[str, str]
    ) -> DataFrame:
        reader = self.folder.spark.read.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*((batch / table).path for batch in batches))

    def _lines(self, outcome: str) -> DataFrame:
        batches = [batch / "lines" for batch in CommitLog(self.folder).folders()]
        return read_outcome(self.folder.spark, batches, outcome, to_ddl(LINE_SCHEMA))
