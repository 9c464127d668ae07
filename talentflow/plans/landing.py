"""Lands raw exports that don't keep to a fixed form.

* CSV exports whose columns have changed over time become one table with all of them.
* CSV exports can be stored with column types found from their values.
* JSON Lines exports are landed without losing unknown keys, mistyped values or
  unreadable lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.text import missing_markers_to_null
from talentflow.operators.column_types import column_types, typed
from talentflow.sources.feed import all_fields
from talentflow.sources.lake import Lake
from talentflow.sources.published import WHOLE, PublishedTables
from talentflow.sources.raw_files import read_csv_text

KEEP_CORRUPT, DROP_CORRUPT, FAIL_ON_CORRUPT = "keep", "drop", "fail"


def land_csv_exports(lake: Lake, name: str, path: str, multi_line: bool = True) -> DataFrame:
    """Replaces bronze table ``name`` with all CSV exports at ``path``, every column as text.

    The table has each column that any export has, in the order of their names.
    """
    return lake.overwrite(read_csv_text(lake.spark, path, multi_line=multi_line), "bronze", name)


def load_typed_export(lake: Lake, name: str, path: str, declared: Mapping[str, str] | None = None,
                      multi_line: bool = True) -> DataFrame:
    """Stores a CSV export as silver table ``name`` with typed columns; returns (table_name, column_name, data_type, value_count).

    Types are found from all values, except those in ``declared`` (column to Spark
    type). Missing markers such as ``N/A`` are NULL. Dates stay text. The export is
    parsed once and kept as text in bronze; a value that doesn't fit a declared type
    is an error and leaves the silver table as it was.
    """
    text = missing_markers_to_null(land_csv_exports(lake, name, path, multi_line))
    found = column_types(text)
    unknown = set(declared or ()) - set(found)
    if unknown:
        raise ValueError(f"declared columns {sorted(unknown)} aren't in the export; it has {text.columns}")
    types = {column: kind for column, (kind, _) in found.items()} | dict(declared or {})
    if declared:
        _check_fit(text.select(*[f"`{c}`" for c in declared]), declared)
    lake.overwrite(typed(text, types), "silver", name)
    rows = [(name, column, types[column], values) for column, (_, values) in found.items()]
    return lake.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, value_count long")


def _check_fit(text: DataFrame, declared: Mapping[str, str]) -> None:
    lost = text.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(declared[c]).isNull()).alias(c) for c in text.columns]).first()
    wrong = {c: lost[c] for c in text.columns if lost[c]}
    if wrong:
        raise ValueError(f"values that don't fit their declared types: {wrong}")


class CorruptLineError(ValueError):
    """An export has a line that can't be read in full; nothing was landed."""


def land_event_lines(tables: PublishedTables, name: str, run: str, lines: DataFrame, corrupt: str = KEEP_CORRUPT) -> DataFrame:
    """Replaces table ``name`` with the events of raw JSON ``lines`` (line_id, line); see :func:`all_fields` for its columns.

    ``corrupt`` says what becomes of lines that have a corrupt_record: KEEP_CORRUPT
    stores them, DROP_CORRUPT leaves them out, FAIL_ON_CORRUPT raises
    :class:`CorruptLineError`. The new contents are published when they have been
    written in full, so a failed run leaves the table as it was.
    """
    if corrupt not in (KEEP_CORRUPT, DROP_CORRUPT, FAIL_ON_CORRUPT):
        raise ValueError(f"unknown way {corrupt!r} to treat corrupt lines")
    folder = tables.write(all_fields(lines), name)
    stored = tables.spark.read.parquet(folder)
    if corrupt == FAIL_ON_CORRUPT and (first := stored.where("corrupt_record IS NOT NULL").first()):
        raise CorruptLineError(f"line {first.line_id} can't be read in full: {first.corrupt_record[:200]!r}")
    if corrupt == DROP_CORRUPT:
        folder = tables.write(stored.where("corrupt_record IS NULL"), name)
    tables.publish(run, {(name, WHOLE): folder})
    return tables.read(name)
