"""Date normalisation for raw date text of mixed formats.

Two rules are offered.

* Lenient (:func:`lenient_date`): after leading spaces the text must start
  with one of the shapes below, followed by its end or a non-digit; the rest
  (a time of day, junk) is ignored.  The first shape that names a real
  calendar date wins.  Used for every silver and gold table.
* Strict (:func:`strict_date_iso`): the whole text must be exactly one of
  three formats; the result is ISO ``yyyy-MM-dd`` text.  Used by the SQL
  style loaders that store dates as text.

Both are pure JVM expressions (regexp + try_to_date), so they stay inside
whole-stage code generation and never raise, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lenient date shapes, in the order they are tried, with the Spark pattern
# that parses each: year-month-day, month/day/year (month first),
# day-Mon-year (English abbreviation) and day-Month-year (full English name).
LENIENT_SHAPES = (
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "yyyy-M-d"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "M/d/yyyy"),
    ("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "d-MMM-yyyy"),
    ("[0-9]{1,2}-[A-Za-z]{4,9}-[0-9]{4}", "d-MMMM-yyyy"),
)

# Strict formats, in the order they are tried: the whole text must match.
STRICT_SHAPES = (
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "yyyy-M-d"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "M/d/yyyy"),
    ("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "d-MMM-yyyy"),
)


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _real(date: Column) -> Column:
    """The date when it is in the common era; a year 0000 is not a calendar year."""
    return F.when(date >= F.lit("0001-01-01").cast("date"), date)


def lenient_date(text: Column | str) -> Column:
    """Raw date text to DATE under the lenient rule; NULL when unreadable."""
    text = _as_column(text)
    candidates = [
        _real(F.try_to_date(F.regexp_extract(text, f"^ *({shape})(?:[^0-9]|$)", 1), fmt))
        for shape, fmt in LENIENT_SHAPES
    ]
    return F.coalesce(*candidates)


def strict_date_iso(text: Column | str) -> Column:
    """Raw date text to ISO ``yyyy-MM-dd`` text, only for exact whole-text matches."""
    text = _as_column(text)
    candidates = [
        F.when(text.rlike(f"^{shape}$"), _real(F.try_to_date(text, fmt)))
        for shape, fmt in STRICT_SHAPES
    ]
    return F.date_format(F.coalesce(*candidates), "yyyy-MM-dd")


def clean_date(df: DataFrame, name: str) -> Column:
    """The lenient DATE of column ``name`` of ``df``.

    A column that already holds dates is returned unchanged and a timestamp
    keeps its calendar day, so cleaning a cleaned table changes nothing.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return lenient_date(F.col(name).cast("string"))


def with_clean_date(df: DataFrame, name: str) -> DataFrame:
    """Replace date text column ``name`` with its DATE, moved to the last position."""
    others = [F.col(c) for c in df.columns if c != name]
    return df.select(*others, clean_date(df, name).alias(name))


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluating derived columns once.

    Catalyst pushes a filter below the projection that derives the columns it
    tests, substituting their expressions, so a filter on a cleaned date would
    run the date rule twice per row.  Emitting the kept rows through a
    generator (``inline`` of a one-element array) gives the same rows without
    a second evaluation, because filters are not pushed through generators.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
