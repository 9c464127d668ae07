"""Parsing of the raw JSON-lines event feed.

Each feed row carries one raw line.  A line is good when, after outer white
space is removed, it is exactly one JSON object.  Good lines become typed
status events; other lines (empty, cut off, not JSON) are quarantined.

Parsing uses Spark's VARIANT type (``try_parse_json``) and path extraction,
both JVM-side.  Keys are matched exactly (case-sensitive), so a key spelled
``New_Status`` does not fill ``new_status``.  Other keys, nested objects
included, are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import keep_where, lenient_date

EVENT_KEYS = ("application_id", "old_status", "new_status", "event_timestamp")

# What became of a line.
EVENT, QUARANTINED = "event", "quarantined"

PARSED_COLUMNS = ("line_id", "received_at", "application_id", "old_status",
                  "new_status", "event_timestamp", "event_date")


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def _object_variant(line: Column) -> Column:
    """The parsed object, or NULL when the line is not exactly one JSON object.

    The JSON reader stops after the first complete value, so the text is
    parsed as the one element of an array and as the one member of an object.
    Nothing that follows the object can satisfy both.
    """
    text = _trimmed(line)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = (text.startswith("{") & text.endswith("}")
                 & F.schema_of_variant(first).startswith("OBJECT")
                 & F.try_variant_get(wrapped, "$[1]", "variant").isNull() & member.isNotNull())
    return F.when(is_object, first)


def _text_field(obj: Column, key: str) -> Column:
    return F.try_variant_get(obj, f"$.{key}", "string")


def _id_field(obj: Column, key: str) -> Column:
    """A whole JSON number in any notation, or a string of digits, as BIGINT; anything else NULL."""
    raw = F.try_variant_get(obj, f"$.{key}", "variant")
    kind = F.schema_of_variant(raw)
    text = F.try_variant_get(obj, f"$.{key}", "string")
    is_digits = (kind == "STRING") & text.rlike(r"\A[0-9]+\z")
    is_integer = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    number = F.try_variant_get(obj, f"$.{key}", "double")
    is_whole = (kind.startswith("DECIMAL") | (kind == "DOUBLE")) & (number == F.floor(number))
    return F.when(is_digits | is_integer | is_whole, F.try_variant_get(obj, f"$.{key}", "bigint"))


def with_parsed_object(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_obj``: the line's JSON object as VARIANT, NULL for a bad line.

    Of a repeated key the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lines.withColumn("_obj", _object_variant(F.col(line_col)))


def parse_feed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every feed row once, with its ``outcome``: EVENT or QUARANTINED.

    Events carry application_id (BIGINT), the three text fields as given and
    ``event_date``, the lenient date of event_timestamp; quarantined rows
    carry the line.  Repeated lines are kept.  Stored partitioned by outcome,
    the result serves as both tables, and each line is parsed only once.
    """
    parsed = with_parsed_object(lines, line_col)
    obj = F.col("_obj")
    return parsed.select(
        "line_id", "source_file", "received_at",
        _id_field(obj, "application_id").alias("application_id"),
        *[_text_field(obj, k).alias(k) for k in EVENT_KEYS[1:]],
        F.when(obj.isNull(), F.col(line_col)).alias("line"),
        F.when(obj.isNull(), F.lit(QUARANTINED)).otherwise(F.lit(EVENT)).alias("outcome"),
    ).withColumn("event_date", lenient_date("event_timestamp"))


def feed_events(stored: DataFrame) -> DataFrame:
    """The typed events of a stored :func:`parse_feed` result."""
    return stored.filter(F.col("outcome") == EVENT).select(*PARSED_COLUMNS)


def quarantined_lines(stored: DataFrame) -> DataFrame:
    """The lines of a stored :func:`parse_feed` result that aren't one JSON object."""
    return stored.filter(F.col("outcome") == QUARANTINED).select("line_id", "source_file", "line")


def parse_feed_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(typed events, quarantined lines) of feed rows that aren't stored in between."""
    parsed = parse_feed(lines, line_col)
    events = keep_where(parsed, F.col("outcome") == EVENT).select(*PARSED_COLUMNS)
    return events, quarantined_lines(parsed)


def scan_json_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read raw lines as JSON Lines, keeping unreadable lines as corrupt records.

    Blank lines (empty or only white space) are skipped, as a JSON Lines
    reader does.  Fields come out as text: a JSON number in decimal, a
    string as is, a missing key NULL.  ``corrupt_record`` holds the line
    when it is not exactly one JSON object, and the fields are then NULL.
    """
    nonblank = lines.filter(~F.col(line_col).rlike(r"^\s*$"))
    parsed = with_parsed_object(nonblank, line_col)
    obj = F.col("_obj")
    return parsed.select(
        "line_id",
        *[_text_field(obj, k).alias(k) for k in EVENT_KEYS],
        F.when(obj.isNull(), F.col(line_col)).alias("corrupt_record"),
    )


def _mistyped(obj: Column, key: str, fits: Column) -> Column:
    """True when the object has a value for ``key`` that isn't null and doesn't fit."""
    kind = F.schema_of_variant(F.try_variant_get(obj, f"$.{key}", "variant"))
    return kind.isNotNull() & (kind != "VOID") & ~fits


def all_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw lines as events without losing anything: one row per line that isn't blank.

    The four known fields are typed: application_id a BIGINT, the others text. A
    value of another type leaves only its own field NULL, and corrupt_record then
    has the whole line. Keys that aren't known are listed by name in other_keys
    and kept with their values in other_fields, one JSON object. A line that isn't
    exactly one JSON object has only a corrupt_record.
    """
    parsed = with_parsed_object(lines.filter(~F.col(line_col).rlike(r"\A\s*\z")), line_col)
    obj = F.col("_obj")
    text = lambda key: F.when(F.schema_of_variant(F.try_variant_get(obj, f"$.{key}", "variant")) == "STRING", _text_field(obj, key))
    fields = parsed.select("line_id", line_col, "_obj", _id_field(obj, "application_id").alias("application_id"),
                           *[text(k).alias(k) for k in EVENT_KEYS[1:]],
                           F.map_filter(obj.try_cast("map<string,variant>"), lambda k, _: ~k.isin(*EVENT_KEYS)).alias("_others"))
    mistyped = reduce(or_, [_mistyped(obj, k, F.col(k).isNotNull()) for k in EVENT_KEYS])
    keys = F.sort_array(F.map_keys("_others"))
    return fields.select("line_id", *EVENT_KEYS, keys.alias("other_keys"),
                         F.when(F.size("_others") > 0, F.to_json("_others")).alias("other_fields"),
                         F.when(obj.isNull() | mistyped, F.col(line_col)).alias("corrupt_record"))
