"""Checks of tables against expectations that are declared as data.

An expectation names a table, a column, what is expected of it, and values where
that needs some. Rows whose value is NULL are left alone by all kinds but not_null.
A new check of these kinds needs no new code:

    {"table": "education", "column": "gpa", "expect": "between", "values": [0, 4]}
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import clean_date
from talentflow.operators.frames import union_all
from talentflow.operators.keys import align_key_types

# Kinds that a row can break by itself: (table, column, values) to whether a value that isn't NULL is as expected.
BY_ROW: dict[str, Callable[[DataFrame, str, Sequence], Column]] = {
    "not_null": lambda table, column, _: F.lit(True),
    "in_set": lambda table, column, values: F.col(column).isin(*values),
    "is_date": lambda table, column, _: clean_date(table, column).isNotNull(),
    "between": lambda table, column, values: F.col(column).between(*values) & ~F.isnan(F.col(column).try_cast("double")),
}
NOT_NULL, UNIQUE, REFERENCES = "not_null", "unique", "references"


def validate(expectations: Sequence[Mapping], tables: Mapping[str, DataFrame]) -> None:
    """Raises ValueError for an expectation that names an unknown kind, table or column."""
    for number, rule in enumerate(expectations, 1):
        places = [(rule["table"], rule["column"])]
        if rule["expect"] == REFERENCES:
            places.append(tuple(rule["values"]))
        elif rule["expect"] not in (*BY_ROW, UNIQUE):
            raise ValueError(f"expectation {number}: unknown kind {rule['expect']!r}")
        for table, column in places:
            if table not in tables or column not in tables[table].columns:
                raise ValueError(f"expectation {number}: there is no column {table}.{column}")


def failing_rows(rule: Mapping, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of the rule's table that break it, whole."""
    table, column, kind = tables[rule["table"]], rule["column"], rule["expect"]
    if kind == NOT_NULL:
        return table.where(F.col(column).isNull())
    known = table.where(F.col(column).isNotNull())
    if kind == UNIQUE:
        repeated = known.groupBy(column).agg(F.count("*").alias("_n")).where("_n > 1").select(column)
        return known.join(repeated, column, "left_semi").select(*table.columns)
    if kind == REFERENCES:
        other, key = rule["values"]
        keys = tables[other].select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
        return known.join(align_key_types(known, keys, [column]), column, "left_anti").select(*table.columns)
    return known.where(~BY_ROW[kind](table, column, rule.get("values", ())))


def all_failing_rows(expectations: Sequence[Mapping], tables: Mapping[str, DataFrame]) -> DataFrame:
    """(rule, table_name, record): each failing row as JSON text, once for every rule it breaks. Rules are numbered from 1."""
    validate(expectations, tables)
    return union_all([failing_rows(rule, tables).select(F.lit(number).alias("rule"), F.lit(rule["table"]).alias("table_name"), F.to_json(F.struct("*")).alias("record"))
                      for number, rule in enumerate(expectations, 1)])


def verdicts(expectations: Sequence[Mapping], tables: Mapping[str, DataFrame], failures: DataFrame) -> DataFrame:
    """One row per rule: rule, table_name, column_name, expectation, checked, failed, success. Each table is scanned once."""
    counted = []
    for name in dict.fromkeys(rule["table"] for rule in expectations):
        rules = [(number, rule) for number, rule in enumerate(expectations, 1) if rule["table"] == name]
        counts = tables[name].agg(*[F.count("*" if r["expect"] == NOT_NULL else F.col(r["column"])).alias(str(n)) for n, r in rules])
        counted.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("rule"), F.lit(name).alias("table_name"), F.lit(r["column"]).alias("column_name"),
                     F.lit(r["expect"]).alias("expectation"), F.col(str(n)).alias("checked")) for n, r in rules]))))
    failed = failures.groupBy("rule").agg(F.count("*").alias("failed"))
    return (union_all(counted).join(failed, "rule", "left").withColumn("failed", F.coalesce("failed", F.lit(0)))
            .withColumn("success", F.col("failed") == 0))
