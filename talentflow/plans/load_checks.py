"""Checks each load of applications for repeated ids, without reading earlier loads again.

What is kept between loads is one row for each id seen and one for each id found to
repeat. A load is compared with these and then adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators.components import saved
from talentflow.sources.published import PublishedTables

SEEN, REPORT = "seen_ids", "load_report"


def check_load(tables: PublishedTables, run: str, load: DataFrame, key: str, labels: dict) -> None:
    """Adds a row to the report: ``labels``, rows, new_ids, returning_ids and duplicate_ids, the ids repeated so far.

    ``run`` names the load; one that has been checked isn't checked again. Ids may be of
    any type. Rows without an id are counted as rows only.
    """
    if tables.finished(run):
        return
    rows = load.agg(F.count("*")).first()[0]
    counted = load.where(F.col(key).isNotNull()).groupBy(key).agg((F.count("*") > 1).alias("repeats"))
    seen = tables.read(SEEN)
    if seen is None:
        compared = counted.withColumn("known", F.lit(False)).withColumn("repeated", F.lit(False))
    else:
        before = seen.groupBy(key).agg(F.bool_or("repeated").alias("repeated")).withColumn("known", F.lit(True))
        compared = counted.join(before, key, "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("known", "repeated")})
    compared = saved(compared.withColumn("turned", ~F.col("repeated") & (F.col("repeats") | F.col("known"))))
    found = compared.agg(F.count_if(~F.col("known")), F.count_if("known"), F.count_if("turned")).first()
    report = tables.read(REPORT)
    duplicates = found[2] + (0 if report is None else report.agg(F.max("duplicate_ids")).first()[0])
    line = tables.spark.range(1).select(*[F.lit(v).alias(k) for k, v in labels.items()], F.lit(rows).cast("long").alias("rows"),
                                        *[F.lit(n).cast("long").alias(c) for c, n in zip(("new_ids", "returning_ids", "duplicate_ids"), (*found[:2], duplicates))])
    added = compared.where(~F.col("known") | F.col("turned")).select(key, F.col("turned").alias("repeated"))
    tables.publish(run, {(SEEN, run): tables.write(added, SEEN), (REPORT, run): tables.write(line, REPORT)})


def check_quarterly_loads(tables: PublishedTables, applications: DataFrame) -> DataFrame:
    """Checks the applications in loads of a calendar quarter of loaded_at each; returns the report with load_start."""
    quarter = F.to_date(F.date_trunc("quarter", "loaded_at"))
    for start in [r[0] for r in applications.select(quarter.alias("start")).distinct().orderBy("start").collect()]:
        end = F.add_months(F.lit(start), 3).cast("timestamp_ntz")
        load = applications.where((F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("loaded_at") < end))
        check_load(tables, f"load-{start}", load, "application_id", {"load_start": start})
    return tables.read(REPORT)
