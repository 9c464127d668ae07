"""Erases the personal data of candidates who have long been inactive.

Candidates and education rows go; applications and status events stay without the
personal parts, so that hiring metrics don't change. All four tables are published
together: a failed run leaves every row as it was. The folders that still hold the
erased data are listed by :meth:`PublishedTables.replaced`; erasure is complete when
they have been removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators.components import saved
from talentflow.operators.frames import union_all
from talentflow.sources.published import WHOLE, PublishedTables

TABLES = ("candidates", "education", "applications", "workflow_events")


def inactive_candidates(candidates: DataFrame, education: DataFrame, applications: DataFrame, cutoff: dt.date) -> DataFrame:
    """The candidate_ids in any of the tables without a profile or application since ``cutoff``."""
    recent = lambda column: F.coalesce(F.col(column) >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)).alias("recent")
    seen = union_all([candidates.select("candidate_id", recent("created_at")), applications.select("candidate_id", recent("loaded_at")),
                      education.select("candidate_id", F.lit(False).alias("recent"))])
    return (seen.where("candidate_id IS NOT NULL").groupBy("candidate_id").agg(F.bool_or("recent").alias("recent"))
            .where("NOT recent").select("candidate_id"))


def _blank(table: DataFrame, key: str, keys: DataFrame, columns: tuple[str, ...], concerned) -> DataFrame:
    """Sets ``columns`` to NULL where ``key`` is among ``keys``. Only rows that are ``concerned`` are joined; the others stay in place."""
    concerned = F.coalesce(concerned & F.col(key).isNotNull(), F.lit(False))
    joined = table.where(concerned).join(keys.select(key, F.lit(True).alias("_blank")), key, "left")
    blanked = joined.select(*[F.when(F.col("_blank").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns])
    return table.where(~concerned).unionByName(blanked)


def erase_inactive(tables: PublishedTables, run: str, cutoff: dt.date) -> DataFrame:
    """Erases candidates inactive since ``cutoff`` from TABLES; returns (table_name, rows_erased, rows_left).

    rows_erased counts the rows removed or blanked. Doing it again erases nothing.
    """
    candidates, education, applications, events = (tables.read(name) for name in TABLES)
    inactive = saved(inactive_candidates(candidates, education, applications, cutoff))
    theirs = applications.select("candidate_id", "application_id").join(inactive, "candidate_id", "left_semi")
    per_application = saved(theirs.groupBy("application_id").agg(F.count("*").alias("rows")))
    blanked_ids = per_application.where("application_id IS NOT NULL").select("application_id")
    left = {
        "candidates": candidates.join(inactive, "candidate_id", "left_anti").select(*candidates.columns),
        "education": education.join(inactive, "candidate_id", "left_anti").select(*education.columns),
        # Whoever has applied since the cutoff is active, and most events have no note.
        "applications": _blank(applications, "candidate_id", inactive, ("candidate_id", "cover_letter"),
                               F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")),
        "workflow_events": _blank(events, "application_id", blanked_ids, ("note",), F.col("note").isNotNull()),
    }
    folders = {name: tables.write(df, name) for name, df in left.items()}
    count = lambda df: df.agg(F.count("*").alias("n")).first().n
    rows_left = {name: count(tables.spark.read.parquet(folder)) for name, folder in folders.items()}
    blanked_events = events.groupBy("application_id").agg(F.count("*").alias("events")).join(blanked_ids, "application_id", "left_semi")
    erased = {
        "candidates": count(candidates) - rows_left["candidates"],
        "education": count(education) - rows_left["education"],
        "applications": per_application.agg(F.sum("rows")).first()[0] or 0,
        "workflow_events": blanked_events.agg(F.sum("events")).first()[0] or 0,
    }
    tables.publish(run, {(name, WHOLE): folder for name, folder in folders.items()})
    return tables.spark.createDataFrame([(name, erased[name], rows_left[name]) for name in TABLES],
                                        "table_name string, rows_erased long, rows_left long")
