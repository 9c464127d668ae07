"""Candidate ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.operators.components import connected_components


def folded(text: Column | str) -> Column:
    """Text without outer white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def link_candidate_identities(candidates: DataFrame) -> DataFrame:
    """One row per candidate id: the person's smallest id and how many ids the person has.

    Ids that share an email address, outer white space and letter case aside,
    are one person, also through other ids.  Text without an @ links nothing.
    Each id is linked to the smallest id of its address, never to all others,
    so an address shared by many ids stays one row per id.
    """
    listed = candidates.select("candidate_id", folded("email").alias("email")).distinct()
    addressed = listed.filter(F.col("email").contains("@"))
    smallest = addressed.groupBy("email").agg(F.min("candidate_id").alias("b"))
    edges = addressed.join(smallest, "email").select(F.col("candidate_id").alias("a"), "b")
    people = connected_components(edges).select(F.col("node").alias("candidate_id"), F.col("component").alias("person_id"))
    linked = (listed.select("candidate_id").distinct().join(people, "candidate_id", "left")
              .select("candidate_id", F.coalesce("person_id", "candidate_id").alias("person_id")))
    sizes = linked.groupBy("person_id").agg(F.count(F.lit(1)).alias("linked_ids"))
    return linked.join(sizes, "person_id").select("candidate_id", "person_id", "linked_ids")


PROFILE = ("first_name", "last_name", "email", "phone")


def merge_candidate_profiles(candidates: DataFrame, applications: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person of ``people``, which is what :func:`link_candidate_identities` finds.

    Names, email and phone are each the latest given value by created_at, the
    smallest of several equally late ones. skills has every skill once, folded and in
    order. applications counts the different applications under any of the person's ids.
    """
    rows = candidates.join(people, "candidate_id")
    age = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.lit("9999-01-01").cast("timestamp_ntz"))
    latest = [F.min(F.when(F.col(c).isNotNull(), F.struct(age.alias("age"), F.col(c).alias("value")))).alias(c) for c in PROFILE]
    merged = rows.groupBy("person_id").agg(*latest, F.first("linked_ids").alias("linked_ids"))
    # Skills are told apart before they are gathered, so that repeated profiles take no room.
    skills = (rows.select("person_id", F.explode("skills").alias("skill")).select("person_id", folded("skill").alias("skill")).where("skill != ''")
              .distinct().groupBy("person_id").agg(F.sort_array(F.collect_list("skill")).alias("skills")))
    applied = (applications.select("candidate_id", "application_id").distinct().join(people, "candidate_id")
               .groupBy("person_id").agg(F.count_distinct("application_id").alias("applications")))
    return (merged.join(skills, "person_id", "left").join(applied, "person_id", "left")
            .select("person_id", *[F.col(f"{c}.value").alias(c) for c in PROFILE],
                    F.coalesce("skills", F.array().cast("array<string>")).alias("skills"), "linked_ids",
                    F.coalesce("applications", F.lit(0)).alias("applications")))
