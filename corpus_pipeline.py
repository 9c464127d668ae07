"""From raw documents to training sequences, one stage after the other.

Every stage takes (spark, docs, folder) and works on all documents that the
stage before it has kept. Between stages the documents are stored as Parquet,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from talentflow.llm import decontamination, near_duplicates, packing, quality, repeated_passages
from talentflow.llm.jobs import QUALITY_THRESHOLD
from talentflow.session import new_work_dir


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that the quality model, learned from ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.quality_scores(docs, labels).where(F.col("score") >= QUALITY_THRESHOLD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, shingle_words=3, max_bits=2)
    kept = (groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
            .select(F.col("first.doc_id").alias("_doc_id"), F.col("first.text_key").alias("_text_key")))
    same = F.col("_key").eqNullSafe(F.col("_text_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    # Rows repeated as a whole pass the join together; one of them stays.
    nth = F.row_number().over(W.partitionBy("_text_key", "_doc_id").orderBy("_text_key"))
    return (docs.withColumn("_key", F.xxhash64("text")).join(kept, same)
            .withColumn("_nth", nth).where("_nth = 1").select(docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes passages of 100 bytes that occur earlier in the corpus out of the texts.

    Characters that a passage's edge cuts in two go as well.
    """

    @F.pandas_udf("string")
    def whole_characters(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: None if b is None else b.decode(errors="ignore"))

    rest = repeated_passages.remove_repeats(docs.drop("n_chars"))
    changed = F.col("repeats.n_removed") > 0
    text = F.when(changed, whole_characters(F.when(changed, F.col("repeats.kept")))).otherwise(F.col("text"))
    return rest.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = found.where("contaminated").select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"))
    same = F.xxhash64("text").eqNullSafe(F.col("_text_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    return docs.join(hit, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids with their places in training sequences."""
    return packing.pack(packing.pieces(docs, packing.tokenizer_path()))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table of ``folder`` and returns the last one's result."""
    folder = folder.rstrip("/")
    work = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
