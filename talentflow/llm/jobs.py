"""Ready-made jobs over a folder of corpus tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import (conversations, decontamination, embedding_links, inner_products, lexical_search, licenses, near_duplicates,
                            packing, page_text, quality, repeated_passages, url_filter)
from talentflow.operators.components import saved
from talentflow.session import new_work_dir

# Documents that score lower are taken for poor text.
QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 10-word windows of benchmark items, and of which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 4096 tokens, with a checksum of its ids."""
    packed = packing.pack(packing.pieces(_table(spark, folder, "documents"), packing.tokenizer_path()))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones that aren't held out."""
    scored = quality.quality_scores(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte passages that occur earlier in the corpus."""
    rest = repeated_passages.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                       F.sha2("repeats.kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which license notices each document holds, and how surely."""
    return licenses.license_notices(_table(spark, folder, "documents"))


# Hosts and paths that are decided whatever their addresses' words.
ADDRESS_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or else by its words."""
    judged = url_filter.judge_addresses(_table(spark, folder, "pages").select("page_id", "url"), ADDRESS_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return page_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of 0.95 or more."""
    return embedding_links.embedding_links(_table(spark, folder, "embeddings"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner products."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    index = saved(inner_products.bit_sliced_index(vectors, "vec_id", "embedding"))
    found = inner_products.largest_inner_products(index, vectors.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repair_conversations(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and checksum of the repaired text for each of ``conv_ids``, also those without any turn."""
    faults = saved(conversations.conversation_faults(turns))
    digests = conversations.conversation_digests(conversations.repaired_turns(turns, faults))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conv_ids.join(faults, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    path = new_work_dir(spark, "signature-index")
    lexical_search.signature_index(documents).write.parquet(path)
    return lexical_search.best_documents(spark.read.parquet(path), documents, _table(spark, folder, "benchmark"), 10)
