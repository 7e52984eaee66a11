"""From raw documents to token ids: drop toxic and poor texts and near duplicates, mix the
sources to their weights, and encode what is left.

``run`` applies all stages to the ``documents`` of a folder.  Each stage is stored before the
next one reads it, so a lost machine costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, near_duplicates, quality, tokens, toxicity
from ledgerline.llm.jobs import TOXIC, tokenizer_path
from ledgerline.llm.tables import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below the toxicity limit."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, labels, name="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose perplexity is usual for good texts of their language."""
    judged = quality.judge(docs, read(spark, folder, "labels").where("quality = 1"), prefix="_")
    return judged.where("_good").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Of rows that are equal in ``doc_id`` and ``text`` one stays.
    """
    extra = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    copies = (
        mixing.mix(docs)
        .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"))
        .agg(F.max("copies").alias("_copies"))
        .where("_copies > 0")
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
        & (mixing.size_of("text") == F.col("_size"))
    )
    return docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return tokens.encode_and_decode(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
