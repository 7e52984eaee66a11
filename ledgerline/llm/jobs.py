"""The corpus operators applied to whole tables, as functions of a session and a folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import (
    clusters,
    embeddings,
    fingerprints,
    html,
    licenses,
    mixing,
    near_duplicates,
    periodic_runs,
    quality,
    repeated_lines,
    tokens,
    toxicity,
    urls,
)
from ledgerline.llm.tables import read, stored

#: Texts that score at least this are toxic.
TOXIC = 0.7


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.judge_urls(read(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), shingle_words=2, similarity=0.8)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return html.main_text(read(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and the next document."""
    return fingerprints.compare_fingerprints(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of every third one are held out for measurement."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return embeddings.linked_embeddings(read(spark, folder, "embeddings"), cosine=0.95)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    return tokens.encode_and_decode(read(spark, folder, "documents"), tokenizer_path(), digests=True)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether
    it lies within the limits of its language."""
    trusted = read(spark, folder, "labels").where("quality = 1")
    documents = read(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality.judge(documents, trusted, keep_text=False)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document."""
    return licenses.license_labels(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources, half as large again."""
    return mixing.mix(read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its cluster, its squared distance to the centroid, and how tight clusters are."""
    assigned, centroids = clusters.cluster_vectors(read(spark, folder, "embeddings"))
    assigned = stored(assigned, "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # Distances fit 64 bits each; where their sum does not, it is left out.
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("sum"))
    total = Window.partitionBy()
    inertia = sums.select(
        "cluster", F.col("sum").try_cast("long").alias("cluster_inertia"), F.sum("sum").over(total).try_cast("long").alias("inertia")
    )
    return (
        assigned.join(F.broadcast(inertia), "cluster")
        .join(F.broadcast(named), "cluster")
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    )


def repeated_runs(documents: DataFrame) -> DataFrame:
    """The runs of every text, its strongest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))

    def stronger(a, b):
        more = a["length"] * b["period"] - b["length"] * a["period"]
        order = F.when(more != 0, -F.signum(more))
        order = order.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        return order.otherwise(F.signum(a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort("runs", stronger), 0)
    line = lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("best")[c].alias(c) for c in ("start", "length", "period")),
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because a later one holds them too, and what is left."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
