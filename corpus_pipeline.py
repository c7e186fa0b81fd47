"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, secrets are masked, and the rest is packed.  Each stage takes
(spark, docs, data_dir) and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontamination import benchmark_overlap
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.packing import pack_documents
from keelson.llm.secrets import labelled_findings, masked, network_from, secret_spans
from keelson.llm.toxicity import toxicity, train_toxicity
from keelson.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labels table, is below one half."""
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select(F.struct("*").alias("doc"), toxicity(F.col("text"), model).alias("score"))
    return scored.where("score < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are compared one by one, also those that share an id or have none.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = near_duplicates(rows.select("row", F.col("doc.text").alias("text")), id_col="row").select("row", "component_id")
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.xxhash64("doc.text"), F.col("row").alias("row"))
    first = rows.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(F.min("order").alias("order"))
    return rows.join(first.select("order.row"), "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark table."""
    whole = docs.select(F.struct("*").alias("doc"), F.col("text"))
    found = benchmark_overlap(whole, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where("overlap.n_hit = 0").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets in their texts masked and their lengths brought up to date."""
    network = network_from(labelled_findings(docs))
    found = docs.select(F.struct("*").alias("doc"), secret_spans(F.col("text"), network).alias("spans"))
    found = found.select("doc", "spans", masked(F.col("doc.text"), F.col("spans")).alias("masked"))
    length = F.when(F.size("spans") > 0, F.length("masked")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("masked"), "n_chars": length}
    return found.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each remaining document's tokens stand in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result written before the next starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
