"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage is a function of (spark, docs, folder) that works on all documents its
predecessor kept. Its result is stored as Parquet and read again as the next
stage's docs. All but the last keep the columns of documents. The folder has the
tables labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.bpe import encode_documents
from sluice.llm.decontamination import find_contamination
from sluice.llm.near_duplicates import group_near_duplicates
from sluice.llm.queries import toxicity_model
from sluice.llm.secrets import redact_secrets
from sluice.llm.toxicity import CUT, toxicity_scorer
from sluice.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learnt from labels finds toxic."""
    score = toxicity_scorer(spark, toxicity_model(spark, docs, sf_dir))
    return docs.where(score(F.col("text")) < CUT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = group_near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids and these into text again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded, the text that a model sees.
    """
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return encode_documents(docs).select("doc_id", n_tokens, "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", cut_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to sf_dir/documents.parquet; stages are stored in a new folder of the shared storage."""
    folder = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
