"""Each operator on a whole table of a folder, with its production settings.

The functions read root/documents.parquet, pages, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import warc
from sluice.llm.bpe import encode_documents, encoding_digests
from sluice.llm.decontamination import find_contamination
from sluice.llm.html_text import extract_text
from sluice.llm.near_duplicates import group_near_duplicates
from sluice.llm.quality import judge_quality
from sluice.llm.repeated_passages import remove_repeated_passages
from sluice.llm.secrets import find_secrets
from sluice.llm.toxicity import CUT, toxicity_scorer, train_toxicity_model
from sluice.llm.url_rules import judge_urls
from sluice.session import run_dir

#: (host, path, verdict)
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, root, "pages"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document an earlier one has in a passage of 50, and a digest of the rest."""
    kept = remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str):
    """A model learnt from the labels that aren't held out."""
    return train_toxicity_model(docs, _table(spark, root, "labels").where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out from training."""
    docs = _table(spark, root, "documents")
    score = toxicity_scorer(spark, toxicity_model(spark, docs, root))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return group_near_duplicates(_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and the quality verdict of every document."""
    return judge_quality(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule that fits the url of every page, and its verdict."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    return find_secrets(_table(spark, root, "documents"))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of the token ids of every document, and of what they decode to."""
    return encoding_digests(encode_documents(_table(spark, root, "documents")))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in a new folder of the shared storage and list what can be read back."""
    folder = run_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).drop("url")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, with the item and how much of it is there."""
    return find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
