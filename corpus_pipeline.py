"""Clean a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. ``base`` is the
folder with the tables ``labels`` and ``benchmark``. All stages but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe, contamination, near_duplicates, secrets, toxicity
from keelson.llm.components import saved
from keelson.llm.queries import table, word_tokenizer

MOST_TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the toxicity network rejects."""
    labels = table(spark, base, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(docs, labels).where(F.col("toxicity") < MOST_TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    # Texts are told by their digest, as ids may be missing or repeated.
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    texts = docs.select(digest.alias("doc_id"), "text")
    leaks = contamination.find_items(texts, table(spark, base, "benchmark")).select(F.col("doc_id").alias("__leak"))
    return docs.join(saved(leaks.distinct()), digest == F.col("__leak"), "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask credentials in the texts; the stated length follows."""
    found = secrets.find_secrets(docs).withColumn("text", secrets.redact(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        masked = F.when(F.size("spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        found = found.withColumn("n_chars", masked.otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers, and their number."""
    coded = bpe.encode_documents(docs, word_tokenizer())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = table(spark, base, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
