"""Runnable corpus jobs: each takes ``(spark, base)``, ``base`` holding ``<table>.parquet``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe, contamination, imatch, main_text, near_duplicates, personal, quality, secrets, spelling, toxicity, url_filter, vector_codes, warc
from keelson.llm.components import saved


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def word_tokenizer() -> str:
    """The word BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document; count its tokens and digest ids and decoded text."""
    coded = bpe.encode_documents(table(spark, base, "documents"), word_tokenizer())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def fingerprints_with_edits(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and its edited form, and say how alike they are."""
    return imatch.compare_with_edits(table(spark, base, "documents"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Count and place the credentials in every document."""
    found = secrets.find_secrets(table(spark, base, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("base_spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(secrets.spelled(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        secrets.spelled(F.col("spans")).alias("spans"),
    )


# Which parts of the crawl may be used: hosts by top-level domain, some languages apart.
CRAWL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every page's URL by the crawl rules."""
    pages = table(spark, base, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    return warc.archive_and_read(table(spark, base, "pages").select("page_id", "url", "html"))


def near_duplicates_by_group(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, named by its least id."""
    return near_duplicates.group_documents(table(spark, base, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how closely it matches."""
    return contamination.find_items(table(spark, base, "documents"), table(spark, base, "benchmark"))


def _learned(labels: DataFrame, column: str, folds: int, held_out: int) -> DataFrame:
    """The labels that may be learned from: all but those of the held-out fold."""
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != held_out
    return labels.where(kept).select("doc_id", F.col(column).alias("label"))


def _judged(scored: DataFrame, folds: int, held_out: int, least: float) -> DataFrame:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return scored.select(
        "doc_id",
        F.coalesce(fold == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out."""
    labels = _learned(table(spark, base, "labels"), "quality", 5, 0)
    return _judged(quality.score_quality(table(spark, base, "documents"), labels), 5, 0, 0.3)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's toxicity; a third of the labels is held out."""
    labels = _learned(table(spark, base, "labels"), "toxic", 3, 1)
    scored = toxicity.score_toxicity(table(spark, base, "documents").select("doc_id", "text"), labels)
    return _judged(scored.withColumnRenamed("toxicity", "score"), 3, 1, 0.7)


def article_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, and its length."""
    texts = main_text.extract_main_text(table(spark, base, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def vector_codes_by_label(spark: SparkSession, base: str) -> DataFrame:
    """The code of every usable vector, its error, its label's error and a digest of the codebooks."""
    vectors = table(spark, base, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(vectors)
    spelled = ",".join(str(x) for book in books for x in book.ravel())
    codes = saved(vector_codes.encode_vectors(vectors, books))
    # The saved totals are small unless labels are many, so Spark can tell whether to broadcast them.
    totals = saved(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(spelled.encode()).hexdigest()).alias("codebooks_sha256")
    )


def words_with_slips(docs: DataFrame) -> DataFrame:
    """The words of all texts, lower-cased from A to Z, where one in 97 has lost a letter.

    Which word loses which letter follows from the word and its document, so that a
    corpus of clean texts holds misspellings to be found again.
    """
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    text = F.translate("text", capitals, capitals.lower())
    words = docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    hashed = words.withColumn("h", F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary")))
    at = (F.col("h") % F.length("word")).cast("int")
    slipped = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return hashed.select(F.when(F.col("h") % 97 == 0, slipped).otherwise(F.col("word")).alias("word"))


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Words of the documents with the more frequent spelling that each is one letter away from."""
    counted = words_with_slips(table(spark, base, "documents")).groupBy("word").agg(F.count("*").alias("n"))
    return spelling.group_variants(saved(counted.where((F.length("word") >= 5) & (F.col("n") >= 3))))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Count and place the personal data in every document, with the terms that would give it away."""
    found = personal.find_personal_data(table(spark, base, "documents").select("doc_id", "text"))

    def count(number: int, kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(i, k) for i, k in enumerate(personal.PATTERNS)),
        F.sha2(personal.spelled(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        personal.spelled(F.col("spans")).alias("spans"),
    )
