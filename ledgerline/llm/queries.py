"""Jobs over the document, page and embedding tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import collocations, decontamination, language, nearest_neighbours, packing, personal_data, quality, tokens, toxicity
from ledgerline.llm import similar_documents as similarity
from ledgerline.llm.sampling import bounded_sample, in_held_out_fold
from ledgerline.llm.stored import broadcast_if_small, stored
from ledgerline.session import new_run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", in_held_out_fold())
    model = language.fit_languages(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language.predict_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = _table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        tokens.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """How likely every document is toxic, learned from the labels of three of four folds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", in_held_out_fold().alias("held_out"))
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(~in_held_out_fold()).dropna()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    # Ids are drawn first, so that only the texts learned from are joined.
    drawn = stored(bounded_sample(labels, "toxic", toxicity.PER_CLASS), "toxicity-labels")
    model = toxicity.fit_toxicity(stored(docs.join(broadcast_if_small(drawn), "doc_id"), "toxicity-texts"), class_counts=counts)
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is a multiple of 50."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    docs = _table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", quality.quality(F.col("text"), quality.fit_quality(docs)).alias("score"))
    return scored.withColumn("keep", F.col("score") >= quality.KEPT_FROM)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    folder = new_run_folder(spark, "spans")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    personal_data.with_candidates(docs).select("doc_id", "_spans").write.parquet(folder)
    found = spark.read.parquet(folder)
    spans = personal_data.decided(F.col("_spans"), personal_data.fit_spans(found))
    exact = F.filter("_spans", lambda x: x["votes"].isNull())
    return found.select(
        "doc_id",
        *(personal_data.span_count(F.col("_spans"), kind).alias(f"n_{kind}") for kind in personal_data.EXACT),
        F.sha2(personal_data.described(exact), 256).alias("base_sha256"),
        personal_data.described(spans).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most closely tied phrases of two or three words in every language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and how much of it."""
    return decontamination.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.9 between their three-word shingles."""
    return similarity.similar_documents(_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)
