"""The corpus operators applied to the stored tables; each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelkit.llm import decontamination, exact_dedup, html_text, language_model, mixing, near_dedup, packing, quality_rules, repeated_text, secrets, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(n: int = 5) -> Column:
    """A document's fold, the same for all rows with its number."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(n - 1))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(toxicity.labelled_sample(docs.where(_fold() != 0), _table(spark, folder, "labels").where(_fold() != 0)))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "patterns")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, folder, "pages"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    rows = exact_dedup.group_copies(exact_dedup.digests(_table(spark, folder, "documents")))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.taken_words(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences; the tokenizer defaults to one in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), path)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.count_secrets(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of documents that share most of its word sequences."""
    return near_dedup.group_similar(_table(spark, folder, "documents")).drop("_key")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of four of five folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold() != 1).alias("train"))
    return language_model.score(docs).withColumn("train", ~F.col("train")).withColumnRenamed("train", "held_out")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats text from earlier in the corpus, and a hash of the rest."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents"), keep_text=False).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat passages of the benchmark's items, and of which."""
    rows = decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
