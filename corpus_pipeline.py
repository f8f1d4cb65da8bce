"""Cleaning a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything its
predecessor kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.llm import benchmark_leaks, jobs, language, line_dedup, signature_tree, tokens
from logloom.session import drop_spent_files, job_dir
from logloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, no letters, or no clear winner."""
    found = language.identify(docs, language.learn(docs.where(~jobs.held_out())))
    return found.where("lang_accepted").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one, and drop documents of which nothing is left."""
    return line_dedup.without_repeated_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = signature_tree.near_duplicates(docs.select("doc_id", "text"), shingle=5, part=80)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaked = benchmark_leaks.leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left: the documents with the ids of their tokens."""
    return tokens.encode(docs, jobs.word_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = job_dir(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        drop_spent_files(spark)
    return docs
