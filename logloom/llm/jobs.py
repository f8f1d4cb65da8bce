"""Ready-to-run jobs over the text tables, one function ``(spark, tables_dir)`` each.

They read ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding) from ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import (
    benchmark_leaks,
    hard_negatives,
    language,
    line_dedup,
    merkle,
    page_wrappers,
    personal_data,
    pivot_search,
    quality,
    secrets,
    signature_tree,
    token_files,
    tokens,
)
from logloom.llm.components import saved, with_computed
from logloom.session import job_dir
from logloom.sources.tables import read_table


def held_out(id_col: str = "doc_id") -> Column:
    """The fixed quarter of documents that no classifier learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def word_tokenizer() -> str:
    """The vocabulary file that texts are encoded with, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by sharing 85 % of their four-word shingles."""
    return signature_tree.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, part=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one, by inner product of 1/256 steps."""
    vectors = pivot_search.integer_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 256)
    return pivot_search.top_inner_products(vectors.where("id % 50 = 0"), vectors, 5)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, exactly or but for one word."""
    return line_dedup.repeated_lines(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of personal data in every document."""
    return personal_data.find(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_wrappers.main_text(read_table(spark, tables_dir, "pages"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document and of what its tokens decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.encode(docs, word_tokenizer(), keep_ids=False).drop("text")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return benchmark_leaks.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of secrets in every document."""
    return secrets.find(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels that are not held out."""
    measured = saved(quality.statistics(read_table(spark, tables_dir, "documents")))
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = quality.score(measured, quality.fit(measured.join(labels.where(~held_out("id")), "id")))
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", predicted.alias("predicted"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector and its five best positives, up to five negatives that score almost as high.

    One label in seven is shifted first, as labels in real collections are noisy.
    """
    table = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long").alias("label")
    whole = pivot_search.integer_vectors(table, "vec_id", "embedding", 256)
    vectors = saved(whole.join(table.where("label IS NOT NULL").select(F.col("vec_id").alias("id"), label), "id"))
    return hard_negatives.mine(vectors, vectors.where("id % 100 = 0"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof for every document that it belongs to the table, tried out on a copy with changed texts.

    In the copy every fifth text, by a hash of its id, is in lower case; such a
    document must not lead to the root any more.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = with_computed(docs, leaf=merkle.record_digest(*fields, "text"), altered=F.when(changed, merkle.record_digest(*fields, lowered)))
    proved = merkle.manifest(leaves.select("doc_id", "source", "leaf", "altered"), "source", "doc_id")
    found = with_computed(proved, found=merkle.folded(F.coalesce("altered", "leaf"), F.col("steps")))
    texts = {"leaf": F.col("leaf"), "subroot": F.col("subroot"), "root": F.col("root"), "proof_sha256": merkle.proof_digest(F.col("steps")), "folded_root": F.col("found")}
    return found.select("doc_id", *(merkle.as_text(value).alias(name) for name, value in texts.items()), (F.col("found") == F.col("root")).alias("verified"))


def filed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and list each document as read back from them."""
    folder = job_dir(spark, "token_files", fresh=True)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write(read_table(spark, tables_dir, "documents"), vocabulary, folder, end_id=2)
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
