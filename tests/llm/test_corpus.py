"""The whole cleaning pipeline and the classifiers' jobs over document tables, with rows planted for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logloom.llm import jobs

CLEAN, CHANGED, NUMBERS, LEAK, MISSING, EMPTY = range(1_000_001, 1_000_007)


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """The smallest tables, with one clean document more and five that must go."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    rng = random.Random(3)
    words = " ".join(r.text for r in docs.where("lang = 'en' AND text IS NOT NULL").orderBy("doc_id").limit(40).collect()).split()
    words = [w for w in words if w.isalpha()]
    clean, other = rng.sample(words, 200), rng.sample(words, 100)
    changed = [*clean[:90], "changed", *clean[91:]]
    item = spark.read.parquet(f"{source}/benchmark.parquet").where("text IS NOT NULL").orderBy(F.length("text").desc()).first().text
    planted = {CLEAN: " ".join(clean), CHANGED: " ".join(changed), NUMBERS: "12 345 ½", LEAK: " ".join([*other[:50], item, *other[50:]]), MISSING: None, EMPTY: ""}
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in planted.items()], "doc_id long, text string, lang string, source string, n_chars long")
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in docs.schema])
    docs.unionByName(rows).write.parquet(f"{folder}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, tables):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert {i for i in range(CLEAN, EMPTY + 1) if i in rows} == {CLEAN}
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert set(rows) < {r.doc_id for r in docs.select("doc_id").collect()} and len(rows) > docs.count() / 2
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for row in rows.values():
        assert list(row.token_ids) == tokenizer.encode(row.text, add_special_tokens=False).ids


def test_languages_of_documents_not_learned_from(spark, tables):
    found = jobs.document_languages(spark, tables)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    assert found.where(F.col("doc_id").isin(NUMBERS, MISSING, EMPTY)).select("lang_pred").distinct().collect() == [("und",)]
    langs = spark.read.parquet(f"{tables}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    right = found.where("held_out AND lang_pred != 'und'").join(langs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right[1] > 20 and right[0] > 0.9


def test_quality_of_documents_not_learned_from(spark, tables):
    found = jobs.document_quality(spark, tables)
    assert found.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    assert found.where("score BETWEEN 0 AND 1").count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count("quality")).first()
    assert right[1] > 5 and right[0] > 0.8
