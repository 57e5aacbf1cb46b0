"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)``.  All but the last return the rows
that stay, with the columns of ``documents``; the last packs them.  ``run``
stores each stage's result in the shared folder and reads it again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontamination, exact_dedup, language, packing, simhash, token_counts
from tablewright.sources.tables import read_table
from tablewright.workspace import run_dir

#: Fewer than by default, as the workers also hold what earlier stages left in memory.
CACHED_WORDS = 100_000


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language; mixed and very short texts stay."""
    model = language.train(docs.where(~language.held_out()))
    judged = language.predict(docs.select(F.struct("*").alias("doc")), model, F.col("doc.text"))
    return judged.where(F.col("prediction.lang") != language.UNKNOWN).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_documents(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return decontamination.clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    tokenizer = token_counts.default_tokenizer("word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, cached_words=CACHED_WORDS)


STAGES = [
    ("language identification", known_language),
    ("exact de-duplication", distinct_texts),
    ("near-duplicate removal", distinct_fingerprints),
    ("benchmark decontamination", without_test_items),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
