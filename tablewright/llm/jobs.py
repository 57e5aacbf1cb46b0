"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import chat, decontamination, exact_dedup, html, language, packing, phrases, repeats, simhash, token_counts, urls, warc
from tablewright.sources.tables import read_table
from tablewright.workspace import run_dir

#: Parts of the web that are wanted or not, whatever their pages are like.
URL_RULES = [
    urls.UrlRule("org", "/", allow=True),
    urls.UrlRule("example.org", "/es/", allow=False),
    urls.UrlRule("example.org", "/en/1", allow=False),
    urls.UrlRule("com", "/fr/", allow=True),
    urls.UrlRule("com", "/de/", allow=False),
]


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items contained in documents, one row per document and item."""
    return decontamination.contained_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_main_text(read_table(spark, tables_dir, "pages"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    model = token_counts.default_tokenizer("piece_bpe_32k.model")
    return token_counts.token_report(read_table(spark, tables_dir, "documents"), model)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model of the rows not held out."""
    return language.identify(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.duplicate_report(read_table(spark, tables_dir, "documents"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return chat.perspectives(read_table(spark, tables_dir, "conversations"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, then read every record back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = run_dir(spark, "warc")
    page_id = pages.schema["page_id"].dataType
    records = warc.read_records(warc.write_archives(pages, folder), folder)
    return records.select(
        F.col("page").try_cast(page_id).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(page_id).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeated passages cover, and what is left."""
    kept = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    tokenizer = token_counts.default_tokenizer("word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word combinations that are most typical of each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's reputation."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


# Reference SQL (DuckDB dialect).
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
