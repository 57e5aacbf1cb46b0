"""Finds test items of a benchmark inside documents.

An item is found in a document that contains at least ``threshold`` of its
distinct word shingles.  Items are short and documents long, so the share is
taken of the item alone.  An item of fewer words than a shingle is one shingle
of its own width, looked up among the documents' runs of that many words.

Items are partitioned by size.  Each size class has a MinHash signature just
long enough to miss nothing: a document that may lack ``m`` of an item's
shingles has one of any ``m + 1`` of them, so the ``m + 1`` shingles with the
smallest hashes are looked up in every document.  A hit makes a candidate, which
is then checked on the shingles' words.

The benchmark is taken in blocks of about ``BLOCK_ITEMS`` items or ``BLOCK_BYTES``
of text, each sent to all tasks; documents are never shuffled.

Words are runs of letters and digits in lower case; in scripts written without
blanks every letter is a word.  Defined cases: items without words are never
found.  A null or empty text has no words.  Rows may repeat ids; every match is
listed.  Texts are searched whole, however long.  Without items or without
documents the result is empty.  Other columns play no part.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import WORD_HASHES, window_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_ITEMS = 50_000
BLOCK_BYTES = 32 * 1024 * 1024
#: Items of fewer words occur in ordinary text by chance.
TELLING_WORDS = 3
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, as ranges of letters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"[^\W_{UNSPACED}]+|[^\W_]")


def _words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def _shingles(words: list[str], k: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(k)), strict=False))


class ItemIndex:
    """Items by the shingles of their signatures, apart for each width of shingles."""

    def __init__(self, items: list[tuple[str | None, str | None]], shingle_words: int, threshold: float):
        self.threshold = threshold
        self.items: list[tuple[str | None, int, set]] = []
        by_width: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for ident, text in items:
            words = _words(text)
            if not words:
                continue
            width = min(shingle_words, len(words))
            hashes = np.unique(window_hashes(WORD_HASHES.of(words), width))
            size_class = 1 << (len(hashes) - 1).bit_length()  # sizes up to the next power of two
            signature = math.floor((1 - threshold) * size_class + 1e-9) + 1
            for h in hashes[:signature].tolist():
                by_width[width][h].append(len(self.items))
            self.items.append((ident, len(words), _shingles(words, width)))
        self.by_width = [(k, np.array(sorted(found), dtype=np.uint64), dict(found)) for k, found in by_width.items()]

    def find(self, text: str | None) -> Iterator[tuple[str | None, int, int, int, bool]]:
        """Items contained in a text: id, shingles found, shingles in all, words, whether they are the whole text."""
        words = _words(text)
        word_hashes = WORD_HASHES.of(words)
        for width, keys, by_hash in self.by_width:
            hashes = window_hashes(word_hashes, width)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hits = np.unique(hashes[keys[at] == hashes]).tolist()
            if not hits:
                continue
            own = _shingles(words, width)
            for i in sorted({i for h in hits for i in by_hash[h]}):
                ident, n_words, shingles = self.items[i]
                found = len(shingles & own)
                if found >= self.threshold * len(shingles) - 1e-9:
                    yield ident, found, len(shingles), n_words, n_words == len(words)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """One row per document and contained item.

    Returns ``<id_col>, <item_col>, n_found, n_shingles, containment``, the item's
    ``n_words`` and ``whole_text``: whether the document has no more words than the item.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.col(f"`{text_col}`").alias("text"))
    tests = items.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    n_items, n_bytes = tests.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n_items / block_items), math.ceil(n_bytes / BLOCK_BYTES))

    def search(block: int) -> DataFrame:
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct()
        index = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = ItemIndex(index.value, shingle_words, threshold)
            for batch in batches:
                found = [
                    (ident, *match)
                    for ident, text in zip(batch["id"], batch["text"], strict=True)
                    for match in known.find(text)
                ]
                yield pd.DataFrame(found, columns=["id", "item", "n_found", "n_shingles", "n_words", "whole_text"])

        return rows.mapInPandas(
            find, "id string, item string, n_found int, n_shingles int, n_words int, whole_text boolean"
        )

    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    return found.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.col("item").cast(items.schema[item_col].dataType).alias(item_col),
        "n_found",
        "n_shingles",
        (F.col("n_found") / F.col("n_shingles")).alias("containment"),
        "n_words",
        "whole_text",
    )


def clean_documents(docs: DataFrame, items: DataFrame, telling_words: int = TELLING_WORDS, **options) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns.

    An item of fewer than ``telling_words`` words counts only where it is the whole
    text.  Matches are found per text, so rows that share an id are judged one by one.
    """
    text_col = options.pop("text_col", "text")
    content = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.sha2(content, 256).alias("key"), F.struct("*").alias("row"))
    texts = rows.select("key", F.col(f"row.`{text_col}`").alias("text"))
    leaks = F.col("whole_text") | (F.col("n_words") >= telling_words)
    found = contained_items(texts, items, id_col="key", **options).where(leaks).select("key").distinct()
    return rows.join(found, "key", "left_anti").select("row.*")
