"""Exact de-duplication of texts, by full content, without hot groups.

Equal texts are combined in three steps: within each task, then per salt
(so that the copies of one text arriving from many tasks meet in many tasks),
then over the salts.  Every step groups by the text itself; the SHA-256 digest
only leads the grouping key, which keeps comparisons short.

Defined cases: a null text equals the empty text.  The row with the largest id
stays; a null id is below every other.  Rows that repeat both id and text are
one document in the report (they share every value), and one row remains of
them in :func:`distinct_documents`.  An empty table gives an empty result.
Further columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def _content(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`"), F.lit(""))


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256), ``keep_id``, ``group_size``."""
    ident = F.col(f"`{id_col}`")
    rows = docs.select(
        F.unhex(F.sha2(_content(text_col), 256)).alias("digest"),
        F.pmod(F.xxhash64(ident), F.lit(salts)).alias("salt"),
        _content(text_col).alias("content"),
        ident.alias("id"),
    )
    salted = rows.groupBy("digest", "salt", "content").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    whole = salted.groupBy("digest", "content").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    return whole.select("digest", "keep_id", "group_size")


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Every row with the id of the copy that stays, the number of copies and the digest.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.unhex(F.sha2(_content(text_col), 256)).alias("digest"))
    return rows.join(text_groups(docs, id_col, text_col, salts), "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The whole rows that stay: one per distinct text, with the columns of ``docs``."""
    ident = F.col(f"`{id_col}`")
    others = [F.col(f"`{name}`") for name in docs.columns if name != text_col]
    rows = docs.select(
        F.unhex(F.sha2(_content(text_col), 256)).alias("digest"),
        F.pmod(F.xxhash64(ident), F.lit(salts)).alias("salt"),
        _content(text_col).alias("content"),
        F.struct(ident.isNotNull().alias("known"), ident.alias("id")).alias("rank"),
        F.struct(F.col(f"`{text_col}`").isNotNull().alias("filled"), F.struct(*others).alias("others")).alias("row"),
    )
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank")
    )
    whole = salted.groupBy("digest", "content").agg(F.max_by("row", "rank").alias("row"))
    return whole.select(
        *(
            (F.when(F.col("row.filled"), F.col("content")) if name == text_col else F.col(f"row.others.`{name}`")).alias(name)
            for name in docs.columns
        )
    )
