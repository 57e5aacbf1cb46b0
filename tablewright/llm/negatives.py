"""Mines hard negatives: rows of another label that score nearly as high as a positive.

Components become integers, so scores are exact and the same on every machine.  An
anchor's positives are its best rows of the same label; for each of them, the
negatives are the best rows of other labels whose score lies in a window below the
positive's.

Scores come from matrix products of anchor tiles and candidate tiles, by Strassen's
recursion with seven products instead of eight.  Every task keeps the best rows of
each anchor, and these merge by a grouped top-k.  Anchors are taken in blocks of
at most ``BLOCK_VALUES`` components, each sent to all tasks; candidates are never
shuffled, and each block's result is stored before the next begins.

Defined cases: rows with a null id, label or vector, or a component that is null or
not finite, take no part.  Rows that repeat an id are one row, the one with the
smallest label, then vector.  Shorter vectors count as if zeros followed.  Ties go to
the smaller id.  An anchor without positives, or a positive without negatives, has no
rows; an empty table gives an empty result.  Further columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.workspace import run_dir

SCALE = 256
#: Components of the anchors that are sent to all tasks at once (8 bytes each).
BLOCK_VALUES = 4_000_000
#: Rows of a tile, of anchors and of candidates.
TILE = 1024
#: Products with a side this short are done directly.
LEAF = 32
LOWEST = np.iinfo(np.int64).min
NEGATIVES = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of int64 matrices, by way of doubles where these hold every sum exactly."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), dtype=np.int64)
    largest = [max(int(m.max()), -int(m.min())) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _even(m: np.ndarray) -> np.ndarray:
    """The matrix with a row and a column of zeros where their number is odd."""
    rows, columns = m.shape
    return np.pad(m, ((0, rows % 2), (0, columns % 2))) if rows % 2 or columns % 2 else m


def _quarters(m: np.ndarray) -> list[np.ndarray]:
    return [part for half in np.vsplit(m, 2) for part in np.hsplit(half, 2)]


def product(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The exact product of two int64 matrices, by Strassen's recursion."""
    rows, columns = a.shape[0], b.shape[1]
    if min(*a.shape, columns) <= leaf:
        return _direct(a, b)
    a11, a12, a21, a22 = _quarters(_even(a))
    b11, b12, b21, b22 = _quarters(_even(b))
    m1 = product(a11 + a22, b11 + b22, leaf)
    m2 = product(a21 + a22, b11, leaf)
    m3 = product(a11, b12 - b22, leaf)
    m4 = product(a22, b21 - b11, leaf)
    m5 = product(a11 + a12, b22, leaf)
    m6 = product(a21 - a11, b11 + b12, leaf)
    m7 = product(a12 - a22, b21 + b22, leaf)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


class Best:
    """The ``keep`` highest scores of each of many groups, ties to the smaller id."""

    def __init__(self, groups: int, keep: int):
        self.keep = keep
        self.group = self.score = self.ident = np.empty(0, dtype=np.int64)
        #: The last score and id of a full group; what comes after them is of no use.
        self.floor = np.full(groups, LOWEST)
        self.last = np.full(groups, np.iinfo(np.int64).max)

    def add(self, group: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        floor = self.floor[group]
        useful = (score > floor) | ((score == floor) & (ident < self.last[group]))
        if not useful.any():
            return
        group = np.concatenate((self.group, group[useful]))
        score = np.concatenate((self.score, score[useful]))
        ident = np.concatenate((self.ident, ident[useful]))
        order = np.lexsort((ident, ~score, group))
        group, score, ident = group[order], score[order], ident[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.keep
        self.group, self.score, self.ident = group[kept], score[kept], ident[kept]
        full = place == self.keep - 1
        self.floor[group[full]], self.last[group[full]] = score[full], ident[full]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, cut or filled with zeros to ``width``."""
    sizes = np.fromiter(map(len, vectors), dtype=np.int64, count=len(vectors))
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), dtype=np.int64)
    if sizes.any():
        out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate(list(vectors))
    return out[:, :width]


def _slices(n: int) -> Iterator[slice]:
    return (slice(i, min(i + TILE, n)) for i in range(0, n, TILE))


class Anchors:
    """A block of anchors, and the positives found for them."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy(dtype=np.int64)
        self.labels = rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"], max(map(len, rows["vector"]), default=0))

    def positives(self, batches: Iterator[pd.DataFrame], keep: int) -> Best:
        """The best rows of the same label for each anchor; only these are multiplied."""
        best = Best(len(self.ids), keep)
        own = {label: np.flatnonzero(self.labels == label) for label in np.unique(self.labels)}
        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), _matrix(batch["vector"], self.vectors.shape[1])
            for label, at in batch.groupby("label").indices.items():
                anchors = own.get(label, ())
                for a in (anchors[s] for s in _slices(len(anchors))):
                    for c in (at[s] for s in _slices(len(at))):
                        scores = product(self.vectors[a], vectors[c].T)
                        i, j = np.nonzero((scores >= best.floor[a][:, None]) & (self.ids[a][:, None] != ids[c]))
                        best.add(a[i], scores[i, j], ids[c[j]])
        return best

    def negatives(self, batches: Iterator[pd.DataFrame], low: np.ndarray, high: np.ndarray, keep: int) -> Best:
        """The best rows of other labels in the window of each anchor and slot."""
        slots = low.shape[1]
        best = Best(low.size, keep)
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            vectors = _matrix(batch["vector"], self.vectors.shape[1])
            for a in _slices(len(self.ids)):
                for c in _slices(len(ids)):
                    scores = product(self.vectors[a], vectors[c].T)
                    scores[self.labels[a][:, None] == labels[c]] = LOWEST
                    for slot in range(slots):
                        group = np.arange(a.start, a.stop) * slots + slot
                        least = np.maximum(low[a, slot], best.floor[group])
                        i, j = np.nonzero((scores >= least[:, None]) & (scores <= high[a, slot][:, None]))
                        best.add(group[i], scores[i, j], ids[c][j])
        return best


def _usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` with integer components, one row per id."""
    vector = F.col(f"`{vector_col}`")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = rows.where(F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & vector.isNotNull() & ~odd)
    return (
        given.groupBy(F.col(f"`{id_col}`").cast("long").alias("id"))
        .agg(
            F.min(
                F.struct(
                    F.col(f"`{label_col}`").alias("label"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                )
            ).alias("row")
        )
        .select("id", "row.label", "row.vector")
    )


def _merged(found: DataFrame, groups: list[str], score: str, ident: str, keep: int) -> DataFrame:
    """The best rows of each group from those of all tasks, with their ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), ident)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    rows: DataFrame,
    anchor_every: int,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = SCALE,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Up to ``negatives`` rows for each anchor and each of its ``positives``.

    Anchors are the rows whose id is divisible by ``anchor_every``.  Scores of negatives
    lie between the two per cents of ``window`` of the positive's score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "hard_negatives")
    _usable(rows, id_col, label_col, vector_col, scale).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    anchors = vectors.where(F.col("id") % anchor_every == 0)
    values = anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = max(1, math.ceil(values / block_values))

    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast(part)

        def find_positives(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            best = Anchors(sent.value).positives(batches, positives)
            yield pd.DataFrame({"anchor": best.group, "id": best.ident, "score": best.score})

        found = vectors.mapInPandas(find_positives, "anchor long, id long, score long")
        chosen = _merged(found, ["anchor"], "score", "id", positives).toPandas()
        # A missing positive has a negative score, for which the window is empty.
        ids, scores = (np.full((len(part), positives), -1) for _ in range(2))
        at = chosen["anchor"].to_numpy(), chosen["rank"].to_numpy() - 1
        ids[at], scores[at] = chosen["id"], chosen["score"]
        known = spark.sparkContext.broadcast((ids, scores))

        def find_negatives(batches: Iterator[pd.DataFrame], sent=sent, known=known) -> Iterator[pd.DataFrame]:
            anchors, (ids, scores) = Anchors(sent.value), known.value
            low, high = -(-window[0] * scores // 100), window[1] * scores // 100
            best = anchors.negatives(batches, low, high, negatives)
            yield pd.DataFrame({
                "anchor_id": anchors.ids[best.group // positives],
                "positive_id": ids.ravel()[best.group],
                "negative_id": best.ident,
                "positive_score": scores.ravel()[best.group],
                "negative_score": best.score,
            })

        found = vectors.mapInPandas(find_negatives, NEGATIVES)
        mined = _merged(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
        mined.write.parquet(f"{folder}/mined/block={block}")
    return spark.read.schema(f"{NEGATIVES}, rank int").parquet(f"{folder}/mined").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
