"""Removes passages that occur more than once in a corpus.

Every run of ``window`` consecutive words is a suffix of its document cut at
that depth; it repeats if two suffixes share the node at that depth in the
corpus's suffix tree.  The tree is never built as a whole: each suffix goes to
the group of an anchor, the phrase of ``anchor`` words with the smallest hash
among the first ``window`` words.  Equal runs have equal anchors, neighbouring
runs mostly share theirs and travel as one row, and within a group the runs are
sorted to find the repeated ones.

Copies of a text count within a batch before anything is shuffled, as do equal
rows of different texts, so common passages don't flood their groups.  An anchor
that is very frequent, such as a stock phrase amid ever different words, has no
group of its own: its runs are counted one by one, which Spark spreads by run.
A first pass over the texts counts the anchors, so that only suffixes of frequent
ones need be stored.

Words are runs of anything but ASCII white space.  Defined cases: a null text
has no words; texts shorter than a window stay as they are; equal rows are copies
that repeat each other, and rows may repeat ids; an empty table gives none.  A text
is hashed whole by one task, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import WORD_HASHES, whole_groups, window_hashes
from tablewright.workspace import run_dir

WINDOW = 35
ANCHOR = 8
#: Bytes of a run's hash, which is compared within its anchor's group only.
HASH_BYTES = 8
#: Words that a task hashes at once.
CHUNK_WORDS = 500_000
#: Rows of an anchor that a task compares by itself.
GROUP_ROWS = 100_000

SUFFIX_SCHEMA = "anchor long, key long, check long, start int, n int, runs binary"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _suffix_rows(texts: list[tuple[int, int, np.ndarray]], window: int, anchor: int) -> pd.DataFrame:
    """One row per anchor and text: the hashes of consecutive runs that share it."""
    words = np.concatenate([t[2] for t in texts])
    sizes = np.array([len(t[2]) for t in texts])
    begins = np.cumsum(sizes) - sizes
    runs = window_hashes(words, window)
    anchors = _lowest(window_hashes(words, anchor), window - anchor + 1)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(runs)]
    place = np.arange(len(runs)) - begins[text]
    inside = place <= sizes[text] - window  # runs that cross into the next text are none
    runs, anchors, text, place = runs[inside], anchors[inside], text[inside], place[inside]
    starts = np.nonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))))[0]
    stops = np.append(starts[1:], len(runs))
    packed = runs.astype("<u8").tobytes()
    rows = pd.DataFrame(
        {
            "anchor": anchors[starts].view(np.int64),
            "key": np.array([t[0] for t in texts])[text[starts]],
            "check": np.array([t[1] for t in texts])[text[starts]],
            "start": place[starts].astype(np.int32),
            "n": (stops - starts).astype(np.int32),
            "runs": [packed[a * HASH_BYTES : b * HASH_BYTES] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)],
        }
    )
    # From the third equal row on, it is known to repeat: it needs no group.
    known = rows.groupby(["anchor", "runs"], sort=False).cumcount() > 1
    rows.loc[known, "runs"] = None
    return rows


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of words covered by repeated runs, for rows with whole anchor groups."""
    known = rows[rows["runs"].isna()]
    known = known[["key", "check", "start"]].assign(stop=known["start"] + known["n"])
    rows = rows[rows["runs"].notna()]
    sizes = rows["n"].to_numpy()
    runs = np.frombuffer(b"".join(rows["runs"]), dtype="<u8")
    group = np.repeat(pd.factorize(rows["anchor"])[0], sizes)
    order = np.lexsort((runs, group))
    same = (runs[order][1:] == runs[order][:-1]) & (group[order][1:] == group[order][:-1])
    hit = np.zeros(len(runs) + 1, dtype=bool)  # one more, so that every span ends
    hit[order[1:][same]] = True
    hit[order[:-1][same]] = True
    row = np.append(np.repeat(np.arange(len(rows)), sizes), -1)
    place = np.arange(len(row)) - np.append(np.repeat(np.cumsum(sizes) - sizes, sizes), 0)
    edge = np.append(True, row[1:] != row[:-1])
    first = np.nonzero(hit & (edge | ~np.append(False, hit[:-1])))[0]
    last = np.nonzero(hit[:-1] & (edge[1:] | ~hit[1:]))[0]
    found = rows.iloc[row[first]]
    spans = pd.DataFrame(
        {
            "key": found["key"].to_numpy(),
            "check": found["check"].to_numpy(),
            "start": found["start"].to_numpy() + place[first],
            "stop": found["start"].to_numpy() + place[last] + 1,
        }
    )
    return pd.concat([known, spans]).drop_duplicates()


def repeated_spans(
    docs: DataFrame, text: Column, folder: str, window: int = WINDOW, anchor: int = ANCHOR, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """``key, check, spans`` of every text with repeated runs.

    Texts are named by two hashes; ``spans`` are ranges of places where
    repeated runs start.  Suffixes of frequent anchors are stored below ``folder``.
    """

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A text's further copies say nothing new once there are two.
            batch = batch[batch.groupby(["key", "check"]).cumcount() < 2]
            held: list[tuple[int, int, np.ndarray]] = []
            n = 0
            for key, check, text in zip(batch["key"], batch["check"], batch["text"], strict=True):
                words = text.encode().split()
                if len(words) < window:
                    continue
                held.append((key, check, WORD_HASHES.of(words)))
                n += len(words)
                if n >= CHUNK_WORDS:
                    yield _suffix_rows(held, window, anchor)
                    held, n = [], 0
            if held:
                yield _suffix_rows(held, window, anchor)

    texts = docs.select(F.xxhash64(text).alias("key"), F.crc32(text).alias("check"), text.alias("text"))
    rows = texts.mapInPandas(suffixes, SUFFIX_SCHEMA)
    counts = rows.groupBy("anchor").count()
    frequent = stored("frequent", counts.where(F.col("count") > group_rows).select("anchor"))
    spans = (
        rows.join(frequent, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(
            lambda batches: map(_repeated, whole_groups(batches, ["anchor"])), "key long, check long, start int, stop int"
        )
    )
    if not frequent.isEmpty():
        spans = spans.union(_counted(stored("suffixes", rows.join(frequent, "anchor", "left_semi")), stored))
    return spans.groupBy("key", "check").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _counted(rows: DataFrame, stored: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """The spans of repeated runs, found by counting each run by itself."""
    known = rows.where("runs is null").select("key", "check", "start", (F.col("start") + F.col("n")).alias("stop"))
    place = F.sequence(F.lit(0), F.col("n") - 1)
    each = F.transform(place, lambda i: F.substring("runs", i * HASH_BYTES + 1, F.lit(HASH_BYTES)))
    single = rows.where("runs is not null").select("anchor", "key", "check", "start", F.posexplode(each).alias("place", "run"))
    # Read back, the counts have no partitioning, so that Spark can split the join at very frequent runs.
    again = stored("again", single.groupBy("anchor", "run").count().where("count > 1").select("anchor", "run"))
    start = F.col("start") + F.col("place")
    counted = single.join(again, ["anchor", "run"]).select("key", "check", start.alias("start"), (start + 1).alias("stop"))
    return known.union(counted)


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    anchor: int = ANCHOR,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Every document without the words that repeated runs cover.

    Returns ``<id_col>, n_words, n_removed, kept_text``, the kept words joined
    by single spaces.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # Read back, the spans have no partitioning of their own, so that Spark can
    # split the join where one text has very many copies.
    folder = run_dir(docs.sparkSession, "repeats")
    repeated_spans(docs, text, folder, window, anchor, group_rows).write.parquet(f"{folder}/spans")
    spans = docs.sparkSession.read.parquet(f"{folder}/spans")
    rows = docs.select(
        F.col(f"`{id_col}`").cast("string").alias("id"), F.xxhash64(text).alias("key"), F.crc32(text).alias("check"), text.alias("text")
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for ident, text, starts, stops in zip(batch["id"], batch["text"], batch["starts"], batch["stops"], strict=True):
                words = text.encode().split()
                n = len(words)
                if starts is not None:
                    change = np.zeros(n + 1, dtype=np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.asarray(stops) + window - 1, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    words = [w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]
                out.append((ident, n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept_text"])

    cleaned = (
        rows.join(spans, ["key", "check"], "left")
        .select("id", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
        .mapInPandas(remove, "id string, n_words long, n_removed long, kept_text string")
    )
    return cleaned.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "n_removed", "kept_text")
