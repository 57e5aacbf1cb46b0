"""Near-duplicate documents by SimHash and a binary-trie self-join.

A document's fingerprint has a bit set if more than half of its word shingles'
64-bit hashes have it set.  Two documents are linked if their fingerprints
differ in few bits; linked documents form components.

The join works on distinct fingerprints.  They are kept in several binary
tries, one for each block of bits, with that block first: of two fingerprints
that differ in ``d`` bits at most, one of ``d + 1`` blocks is equal, so some
trie holds both below the same node at the end of its first block.  These nodes
are the unit of work.  Within one, pairs of subtrees are traversed together;
their differing prefix bits add up, and a pair is left as soon as it exceeds the
allowed distance or holds a single component already.  A node with too many
fingerprints is first split into pairs of deeper nodes, which become tasks of
their own.  Only spanning links leave a task, never all pairs of a group.

Defined cases: a null text is an empty text; a document without words has
fingerprint zero and is linked like any other; with fewer words than a shingle
has, the whole sequence is the only shingle.  Rows may repeat ids.  A component
id is the smallest known id in it (null if all are null).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import whole_groups
from tablewright.llm.components import connected_components
from tablewright.workspace import cut_lineage

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints under one trie node that a task joins by itself.
NODE_ROWS = 200_000
#: Levels by which a larger node is split.
SPLIT_LEVELS = 6
#: Below this many leaves, subtrees are compared leaf by leaf.
LEAVES = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number."""
    # On bytes, lower() and split() know ASCII letters and ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    k = min(shingle_words, len(words))
    starts, stops = starts[: len(words) - k + 1].tolist(), stops[k - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):  # bounds the memory of very long texts
        part = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a (signed) long column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        out = np.array([fingerprint(t, shingle_words) for t in texts], dtype="<u8")
        return pd.Series(out.view(np.int64))

    return of(text)


class TrieJoin:
    """Links values of one sorted array that differ in ``max_bits`` bits or fewer.

    The sorted distinct values are the leaves of a binary trie; a node is a
    range of them.  ``label`` holds each leaf's component so far.
    """

    def __init__(self, values: np.ndarray, max_bits: int):
        self.values, self.max_bits = values, max_bits
        self.label = np.arange(len(values))
        self.members: dict[int, list[int]] = {}
        self._within(0, len(values))

    def _union(self, i: int, j: int) -> None:
        a, b = int(self.label[i]), int(self.label[j])
        if a == b:
            return
        of_a, of_b = self.members.pop(a, [a]), self.members.pop(b, [b])
        if len(of_a) < len(of_b):
            a, of_a, of_b = b, of_b, of_a
        self.label[of_b] = a
        of_a.extend(of_b)
        self.members[a] = of_a

    def _compare(self, a0: int, a1: int, b0: int, b1: int) -> None:
        apart = np.bitwise_count(self.values[a0:a1, None] ^ self.values[None, b0:b1])
        for i, j in zip(*np.nonzero(apart <= self.max_bits), strict=True):
            self._union(a0 + int(i), b0 + int(j))

    def _halves(self, lo: int, hi: int) -> int:
        """Where the node's leaves with the next differing bit set begin."""
        first, last = int(self.values[lo]), int(self.values[hi - 1])
        bit = (first ^ last).bit_length() - 1
        return lo + int(np.searchsorted(self.values[lo:hi], np.uint64(last >> bit << bit)))

    def _within(self, lo: int, hi: int) -> None:
        if hi - lo <= LEAVES:
            return self._compare(lo, hi, lo, hi)
        mid = self._halves(lo, hi)
        self._within(lo, mid)
        self._within(mid, hi)
        self._across(lo, mid, mid, hi)

    def _across(self, a0: int, a1: int, b0: int, b1: int) -> None:
        a, b = int(self.values[a0]), int(self.values[b0])
        free_a = (a ^ int(self.values[a1 - 1])).bit_length()
        free_b = (b ^ int(self.values[b1 - 1])).bit_length()
        if ((a ^ b) >> max(free_a, free_b)).bit_count() > self.max_bits:
            return
        one = self.label[a0]
        if (self.label[a0:a1] == one).all() and (self.label[b0:b1] == one).all():
            return
        if a1 - a0 <= LEAVES and b1 - b0 <= LEAVES:
            return self._compare(a0, a1, b0, b1)
        if free_a >= free_b and a1 - a0 > 1:
            mid = self._halves(a0, a1)
            self._across(a0, mid, b0, b1)
            self._across(mid, a1, b0, b1)
        else:
            mid = self._halves(b0, b1)
            self._across(a0, a1, b0, mid)
            self._across(a0, a1, mid, b1)


def _small_links(nodes: np.ndarray, values: np.ndarray, most: int, max_bits: int) -> list[np.ndarray]:
    """All links within nodes of ``most`` leaves or fewer, for all nodes at once."""
    found = []
    for step in range(1, most):
        near = (nodes[step:] == nodes[:-step]) & (np.bitwise_count(values[step:] ^ values[:-step]) <= max_bits)
        at = np.nonzero(near)[0]
        found.append(np.stack([values[at], values[at + step]]))
    return found


def node_links(nodes: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that span each node's components: two rows of values."""
    order = np.lexsort((values, nodes))
    nodes, values = nodes[order], values[order]
    starts = np.nonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))[0]
    sizes = np.diff(np.append(starts, len(nodes)))
    small = np.repeat(sizes <= 8, sizes)
    links = [np.empty((2, 0), dtype=np.uint64), *_small_links(nodes[small], values[small], 8, max_bits)]
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8], strict=True):
        part = values[start : start + size]
        label = TrieJoin(part, max_bits).label
        # the smallest member stands for a component, whatever order joined it
        _, first, inverse = np.unique(label, return_index=True, return_inverse=True)
        root = part[first[inverse]]
        links.append(np.stack([part, root])[:, part != root])
    return np.concatenate(links, axis=1)


def _turned(value: np.ndarray, by: int) -> np.ndarray:
    by %= 64
    return value if by == 0 else (value << np.uint64(by)) | (value >> np.uint64(64 - by))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Spanning links ``a, b`` among the distinct longs of column ``print``."""
    edges = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    blocks = list(zip(edges, edges[1:], strict=False))
    width = max(b - a for a, b in blocks)

    def bits(start: int, stop: int) -> Column:
        """Bits start to stop, counted from the highest."""
        return F.shiftrightunsigned("print", 64 - stop).bitwiseAND((1 << (stop - start)) - 1)

    leaves = prints.select(
        "print",
        F.posexplode(F.array(*(bits(a, b) for a, b in blocks))).alias("block", "lead"),
    ).withColumn("node", F.col("block") * (1 << width) + F.col("lead"))
    # There are at most (max_bits + 1) * 2 ** width nodes, however many documents.
    large = leaves.groupBy("node").count().where(F.col("count") > node_rows).select("node", F.lit(True).alias("large"))
    # Below a large node, the next levels' nodes are paired with all that are near enough.
    turned = F.expr(f"shiftleft(print, {edges[1]})")
    for i, (_, stop) in enumerate(blocks[1:], 1):
        turned = F.when(F.col("block") == i, F.expr(f"shiftleft(print, {stop % 64}) | shiftrightunsigned(print, {64 - stop})")).otherwise(turned)
    deeper = F.shiftrightunsigned(turned, 64 - SPLIT_LEVELS)
    masks = F.array(*(F.lit(m) for m in range(1 << SPLIT_LEVELS) if m.bit_count() <= max_bits))
    pairs = F.transform(
        masks,
        lambda m: F.least(F.col("deeper"), F.col("deeper").bitwiseXOR(m)) * (1 << SPLIT_LEVELS)
        + F.greatest(F.col("deeper"), F.col("deeper").bitwiseXOR(m)),
    )
    dealt = (
        leaves.join(F.broadcast(large), "node", "left")
        .withColumn("deeper", deeper)
        .withColumn("pair", F.explode(F.when(F.col("large"), pairs).otherwise(F.array(F.lit(0).cast("long")))))
        .select((F.col("node") * (1 << 2 * SPLIT_LEVELS) + F.col("pair")).alias("node"), "block", "print")
        .repartition("node")
        .sortWithinPartitions("node")
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            found = []
            for block, part in rows.groupby("block"):
                by = blocks[block][0]
                values = _turned(part["print"].to_numpy().view(np.uint64), by)
                found.append(_turned(node_links(part["node"].to_numpy(), values, max_bits), -by).view(np.int64))
            a, b = np.concatenate(found, axis=1)
            return pd.DataFrame({"a": a, "b": b})

        yield from map(links, whole_groups(batches, ["node"]))

    return dealt.mapInPandas(join, "a long, b long")


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``print, component_id`` of each distinct fingerprint of ``id, print``."""
    distinct = prints.groupBy("print").agg(F.min("id").alias("low"))
    roots = connected_components(fingerprint_links(distinct.select("print"), max_bits))
    # Stored, as are the minima, so that Spark can split the join at a large component.
    rooted = cut_lineage(
        distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
            "print", F.coalesce("root", "print").alias("root"), "low"
        )
    )
    lowest = cut_lineage(rooted.groupBy("root").agg(F.min("low").alias("component_id")))
    return rooted.join(lowest, "root").select("print", "component_id")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every row's ``<id_col>, fingerprint`` (16 hex digits) and ``component_id``."""
    prints = cut_lineage(
        docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint_column(F.col(f"`{text_col}`"), shingle_words).alias("print"))
    )
    found = prints.join(_components(prints, max_bits), "print")
    return found.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One whole row of each component, that with the smallest id, with the columns of ``docs``.

    A null id is above every other; of rows that share the smallest id, one stays.
    """
    ident, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    # Names a row by id and text, so that fingerprints are computed once and texts are not stored.
    key = F.struct(ident.isNull().alias("unknown"), ident.alias("id"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"))
    prints = cut_lineage(docs.select(key.alias("id"), fingerprint_column(text, shingle_words).alias("print")))
    stays = _components(prints, max_bits).select(F.col("component_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    kept = rows.join(stays, "key", "left_semi").dropDuplicates(["key"])
    return kept.select(*(F.col(f"row.`{name}`").alias(name) for name in docs.columns))
