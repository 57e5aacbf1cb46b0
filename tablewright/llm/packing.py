"""Packing of tokenised documents into training sequences by bin completion.

Documents longer than a sequence are cut; every other one stays whole.  A task
fills sequences around the largest piece left: it enumerates the fillings of
the free room that no other filling dominates, least waste first, and searches
on by branch and bound.  One filling dominates another if its pieces can take the
place of the other's, each of one or several that are no longer together.  The
best of a best-fit packing and a few plain descents, which any number of pieces
allows, is the first incumbent.  A branch ends as soon as its waste proves that
it can't save a sequence, and the search ends when the incumbent reaches the
lower bound, or with the incumbent when its steps are used up; their number
grows with the pieces.

Only lengths take part in the packing, so a task works on the number of pieces
of each length.  Every task leaves at most one sequence with much room; rows are
dealt evenly to tasks of about ``TASK_PIECES``.

Defined cases: a null text is an empty text, whose piece is the end token alone.
Rows may repeat ids; each is packed.  An empty table gives no rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import cut_lineage

SEQUENCE = 2048
END_ID = 0
TASK_PIECES = 50_000
#: Steps (pieces tried) of a search, and those added for every piece of the task: a
#: descent to a whole packing takes a few per piece.
SEARCH_STEPS = 1_000_000
PIECE_STEPS = 20
#: Steps for one filling of a first descent, which then takes the longest pieces that fit.
FILLING_STEPS = 50_000
#: First descents let a pair of pieces waste one in so many tokens of a sequence.
PAIR_WASTES = (4096, 16, 8, 6, 4)
#: Words whose ids a worker keeps.
CACHED_WORDS = 1_000_000
#: No token spans white space, so these chunks are encoded on their own.
CHUNKS = re.compile(r"[^ \t\n\r]+")


class WordEncoder:
    """Token ids of texts as little-endian bytes; common words are encoded once."""

    def __init__(self, tokenizer_file: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.cached_words = cached_words
        self.words: dict[str, bytes] = {}

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word; those met first, which are the common ones, are kept."""
        new = [w for w in dict.fromkeys(words) if w not in self.words]
        coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        learnt = {w: np.array(c.ids, dtype="<u4").tobytes() for w, c in zip(new, coded, strict=True)}
        self.words.update(islice(learnt.items(), max(0, self.cached_words - len(self.words))))
        return {w: self.words.get(w) or learnt.get(w, b"") for w in dict.fromkeys(words)}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for text in texts:
            words = CHUNKS.findall(text or "")
            try:
                yield b"".join(map(self.words.__getitem__, words))
            except KeyError:
                yield b"".join(map(self._encoded(words).__getitem__, words))


@lru_cache(maxsize=4)
def word_encoder(tokenizer_file: str, cached_words: int = CACHED_WORDS) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return WordEncoder(tokenizer_file, cached_words)


def _best_fit(counts: np.ndarray, size: int) -> list[list[int]]:
    """Best-fit decreasing: each piece goes to the fullest sequence that takes it."""
    rooms: dict[int, list[int]] = {}  # free room -> sequences
    free = np.zeros(size + 1, dtype=bool)
    packed: list[list[int]] = []
    for length in range(len(counts) - 1, 0, -1):
        for _ in range(int(counts[length])):
            at = int(free[length:].argmax()) + length
            if free[at]:
                bin_ = rooms[at].pop()
                free[at] = bool(rooms[at])
            else:
                at, bin_ = size, len(packed)
                packed.append([])
            packed[bin_].append(length)
            if left := at - length:
                rooms.setdefault(left, []).append(bin_)
                free[left] = True
    return packed


def _lower_bound(counts: np.ndarray, size: int) -> int:
    """No packing has fewer sequences (Martello and Toth's bound L2).

    For every ``least``: pieces over half a sequence never share one, and what they
    leave free is of use to pieces of at least ``least`` only where one of these fits.
    """
    lengths = np.arange(size + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    half = size // 2
    least = np.arange(half + 1)
    below = np.maximum(least - 1, 0)  # there are no pieces of length 0
    open_room = (number[size - least] - number[half]) * size - (tokens[size - least] - tokens[half])
    more = -((open_room - (tokens[half] - tokens[below])) // size)
    return int(number[size] - number[half] + max(0, more.max()))


class _Search:
    """Branch and bound over the fillings of one sequence after another.

    Sets of lengths and of sums are integers whose bit ``n`` stands for ``n``.
    """

    def __init__(self, counts: np.ndarray, size: int, steps: int):
        self.counts: list[int] = counts.tolist()
        self.left = sum(self.counts)
        self.there = sum(1 << n for n, count in enumerate(self.counts) if count)
        self.size, self.steps = size, steps
        #: Waste of all sequences together up to which a packing is of use.
        self.allowed = 0

    def take(self, length: int) -> None:
        self.left -= 1
        self.counts[length] -= 1
        if not self.counts[length]:
            self.there ^= 1 << length

    def put(self, length: int) -> None:
        self.left += 1
        if not self.counts[length]:
            self.there ^= 1 << length
        self.counts[length] += 1

    def sums(self) -> dict[int, int]:
        """By length: the sums that pieces up to this length can have.

        Under 0 stand the sums of all pieces, mirrored: bit ``size - n`` for ``n``.
        """
        found, all_sums, within, there = {}, 1, (2 << self.size) - 1, self.there
        while there:
            length = (there & -there).bit_length() - 1
            there &= there - 1
            copies, count = 1, min(self.counts[length], self.size // length)
            while count:
                copies = min(copies, count)
                all_sums |= all_sums << copies * length & within
                count -= copies
                copies *= 2
            found[length] = all_sums
        found[0] = int(f"{all_sums:0{self.size + 1}b}"[::-1], 2)
        self.steps -= len(found)
        return found

    def dominated(self, filling: list[int], waste: int) -> bool:
        """Whether a piece left fits in place of some shorter ones, several as long, or none."""
        one, several = 0, 0  # sums of one piece, and of several
        for length in filling:
            several |= (one | several) << length
            one |= 1 << length
        longer, spread = (1 | one | several) << 1 if waste else 0, 1
        while spread < waste:
            step = min(spread, waste - spread)
            longer |= longer << step
            spread += step
        return bool((several | longer) & self.there)

    def fillings(self, room: int, wasted: int, sums: dict[int, int]) -> Iterator[list[int]]:
        """All undominated fillings of ``room``, least waste first.

        The pieces of a filling are taken while it is in use.  ``wasted`` is the
        waste of the sequences before.
        """
        top = (self.there & (2 << room) - 1).bit_length() - 1
        targets = sums[top] & (2 << room) - 1 if top > 0 else 1
        while targets:
            target = targets.bit_length() - 1
            targets ^= 1 << target
            filling: list[int] = []
            rest = top = target
            while wasted + room - target <= self.allowed and self.steps > 0:
                self.steps -= 1
                length = 0
                if rest:
                    # The longest piece whose remainder is a sum of others, too.
                    fits = self.there & sums[0] >> self.size - rest & (2 << min(top, rest)) - 1
                    length = max(0, fits.bit_length() - 1)
                elif not self.dominated(filling, room - target):
                    yield filling
                if length and sums[length] >> rest & 1:
                    self.take(length)
                    filling.append(length)
                    rest -= length
                    top = length
                elif filling:
                    top = filling.pop()
                    self.put(top)
                    rest += top
                    top -= 1
                else:
                    break
            for length in filling:
                self.put(length)
            if wasted + room - target > self.allowed or self.steps <= 0:
                return


def _descent(counts: np.ndarray, size: int, pair_waste: int) -> list[list[int]]:
    """A whole packing by one filling for each sequence, without a way back.

    A single piece that wastes ``pair_waste`` at most goes before fillings of many
    pieces: these use up the short pieces that later sequences need.
    """
    search = _Search(counts, size, 0)
    search.allowed = size
    packed: list[list[int]] = []
    sums, known = search.sums(), search.left
    while search.left:
        if search.left < known - known // 16:
            sums, known = search.sums(), search.left
        sequence = [search.there.bit_length() - 1]
        search.take(sequence[0])
        room = size - sequence[0]
        longest = (search.there & (2 << room) - 1).bit_length() - 1
        search.steps = FILLING_STEPS
        if longest > 0 and room - longest > pair_waste:
            # The filling's pieces stay taken, as its search isn't resumed.
            filling = next(search.fillings(room, 0, sums), None)
            if filling is not None:
                sequence += filling
                room -= sum(filling)
        while (longest := (search.there & (2 << room) - 1).bit_length() - 1) > 0:
            search.take(longest)
            sequence.append(longest)
            room -= longest
        packed.append(sequence)
    return packed


def pack_lengths(
    lengths: np.ndarray, size: int = SEQUENCE, steps: int = SEARCH_STEPS, piece_steps: int = PIECE_STEPS
) -> list[list[int]]:
    """Sequences, as lists of lengths, that hold all pieces; as few as the search finds."""
    counts = np.bincount(lengths, minlength=size + 1)
    total = int(np.asarray(lengths, dtype=np.int64).sum())
    best = _best_fit(counts, size)
    bound = _lower_bound(counts, size)
    for share in PAIR_WASTES:
        if len(best) > bound:
            best = min(best, _descent(counts, size, size // share), key=len)
    if len(best) <= bound:
        return best
    search = _Search(counts, size, steps + piece_steps * len(lengths))
    search.allowed = (len(best) - 1) * size - total
    # One level per sequence: its largest piece, its filling, the fillings still to
    # try, the waste up to it, and the sums known there with the pieces left then.
    levels: list[tuple[int, list[int], Iterator[list[int]], int, dict[int, int], int]] = []
    wasted, sums, known = 0, search.sums(), search.left
    while True:
        if search.left:
            if search.left < known - known // 16:
                sums, known = search.sums(), search.left
            largest = search.there.bit_length() - 1
            search.take(largest)
            untried = search.fillings(size - largest, wasted, sums)
        else:
            best = [[largest, *filling] for largest, filling, *_ in levels]
            if len(best) <= bound:
                return best
            # A packing saves a sequence only if its whole waste stays within this.
            search.allowed = (len(best) - 1) * size - total
            largest, _, untried, wasted, sums, known = levels.pop()
        while (filling := next(untried, None)) is None:
            search.put(largest)
            if not levels:
                return best
            largest, _, untried, wasted, sums, known = levels.pop()
        levels.append((largest, filling, untried, wasted, sums, known))
        wasted += size - largest - sum(filling)


def cut_pieces(
    docs: DataFrame, tokenizer_file: str, size: int, id_col: str, text_col: str, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` of every document's pieces."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file, cached_words)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for ident, ids in zip(batch["id"], encoder.encode(batch["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((ident, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(cut, "id string, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = SEQUENCE,
    task_pieces: int = TASK_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Cut and pack every document; each worker keeps the ids of ``cached_words`` words.

    Returns per piece ``<id_col>, piece, start, length, ids_crc32, sequence_id,
    offset``: where it begins in its document, and its sequence and place there.
    """
    pieces = cut_lineage(cut_pieces(docs, tokenizer_file, size, id_col, text_col, cached_words))
    tasks = max(1, round(pieces.count() / task_pieces))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        given = [batch for batch in batches if len(batch)]
        if not given:
            return
        rows = pd.concat(given, ignore_index=True)
        rows = rows.sort_values(["length", "id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        packed = pack_lengths(lengths, size)
        flat = np.array([n for sequence in packed for n in sequence])
        sizes = np.array([len(sequence) for sequence in packed])
        ends = np.cumsum(flat)
        firsts = np.cumsum(sizes) - sizes
        offsets = ends - flat - np.repeat((ends - flat)[firsts], sizes)
        # Places in order of length meet the rows, which are in that order too.
        order = np.argsort(flat, kind="stable")
        rows["sequence_id"] = rows["task"] * (1 << 40) + np.repeat(np.arange(len(packed)), sizes)[order]
        rows["offset"] = offsets[order]
        yield rows.drop(columns="task")

    placed = (
        pieces.repartition(tasks)
        .withColumn("task", F.spark_partition_id().cast("long"))
        .mapInPandas(
            pack,
            "id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )
    return placed.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *placed.columns[1:])
