"""Exact token counts of texts, and of every prefix of them.

For a BPE vocabulary the last token of each prefix follows from the prefixes
before it: it is the one token that ends there and stays whole beside the last
token of what precedes it.  One pass over a text so gives the number of tokens
of every prefix, and truncation and budget questions need no further encoding:
:func:`tokens_of_prefix` and :func:`longest_prefix` read the stored counts.

Counts are stored as one signed byte per character: the change from the prefix
before.  No token of the vocabulary spans a word and the blank after it, so the
changes of a word don't depend on its surroundings and are computed once per
word and worker.

Defined cases: a null text is an empty text and has no tokens.  Special tokens'
strings inside a text are ordinary text, as is the library's default.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 4096
BLANK = "▁"
#: Words kept per worker, and the longest word that is kept.
CACHED_WORDS, CACHED_CHARS = 1_000_000, 64
#: Characters outside the vocabulary and line breaks never merge with anything.
WORDS = re.compile(f"{BLANK}*[^{BLANK}\\n]+|{BLANK}+|\\n+")


class PrefixCounter:
    """Token counts of all prefixes under a sentencepiece BPE model."""

    def __init__(self, model_file: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        normal = (
            i
            for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        )
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in normal}
        self.tokens = Automaton()  # finds the tokens that end at each character
        for token in self.scores:
            self.tokens.add_word(token, (token, len(token)))
        self.tokens.make_automaton()
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _last_merge(self, token: str) -> tuple[str, str] | None:
        """The two parts whose merge completes a token; none if it is never built."""
        if token not in self.halves:
            parts = list(token)
            while len(parts) > 2:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
                at = scores.index(max(scores))
                if scores[at] == -np.inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether both tokens are built and nothing merges across their border.

        Goes back in time from the finished tokens: before the later of their
        merges, its part at the border stood beside the other token, and might
        have merged with that instead.
        """
        scores = self.scores
        apart = len(token) == 1 or self._last_merge(token) is not None
        left, right = before, token
        if apart and before:
            apart = before + token not in scores
            while apart and (len(left) > 1 or len(right) > 1):
                # Of equal merges the leftmost comes first.
                if len(right) == 1 or (len(left) > 1 and scores[left] < scores[right]):
                    made = scores[left]
                    left = self._last_merge(left)[1]
                    apart = scores.get(left + right, -np.inf) <= made
                else:
                    made = scores[right]
                    right = self._last_merge(right)[0]
                    apart = scores.get(left + right, -np.inf) < made
        self.pairs[before, token] = apart
        return apart

    def changes(self, word: str) -> bytes:
        """How the number of tokens changes with each character of a word."""
        last, counts = [""], [0]  # of each prefix: its last token and its number of tokens
        pairs, done = self.pairs, 0
        for end, (token, length) in self.tokens.iter(word):
            if end < done:
                continue  # the prefix's last token is known
            for char in word[done:end]:  # outside the vocabulary: spelled in bytes
                last.append("")
                counts.append(counts[-1] + len(char.encode()))
            start = end + 1 - length
            before = last[start]
            apart = pairs.get((before, token))
            if apart or (apart is None and self._stay_apart(before, token)):
                last.append(token)
                counts.append(counts[start] + 1)
                done = end + 1
            else:
                done = end
        for char in word[done:]:
            counts.append(counts[-1] + len(char.encode()))
        return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:], strict=False)])

    def _joined(self, words: list[str]) -> bytes:
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            pass
        if len(self.words) > CACHED_WORDS:  # common words were met first
            self.words = dict(islice(self.words.items(), CACHED_WORDS // 2))
        own = {w: self.words.get(w) or self.changes(w) for w in dict.fromkeys(words)}
        self.words.update((w, c) for w, c in own.items() if len(w) <= CACHED_CHARS)
        return b"".join(map(own.__getitem__, words))

    def text_changes(self, text: str | None) -> bytes:
        """The changes of a whole text; the first includes the blank put before it."""
        if not text:
            return b""
        words = WORDS.findall(BLANK + text.replace(" ", BLANK))
        changes = self._joined(words)
        first = np.frombuffer(changes[:2], dtype=np.int8).sum(dtype=np.int8)
        return first.tobytes() + changes[2:]


@lru_cache(maxsize=4)
def prefix_counter(model_file: str) -> PrefixCounter:
    """The counter of a model file, loaded once per worker."""
    return PrefixCounter(model_file)


def tokens_of_prefix(changes: bytes, n_chars: int) -> int:
    """Number of tokens of the first ``n_chars`` characters."""
    return int(np.frombuffer(changes, dtype=np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(changes: bytes, budget: int) -> int:
    """Characters of the longest prefix that has ``budget`` tokens or fewer."""
    fits = np.nonzero(np.cumsum(np.frombuffer(changes, dtype=np.int8), dtype=np.int64) <= budget)[0]
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_bytes, n_tokens, prefix_changes`` of every row."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(model_file)
        for batch in batches:
            changes = [counter.text_changes(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n_bytes": batch["n_bytes"],
                    "n_tokens": [tokens_of_prefix(c, len(c)) for c in changes],
                    "prefix_changes": changes,
                }
            )

    rows = docs.select(
        F.col(f"`{id_col}`").cast("string").alias("id"),
        F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(f"`{text_col}`").alias("text"),
    )
    counted = rows.mapInPandas(count, "id string, n_bytes long, n_tokens long, prefix_changes binary")
    return counted.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_bytes", "n_tokens", "prefix_changes"
    )


def token_report(
    docs: DataFrame, model_file: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, n_bytes, n_tokens, over_limit`` of every row."""
    counts = prefix_counts(docs, model_file, id_col, text_col)
    return counts.select(id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
