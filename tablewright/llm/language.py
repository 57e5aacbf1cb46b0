"""Language identification by logistic regression on character n-grams.

A text's features are the TF-IDF weights of its hashed n-grams of one to three
letters.  Document frequencies are counted over all training rows.  The sparse
multinomial model is trained with follow-the-regularised-leader under an
elastic-net penalty, on at most ``SAMPLE`` distinct texts per language, and a fifth
of these sets the temperature that turns its scores into calibrated probabilities.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and
so is every text if there is nothing to learn from.  Training passes over rows
without a label or without letters.  Rows may repeat ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Distinct labelled texts per language that the model is fitted on.
SAMPLE = 800
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
CHUNK_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams in a text, in order, and how often each occurs."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    text = text or ""
    for at in range(0, len(text), CHUNK_CHARS):  # bounds the memory of very long texts
        codes = np.frombuffer(text[at : at + CHUNK_CHARS].lower().encode("utf-32-le"), dtype="<u4")
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32)
        codes = codes[letter | np.append(True, letter[:-1])].astype(np.uint64)  # one blank between words
        gram = np.zeros(len(codes), dtype=np.uint64)
        for n in range(1, 4):
            if len(codes) < n:
                break
            gram = gram[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :]
            hashed = (gram + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)
            counts += np.bincount(hashed.astype(np.int64), minlength=BUCKETS)
    there = np.nonzero(counts)[0]
    return there, counts[there]


@dataclass
class LanguageModel:
    """Weights per bucket and language, with what it takes to apply them."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[buckets]
        norm = np.sqrt(values @ values)
        return values / norm if norm else values

    def probabilities(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.features(buckets, counts) @ self.weights[buckets] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        buckets, counts = ngrams(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        shares = self.probabilities(buckets, counts)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max())
    return out / out.sum()


def _fit(
    model: LanguageModel,
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    epochs: int,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.002,
    l2: float = 0.01,
) -> None:
    """Follow the regularised leader; the penalties are ``l1`` and ``l2``."""
    z = np.zeros_like(model.weights)
    squares = np.zeros_like(model.weights)

    def leader(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    order = np.random.default_rng(0)
    features = [model.features(buckets, counts) for _, buckets, counts in rows]
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, buckets, _ = rows[i]
            weights = leader(buckets)
            error = _softmax(features[i] @ weights)
            error[label] -= 1
            gradient = features[i][:, None] * error
            grown = squares[buckets] + gradient**2
            z[buckets] += gradient - (np.sqrt(grown) - np.sqrt(squares[buckets])) / alpha * weights
            squares[buckets] = grown
    model.weights = leader(slice(None))


def _calibrate(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """Choose the temperature under which the held-back labels are likeliest.

    Each label counts as slightly uncertain, as one more row might contradict
    it; without that, rows told apart without error would ask for certainty.
    """
    scores = [(label, model.features(b, c) @ model.weights[b]) for label, b, c in rows]

    doubt = 1 / (len(scores) + 2)

    def loss(temperature: float) -> float:
        shares = [(label, np.log(_softmax(s / temperature) + 1e-300)) for label, s in scores]
        return -sum((1 - doubt) * logs[label] + doubt * logs.mean() for label, logs in shares)

    if scores:
        model.temperature = float(min(np.geomspace(0.05, 5, 40), key=loss))


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE, epochs: int = 3
) -> LanguageModel:
    """Fit a model on labelled rows."""
    text, lang = F.col(f"`{text_col}`"), F.col(f"`{lang_col}`")
    labelled = docs.where(text.isNotNull() & lang.isNotNull()).select(lang.alias("lang"), text.alias("text"))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS, dtype=np.int64)
        n = 0
        for batch in batches:
            for text in batch["text"]:
                seen[ngrams(text)[0]] += 1
            n += len(batch)
        there = np.nonzero(seen)[0]
        yield pd.DataFrame({"bucket": np.append(there, -1), "n": np.append(seen[there], n)})

    # One number per bucket, however many documents.
    counted = labelled.select("text").mapInPandas(frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {row["bucket"]: row["n"] for row in counted.collect()}
    total = found.pop(-1, 0)
    idf = np.full(BUCKETS, np.log(1 + total) + 1)
    for bucket, n in found.items():
        idf[bucket] = np.log((1 + total) / (1 + n)) + 1

    # Copies of a text count once; its hash stands for it.
    key = F.xxhash64("text")
    keys = labelled.select("lang", key.alias("key")).distinct()
    per_language = {row["lang"]: row["count"] for row in keys.groupBy("lang").count().collect()}
    languages = sorted(per_language)
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    if not languages:
        return model

    def up_to(last: dict[str, int]) -> Column:
        return F.create_map(*(F.lit(x).cast(t) for pair in last.items() for x, t in zip(pair, ("string", "long"), strict=True)))[F.col("lang")]

    # The texts with the lowest hashes are drawn; a share that surely holds them is looked through.
    share = {lang: min((1 << 63) - 1, int((2 * sample + 50) / n * 2**64) - (1 << 63)) for lang, n in per_language.items()}
    lowest: dict[str, list[int]] = {lang: [] for lang in languages}
    for row in keys.where(F.col("key") <= up_to(share)).collect():
        lowest[row["lang"]].append(row["key"])
    last = {lang: sorted(found)[:sample][-1] for lang, found in lowest.items()}
    drawn = labelled.where(key <= up_to(last)).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [ngrams(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "lang": batch["lang"],
                    "buckets": [b.astype("<i4").tobytes() for b, _ in grams],
                    "counts": [c.astype("<i4").tobytes() for _, c in grams],
                }
            )

    rows = [
        (languages.index(r["lang"]), np.frombuffer(r["buckets"], dtype="<i4"), np.frombuffer(r["counts"], dtype="<i4"))
        for r in drawn.mapInPandas(count, "lang string, buckets binary, counts binary").orderBy("lang", "buckets", "counts").collect()
        if len(r["buckets"])
    ]
    _fit(model, [r for i, r in enumerate(rows) if i % 5], epochs)
    _calibrate(model, rows[::5])
    return model


def predict(docs: DataFrame, model: LanguageModel, text: Column) -> DataFrame:
    """``docs`` with a column ``prediction``: a struct of ``lang`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return docs.select("*", of(text).alias("prediction"))


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept from training: one fold of the id's checksum."""
    return F.crc32(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))) % folds == fold


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **options) -> DataFrame:
    """Train on the rows that are not held out and predict every row.

    Returns ``<id_col>, held_out, lang_pred, score``.
    """
    model = train(docs.where(~held_out(id_col)), text_col, lang_col, **options)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), held_out(id_col).alias("held_out"), F.col(f"`{text_col}`").alias("text"))
    return predict(rows, model, F.col("text")).select(
        F.col("id").alias(id_col), "held_out", F.col("prediction.lang").alias("lang_pred"), "prediction.score"
    )
