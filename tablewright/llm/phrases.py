"""Finds word pairs and longer phrases that occur together more often than apart.

Every word occurrence opens a window of the words that follow it in its piece of
text, padded with nulls.  Only these longest windows are counted; ``ROLLUP`` over
their columns then gives the counts of all shorter phrases, of single words and of
all words of a language.

Most windows are unique and would cross the network for nothing.  A phrase is at most
as frequent as each run of words inside it, so runs of two words, then of three, are
counted first, by hash alone, and windows end where a run is too rare.  The frequent
runs are marked in a bit array of fixed size, which all tasks get.  Where hashes or
bits collide a window merely stays longer, so results never depend on the array.

Defined cases: a null text has no words, a null language is ``und``.  Repeated rows
count as often as they occur.  Texts are taken whole, whatever their length; an
empty table gives an empty result.  Further columns may have any name.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.workspace import cut_lineage

MOST_WORDS = 4
MIN_COUNT = 30
#: A longer phrase absorbs those inside it that occur little more often: per cent of their count.
ABSORBED_PERCENT = 80
TOP = 2000
#: Bits of the array that marks frequent runs (4 MB).  It works best with 8 or more for each
#: frequent run, but the driver holds several copies.
MARKS = 1 << 25
SALTS = 16
SCALE = 2_000_000
UNKNOWN = "und"


def _windows(docs: DataFrame, lang_col: str, text_col: str, most: int) -> DataFrame:
    """``lang, w1, w2, ...``: every word with its followers in the same piece, else null."""
    lowered = F.translate(F.col(f"`{text_col}`"), ascii_uppercase, ascii_lowercase)
    pieces = docs.select(
        F.coalesce(F.col(f"`{lang_col}`"), F.lit(UNKNOWN)).alias("lang"),
        F.explode(F.split(lowered, r"[.,;:!?\n-\r]")).alias("piece"),
    ).select("lang", F.btrim("piece", F.lit(" \t")).alias("piece"))
    words = pieces.where("piece <> ''").select("lang", F.split("piece", "[ \t]+").alias("words"))
    leads = [F.slice("words", i + 1, F.size("words")) for i in range(most)]
    return words.select("lang", F.inline(F.arrays_zip(*leads)).alias(*_names(most)))


def _names(most: int) -> list[str]:
    return [f"w{i + 1}" for i in range(most)]


def _marked(runs: DataFrame, marks: int) -> DataFrame:
    """One row with an array of longs whose bits are set for the hashes in ``run``."""
    bit = F.pmod("run", F.lit(marks))
    spread = runs.select(F.shiftright(bit, 6).alias("id"), F.expr(f"shiftleft(1L, CAST(pmod(run, {marks}) & 63 AS INT))").alias("bits"))
    words = spread.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    every = runs.sparkSession.range(max(1, marks // 64)).join(words, "id", "left")
    found = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(found, lambda x: x["bits"]).alias("bits"))


def _end_at_rare_runs(windows: DataFrame, most: int, width: int, min_count: int, marks: int) -> DataFrame:
    """Windows up to the first run of ``width`` words that occurs less than ``min_count`` times."""
    names = _names(most)
    runs = windows.where(F.col(names[width - 1]).isNotNull()).groupBy(F.xxhash64("lang", *names[:width]).alias("run")).count()
    marked = cut_lineage(_marked(runs.where(F.col("count") >= min_count), marks))
    ends, linked = [], F.lit(True)
    for i in range(width - 1, most):
        bit = F.pmod(F.xxhash64("lang", *names[i - width + 1 : i + 1]), F.lit(marks))
        word = F.get(marked.scalar(), F.shiftright(bit, 6).cast("int"))
        linked = linked & (F.call_function("getbit", word, bit.bitwiseAND(63).cast("int")) == 1)
        ends.append(F.when(linked, F.col(names[i])).alias(names[i]))
    return windows.select("lang", *names[: width - 1], *ends)


def phrase_counts(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    most_words: int = MOST_WORDS,
    min_count: int = MIN_COUNT,
    marks: int = MARKS,
) -> DataFrame:
    """``lang, size, phrase, f``: phrases of up to ``most_words`` words that occur ``min_count`` times.

    The row of size 0 holds the number of words of the language.
    """
    names = _names(most_words)
    windows = _windows(docs, lang_col, text_col, most_words)
    for width in range(2, min(most_words, 4)):
        windows = _end_at_rare_runs(windows, most_words, width, min_count, marks)
    longest = windows.groupBy("lang", *names).agg(F.count(F.lit(1)).alias("f"))
    sums = longest.rollup("lang", *names).agg(F.sum("f").alias("f"), F.grouping_id().alias("summed"))
    size = F.lit(most_words) - F.bit_count("summed")
    # Padding is no word: where it ends a prefix, the sum belongs to a shorter phrase.
    whole = F.size(F.array_compact(F.array(*names))) == size
    kept = sums.where(whole & ((size == 0) | (F.col("f") >= min_count)))
    return kept.select("lang", size.alias("size"), F.concat_ws(" ", *names).alias("phrase"), "f")


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    most_words: int = MOST_WORDS,
    min_count: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP,
    marks: int = MARKS,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    A phrase with count ``a`` is cut in two after each of its words; with ``l`` and
    ``r`` the counts of both parts, ``SCALE * a / (l + r)``, rounded down, is the
    score of a cut, and the weakest cut counts.  Phrases that occur almost only inside
    a longer one are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of words
    of the language.
    """
    counts = cut_lineage(phrase_counts(docs, lang_col, text_col, most_words, min_count, marks))
    phrases = counts.where("size >= 2").withColumnRenamed("f", "a")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"),
    )
    firsts = counts.where("size >= 1").select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rests = firsts.select("lang", F.col("first").alias("rest"), F.col("l").alias("r"))
    # Decimals, as the product may pass 64 bits.
    score = F.expr(f"CAST({SCALE} * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)")
    weakest = (
        cuts.join(firsts, ["lang", "first"])
        .join(rests, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = phrases.where("size > 2").select(
        "lang", "size", F.split("phrase", " ").alias("words"), "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width")
    )
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)).alias("at"))
    around = inner.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("width")), " ").alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    exact = "CAST({} AS DECIMAL(20, 0))"
    absorbed = F.expr(f"100 * {exact.format('longer')} >= {absorbed_percent} * {exact.format('a')}")
    alone = weakest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # First per salt, so that no task sorts all phrases of a language.
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = alone.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


# Reference SQL (DuckDB dialect) for the default settings.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\n-\r]')) AS piece
  FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
f AS (
  SELECT lang, size, array_to_string(w[i:i + size - 1], ' ') AS phrase, count(*) AS f
  FROM (SELECT lang, w, size, unnest(range(1, len(w) - size + 2)) AS i
        FROM words, (SELECT unnest([1, 2, 3, 4]) AS size))
  GROUP BY ALL),
candidates AS (SELECT *, string_split(phrase, ' ') AS w FROM f WHERE size >= 2 AND f >= 30),
cuts AS (
  SELECT c.lang, c.phrase, c.f AS a, k, x.f AS l, y.f AS r,
         CAST(CAST(2000000 AS HUGEINT) * c.f // (x.f + y.f) AS BIGINT) AS score
  FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
  JOIN f x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[:k], ' ')
  JOIN f y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[k + 1:], ' ')),
weakest AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
longer AS (
  SELECT lang, array_to_string(w[i:i + width - 1], ' ') AS phrase, max(f) AS f
  FROM (SELECT *, unnest(range(1, size - width + 2)) AS i
        FROM (SELECT *, unnest(range(2, size)) AS width FROM candidates))
  GROUP BY ALL),
ranked AS (
  SELECT w.*, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
  FROM weakest w LEFT JOIN longer o USING (lang, phrase)
  WHERE o.f IS NULL OR 100 * o.f < 80 * a)
SELECT lang, rank, phrase, a, l, r, n, score
FROM ranked JOIN (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM f WHERE size = 1 GROUP BY lang) USING (lang)
WHERE rank <= 2000
"""
