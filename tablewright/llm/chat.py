"""Chat formatting from every participant's point of view.

A dialogue with several speakers gives one training text per participant: the
participant's own turns are the assistant's, and everybody else speaks as a
named user.  The mask lists the character spans of the assistant's words, which
are the ones a model is trained to produce.  System turns instruct all sides:
they are rendered as they are and have no perspective of their own.

Long dialogues come in parts of ``part_turns`` turns, so no row and no task has to hold
a whole dialogue.  Each part begins with the system turns of earlier parts, every text of
them once, as they still instruct it.  Turns are numbered by one distributed sort, so a
dialogue of any length is cut by position, whatever its turn numbers are.

Defined cases: turns are ordered by number, then speaker, then text; turns
without a number come first.  Rows that repeat a whole turn are one turn.  A
null or blank speaker is ``unknown``; a null text is an empty turn.  A turn with
a null conversation id belongs to no other and is a dialogue by itself.  Names and texts can't forge a marker:
inside them a zero-width space parts the marker's opening ``<|``.  A dialogue
without participants, or an empty table, gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ranking import ordered_row_number

SYSTEM = "system"
PART_TURNS = 256


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<\u200b|"))


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render ``conv_id, turn, role, text`` once per participant.

    Returns ``conv_id, participant, part, n_turns, text, train_spans``; a span's
    ``start`` and ``stop`` are character positions in the part's ``text``.
    """
    speaker = F.trim(F.coalesce("role", F.lit("")))
    said = (
        turns.select(
            "conv_id",
            "turn",
            F.when(speaker == "", "unknown").otherwise(speaker).alias("speaker"),
            F.coalesce("text", F.lit("")).alias("said"),
        )
        .distinct()
        # Tells dialogues without an id apart.
        .withColumn("own", F.when(F.col("conv_id").isNull(), F.sha2(F.to_json(F.struct("turn", "speaker", "said")), 256)).otherwise(""))
    )
    numbered = ordered_row_number(said, [F.col(c) for c in ("conv_id", "own", "turn", "speaker", "said")], "at")
    starts = numbered.groupBy(F.col("conv_id").alias("dialogue"), F.col("own").alias("alone")).agg(F.min("at").alias("start"))
    same = F.col("conv_id").eqNullSafe(F.col("dialogue")) & (F.col("own") == F.col("alone"))
    placed = numbered.join(starts, same).select(
        "conv_id", "own", F.floor((F.col("at") - F.col("start")) / part_turns).alias("part"), "at", "speaker", "said"
    )
    system = placed.where(F.lower("speaker") == SYSTEM).groupBy(F.col("conv_id").alias("dialogue"), F.col("own").alias("alone"), "speaker", "said")
    system = system.agg(F.min("at").alias("at"), F.min("part").alias("first_part"))
    later = placed.select("conv_id", "own", "part").where("part > 0").distinct().join(system, same & (F.col("part") > F.col("first_part")))
    parts = placed.unionByName(later.select(placed.columns)).groupBy("conv_id", "own", "part").agg(
        F.sort_array(F.collect_list(F.struct("at", "speaker", "said"))).alias("turns")
    )
    people = (
        said.where(F.lower("speaker") != SYSTEM)
        .select(F.col("conv_id").alias("dialogue"), F.col("own").alias("alone"), F.col("speaker").alias("participant"))
        .distinct()
    )
    seen = parts.join(people, same)

    def head(t: Column) -> Column:
        return (
            F.when(F.lower(t["speaker"]) == SYSTEM, F.lit("<|system|>\n"))
            .when(t["speaker"] == F.col("participant"), F.lit("<|assistant|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), _plain(t["speaker"]), F.lit("|>\n")))
        )

    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            head(t).alias("head"),
            F.concat(_plain(t["said"]), F.lit("<|end|>\n")).alias("body"),
            (t["speaker"] == F.col("participant")).alias("own"),
        ),
    )
    # Each turn's start is the summed length of the turns before it.
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
            F.when(
                p["own"],
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["at"] + F.length(p["head"])).alias("start"),
                            # the end marker is trained on, the line break after it is not
                            (acc["at"] + F.length(p["head"]) + F.length(p["body"]) - 1).alias("stop"),
                        )
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return seen.select("conv_id", "participant", "part", pieces.alias("pieces")).select(
        "conv_id",
        "participant",
        "part",
        F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        spans.alias("train_spans"),
    )
