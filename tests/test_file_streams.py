"""Streams over folders that files keep arriving in, with a stop in between."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

from pyspark.sql import functions as F

from tablewright.streaming import actions, deliveries


def deliver(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(content)


def test_deliveries_are_counted_once_across_a_restart(spark, tmp_path):
    folder, sink, ck = (str(tmp_path / n) for n in ("texts", "sink", "ck"))

    def counts():
        deliveries.start_delivery_counts(spark, folder, sink, ck, max_files=1)
        return {(r.source, r.word): r["count"] for r in deliveries.delivery_word_counts(spark, sink).collect()}

    deliver(f"{folder}/delivery=-web", "1.txt", "a b a\n\r\nb  c \n")
    deliver(f"{folder}/delivery=-web", "2.txt", "a\rB\r\n")
    deliver(f"{folder}/delivery=-", "1.txt", "a\n   \n")
    deliver(f"{folder}/delivery=__HIVE_DEFAULT_PARTITION__", "1.txt", "a\ttab\n")
    deliver(f"{folder}/delivery=-empty", "1.txt", "")
    first = {("web", "a"): 3, ("web", "b"): 2, ("web", ""): 2, ("web", "c"): 1, ("web", "B"): 1, ("", "a"): 1, (None, "a\ttab"): 1}
    assert counts() == first
    assert counts() == first  # nothing new has arrived
    deliver(f"{folder}/delivery=-web", "3.txt", "a\n")
    deliver(f"{folder}/delivery=-007", "1.txt", "a\n")
    assert counts() == first | {("web", "a"): 4, ("007", "a"): 1}


def test_folders_of_sources_are_read_back(spark, tmp_path):
    sources = ["web", "", None, "a/b=c%", "007", "-x", " é "]
    rows = spark.createDataFrame([("word", s) for s in sources], "text string, source string")
    folder = str(tmp_path / "texts")
    rows.select("text", deliveries.delivery_folder(F.col("source")).alias("delivery")).write.partitionBy("delivery").text(folder)
    deliveries.start_delivery_counts(spark, folder, str(tmp_path / "sink"), str(tmp_path / "ck"))
    found = deliveries.delivery_word_counts(spark, str(tmp_path / "sink")).collect()
    assert Counter((r.source, r["count"]) for r in found) == Counter((s, 1) for s in sources)


ACTIONS = "action_id long, user_id string, action string, amount long, action_time timestamp_ntz, ingest_time timestamp_ntz"
DAY = dt.datetime(2019, 1, 5, 12)


def act(ident, user, action, amount, day=0, late=0):
    at = DAY + dt.timedelta(days=day)
    return ident, user, action, amount, at, at + dt.timedelta(days=late)


def test_daily_figures_take_late_rows_and_drop_copies(spark, tmp_path):
    src, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    batches = [
        [act(1, "u1", "repay", 5), act(2, " u1 ", "Repay", None), act(2, " u1 ", "Repay", None), act(3, None, "login", None, 1)],
        [act(1, "u1", "repay", 5), act(4, "u2", "repay", -7, late=9), act(5, "  ", "repay", 1, late=2), act(2**40, "u1", "login", 3, 1)],
        [act(6, "u3", "login", None, -40, late=60), act(2**40, "u1", "login", 3, 1), act(4, "u2", "repay", -7, late=9)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ACTIONS).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.01)
        stream = spark.readStream.schema(ACTIONS).option("maxFilesPerTrigger", 1).parquet(src)
        if i:  # the first two batches arrive together
            actions.start_daily_actions(stream, sink, ck)
    found = {(str(r.day), r.action): tuple(r)[2:] for r in actions.daily_actions(spark, sink).collect()}
    assert found == {
        ("2019-01-05", "repay"): (4, 2, -1, 2), ("2019-01-06", "login"): (2, 1, 3, 0), ("2018-11-26", "login"): (1, 1, 0, 1),
    }
