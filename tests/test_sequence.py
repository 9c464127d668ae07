"""The chunked previous-row operator equals a plain window lag, hot groups included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from talentflow.operators.sequence import with_previous


def test_with_previous_equals_window_lag(spark):
    rng = random.Random(7)
    rows = []
    for event_id in range(3000):
        app = 1 if rng.random() < 0.4 else rng.randint(2, 60)  # one hot application
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 20))
        ts = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=rng.randint(0, 5000))
        rows.append((app, event_id, day, ts, rng.choice(["A", "B", "C", None])))
    df = spark.createDataFrame(rows, "app long, event_id long, d date, ts timestamp_ntz, status string")
    order = ["d", "ts", "event_id"]
    got = with_previous(df, ["app"], order, [F.col("d"), F.to_date("ts"), F.hour("ts")], ["status", "d"])
    w = Window.partitionBy("app").orderBy(*order)
    expected = df.select("*", F.lag("status").over(w).alias("prev_status"), F.lag("d").over(w).alias("prev_d"),
                         (F.row_number().over(w) > 1).alias("has_prev"))
    cols = ["app", "event_id", "prev_status", "prev_d", "has_prev"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())
