"""Runs of customer lines over deliveries, and a stream that takes back what later lines overrule."""

from __future__ import annotations

import datetime as dt
import random
from terralayer.streaming.delivery_stream import run_delivery_stream, streamed_customers, streamed_rejects

SCHEMA = "delivery_id string, feed_id long, delivery_date date, received_at timestamp_ntz, line_no long, line string"
NOW = dt.datetime(2024, 1, 1)


def customer(i):
    # Made up for the test.
    return f"Ann{i},Lee,ann{i}@example.com,41.4,-75.6"


def test_stream_takes_back_overruled_results(spark, tmp_path):
    landing, name = f"{tmp_path}/landing", f"stream-{tmp_path.name}"
    day = dt.date(2024, 1, 1)

    def arrive(*lines):
        rows = [("d", 1, day, NOW, number, text) for number, text in lines]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        run_delivery_stream(spark, landing, name=name)
        return [r.line_no for r in streamed_customers(spark, name).collect()], [r.line_no for r in streamed_rejects(spark, name).collect()]

    # Of two texts for one line the lesser counts: first an invalid one, then a valid one, then an invalid one.
    assert arrive((1, "header"), (2, "x")) == ([], [2])
    assert arrive((2, customer(1))) == ([2], [])
    assert arrive((2, "")) == ([], [2])
