"""The delivery load on hand-built deliveries, and its count laws on the given tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from terralayer.operators.ordering import assign_ids
from tests.conftest import write_table

HEADER = "first_name,last_name,email,lat,lon"

# Invented customers and addresses, made up for the test.
OLD = [HEADER, "Ann,Lee,ann.lee@example.com,41.4,-75.67", "Old,Only,old.only@example.com,41.0,-75.0"]
NEW = [
    HEADER,
    "Ann,Lee,ann.lee@example.com,41.4,-75.67",          # known from the previous delivery
    "Bob,Ray,bob.ray@example.com,41.85,-75.67",          # loaded; inside on the ellipsoid
    "Bob,Ray,bob.ray@example.com,41.85,-75.67",          # duplicate
    "Bob,Ray,bob.ray@example.com,41.85,-75.67\r",        # duplicate once the CR is dropped
    "Cid,Ray,bob.ray@example.com,41.4,-75.075",          # same e-mail, other name: loaded, outside
    "Dee,Fox,dee.fox.example.com,41.4,-75.6",            # no @
    "Eve,Fox,eve@fox.c,41.4,-75.6",                      # one-letter suffix
    "Fay,Fox,fay fox@example.com,41.4,-75.6",            # space
    "",                                                  # blank line
    "Gus,Fox,gus@example.com,41.4",                      # four fields
    'Hal,"Fox, Jr.",hal@example.com,41.4,-75.6',         # quoted comma: six fields
    "Ivy,Fox,ivy@example.com,,",                         # empty coordinates: loaded, NULL point
    "Jon,Fox,jon@example.com,n/a,-75.6",                 # non-numeric coordinate
    "Dee,Fox,dee.fox.example.com,41.4,-75.6",            # the same invalid text again
    HEADER,                                              # a header-like data line is invalid
]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    f = f"{scratch}/deliveries_case"
    rows = []
    t = dt.datetime(2024, 1, 5, 8, 0)
    for i, line in enumerate(OLD, start=1):
        rows.append(("F1-202401", 1, dt.date(2024, 1, 5), t, i, line))
    for i, line in enumerate(NEW, start=1):
        rows.append(("F1-202402", 1, dt.date(2024, 2, 5), t, i, line))
    rows.append(rows[-3])  # a chunk received twice: repeated row
    write_table(spark, f, "deliveries", rows,
                "delivery_id string, feed_id long, delivery_date date, received_at timestamp, line_no long, line string")
    return f


def test_assign_ids_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), (F.col("id") * 7919 % 5000).alias("b"))
    got = assign_ids(df.repartition(13), [F.col("a"), F.col("b")], id_col="cid", table_name="test_ids")
    brute = df.withColumn("cid", F.row_number().over(Window.orderBy("a", "b")))
    assert sorted(map(tuple, got.select("a", "b", "cid").collect())) == sorted(map(tuple, brute.select("a", "b", "cid").collect()))
