"""Properties: round trips and independence from row order and partitioning."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickguard.functions.csv_fields import decode_record, encode_record
from clickguard.functions.splits import assign_split
from clickguard.operators import metrics as M

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up field text: printable characters plus the CSV specials.
FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab 1,"\'x-') + ["é"]), max_size=8))


@SETTINGS
@given(rows=st.lists(st.tuples(FIELD, FIELD), min_size=1, max_size=20))
def test_two_field_records_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "uuid string, data string")
    enc = df.select("uuid", "data", encode_record(F.col("uuid"), F.col("data")).alias("value"))
    dec = enc.select("uuid", "data", decode_record(F.col("value"), ("u", "d")).alias("r"))
    for r in dec.collect():
        # An empty field and a missing one are written alike; both read back as null.
        assert r["r"]["u"] == (r["uuid"] or None)
        assert r["r"]["d"] == (r["data"] or None)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.floats(0, 1)), min_size=1, max_size=60))
def test_metrics_ignore_row_order_and_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "y int, p double")
    shuffled = spark.createDataFrame(list(reversed(rows)), "y int, p double").repartition(3)
    a = M.metric_panel(df).first().asDict()
    b = M.metric_panel(shuffled).first().asDict()
    for key, value in a.items():
        assert b[key] == pytest.approx(value, rel=1e-9, abs=1e-12)
    ap_a = M.average_precision(df, ranges=4).first()[0]
    ap_b = M.average_precision(shuffled, ranges=2).first()[0]
    assert (ap_a is None and ap_b is None) or ap_b == pytest.approx(ap_a, rel=1e-9)
    assert a["tp"] + a["fp"] + a["tn"] + a["fn"] == len(rows)


@SETTINGS
@given(ids=st.lists(st.text(max_size=12), min_size=1, max_size=40))
def test_splits_are_disjoint_complete_and_order_free(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "uuid string")
    one = {r["uuid"]: r["s"] for r in df.select("uuid", assign_split(F.col("uuid")).alias("s")).collect()}
    two = {r["uuid"]: r["s"] for r in df.repartition(4).select("uuid", assign_split(F.col("uuid")).alias("s")).collect()}
    assert one == two
    assert set(one) == set(ids)
    assert set(one.values()) <= {"train", "validation", "test"}


def test_empty_tokens_read_as_zero(spark):
    from clickguard.functions.features import parse_checked
    # Made-up feature strings of width 3, with empty tokens in every position.
    cases = {"1 2 3": [1.0, 2.0, 3.0], "1  3": [1.0, 0.0, 3.0], " 2 3": [0.0, 2.0, 3.0],
             "1 2 ": [1.0, 2.0, 0.0], "  ": [0.0, 0.0, 0.0], "1 2 3 ": None, "1 x 3": None,
             "1 nan 3": None, "1 1e400 3": None, "12.5e-3 .5 5.": [0.0125, 0.5, 5.0]}
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    got = {r["f"]: r["x"] for r in df.select("f", parse_checked(F.col("f"), 3).alias("x")).collect()}
    assert got == cases


@SETTINGS
@given(ps=st.lists(st.floats(-0.5, 1.5), min_size=1, max_size=30))
def test_grid_bucket_counts_the_thresholds_below(spark, ps):
    from clickguard.config import grid_thresholds
    grid = grid_thresholds()
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r["b"] for r in df.select(M.grid_bucket(F.col("p")).alias("b")).collect()]
    want = [sum(1 for t in grid if p > t) for p in ps]
    # Scores within 1e-12 of a threshold may fall on either side of it.
    for p, g, w in zip(ps, got, want):
        near = any(abs(p - t) < 1e-12 for t in grid)
        assert g == w or near
