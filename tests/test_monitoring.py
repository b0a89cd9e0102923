"""Monitoring reports against hand-made rows and plain Python versions of the same counts."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from clickguard.config import grid_thresholds
from clickguard.operators import monitoring as op
from clickguard.operators.scoring import version_at

UTC = dt.timezone.utc


@pytest.mark.parametrize(("text", "instant"), [
    ("2026-05-01 10:00:00", 1777629600), ("2026/05/01 10:00:00", 1777629600), ("1777629600", 1777629600),
    ("2026-05-01", None), ("2026-02-30 10:00:00", None), ("2026-05/01 10:00:00", None), ("2026-05-01 10:00:00\n", None),
    ("2026-05-01 25:00:00", None), ("177762960", None), ("soon", None), ("", None), (None, None)])
def test_visit_times_are_read_in_three_forms(spark, text, instant):
    row = spark.createDataFrame([(text,)], "t string").select(F.unix_seconds(op.visit_instant(F.col("t")))).first()
    assert row[0] == instant


def test_lateness_counts_every_message_once(spark):
    def at(clock):
        return dt.datetime.fromisoformat(f"2026-05-01T{clock}").replace(tzinfo=UTC)

    rows = [(at("11:00:00"), "2026-05-01 10:00:00", 1),  # exactly an hour is on time
            (at("11:00:00.000001"), "2026-05-01 10:00:00", 1), (at("11:59:59"), "2026/05/01 09:00:00", 0),
            (at("11:30:00"), None, 1), (at("12:00:00"), "2026-05-01", 0)]
    got = op.lateness_report(spark.createDataFrame(rows, "arrival_ts timestamp, visit_time string, pred_label int"))
    got = got.select(F.hour("arrival_hour"), *got.columns[1:]).orderBy("arrival_hour").collect()
    assert [tuple(r) for r in got] == [(11, 4, 2, 1, 1, 0.5, 1.0), (12, 1, 0, 0, 1, None, None)]


def test_accounts_ignore_spaces_and_redeliveries(spark):
    rows = [("a", "u1", "i1", 1), ("a", "u1", "i1", 1), ("b", " u1 ", "i1 ", 1), ("c", "u1", None, 1), ("d", "u1", "i2", 0),
            ("e", "u2", "i1", 0), ("f", None, "i1", 1), ("g", "  ", "i1", 1)]
    got = op.spam_accounts(spark.createDataFrame(rows, "digest string, user_id string, item_id string, pred_label int"))
    assert sorted(map(tuple, got.collect())) == [("u1", 4, 3, 0.75, 1), ("u2", 1, 0, 0.0, 0)]


def test_repeats_point_to_the_first_delivery(spark):
    rows = [(1, "a", "1"), (5, "a", "0"), (3, "a", "1"), (2, "b", "1"), (4, "c", None), (6, "c", None)]
    got = op.redeliveries(spark.createDataFrame(rows, "msg_offset long, digest string, data string"))
    assert sorted(map(tuple, got.collect())) == [
        (3, 1, "1", "1", True), (5, 1, "0", "1", False), (6, 4, None, None, None)]


def test_split_drift_equals_a_plain_comparison(spark):
    rng = random.Random(4)
    rows = [(s, int(rng.random() < share), rng.random() ** power)
            for s, n, share, power in (("train", 600, 0.2, 1), ("validation", 150, 0.2, 1), ("test", 200, 0.5, 2))
            for _ in range(n)]
    got = {r.split: r for r in op.split_drift(spark.createDataFrame(rows, "split string, y int, p double")).collect()}
    for split, row in got.items():
        own, rest = [r for r in rows if r[0] == split], [r for r in rows if r[0] != split]
        shares = [[sum(r[1] for r in part) / len(part) for part in (own, rest)]]
        gaps = [abs(sum(r[2] > t for r in own) / len(own) - sum(r[2] > t for r in rest) / len(rest))
                for t in grid_thresholds()]
        chance = 1.95 * math.sqrt(1 / len(own) + 1 / len(rest))
        assert row.rows == len(own)
        assert row.balance_gap == pytest.approx(abs(shares[0][0] - shares[0][1]))
        assert row.score_gap == pytest.approx(max(gaps))
        assert row.mean_score == pytest.approx(sum(r[2] for r in own) / len(own))
        assert row.drifted == (max(row.balance_gap, max(gaps)) > chance)
    assert got["test"].drifted and not got["validation"].drifted


def test_a_single_split_has_nothing_to_drift_from(spark):
    row = op.split_drift(spark.createDataFrame([("train", 1, 0.5)], "split string, y int, p double")).first()
    assert (row.balance_gap, row.score_gap, row.drifted) == (None, None, False)


def test_model_of_a_message_is_the_newest_at_its_arrival(spark):
    versions = [(1, 2_000_000), (2, 1_000_000), (3, 5_000_000)]
    got = spark.range(0, 7).select(version_at(F.timestamp_seconds("id"), versions)).collect()
    assert [r[0] for r in got] == [2, 2, 2, 2, 2, 3, 3]
