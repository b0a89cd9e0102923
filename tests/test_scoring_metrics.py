"""Scoring and metric jobs against DuckDB, plus small hand-checked cases."""

from __future__ import annotations

import pytest

from clickguard.operators import metrics as M
from tests.conftest import  sf_dir


def _four_rows(spark):
    return spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, p double")


def test_golden_values_on_four_rows(spark):
    df = _four_rows(spark)
    panel = M.metric_panel(df).first()
    assert (panel.tp, panel.fp, panel.tn, panel.fn) == (1, 0, 2, 1)
    assert (panel.accuracy, panel.precision, panel.recall) == (0.75, 1.0, 0.5)
    assert panel.roc_auc == pytest.approx(0.75, abs=1e-9)
    assert panel.pr_auc == pytest.approx(0.797267, abs=1e-6)
    assert panel.loss == pytest.approx(0.472288, abs=1e-6)
    ap = M.average_precision(df).first().average_precision
    assert ap == pytest.approx(0.833333, abs=1e-6)
    sweep = {r.threshold: (r.precision, r.recall) for r in M.threshold_sweep(df).collect()}
    for t in (0.5, 0.6, 0.7):
        assert sweep[t] == (1.0, 0.5)
    for t in (0.8, 0.9):
        assert sweep[t] == (None, 0.0)


def test_average_precision_is_exact_across_many_ranges(spark):
    # Made-up scores with heavy ties; compare against a direct computation.
    import random
    rnd = random.Random(7)
    rows = [(rnd.random() < 0.3 and 1 or 0, round(rnd.random(), 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "y int, p double").repartition(5)
    got = M.average_precision(df, ranges=16).first().average_precision
    by_score = {}
    for y, p in rows:
        pos, cnt = by_score.get(p, (0, 0))
        by_score[p] = (pos + y, cnt + 1)
    P = sum(y for y, _ in rows)
    cp = cc = 0
    total = 0.0
    for p in sorted(by_score, reverse=True):
        pos, cnt = by_score[p]
        cp += pos
        cc += cnt
        total += pos * cp / cc
    assert got == pytest.approx(total / P, rel=1e-12)


def test_empty_positive_class_gives_null_ap_and_zero_areas(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.7)], "y int, p double")
    assert M.average_precision(df).first().average_precision is None
    panel = M.metric_panel(df).first()
    assert panel.roc_auc == 0.0 and panel.pr_auc == 0.0


def test_one_pass_over_many_versions_equals_scoring_each(spark):
    from clickguard.operators.registry import ModelRegistry
    from clickguard.operators.scoring import score_raw, score_versions, with_valid_features
    data = sf_dir("sf0.01")
    reg = ModelRegistry(spark, base_dir=data)
    models = [reg.load(v) for v in (1, 2, 3)]
    visits = spark.read.parquet(f"{data}/labelled_visits.parquet").select("uuid", "features")
    together = score_versions(with_valid_features(visits, out_col="x"), models, "x", keep=("uuid",))
    got = {(r["model_version"], r["uuid"], round(r["spam_probability"], 9)) for r in together.collect()}
    want = set()
    for m in models:
        for r in score_raw(visits, m, keep=("uuid",)).collect():
            want.add((m.version, r["uuid"], round(r["spam_probability"], 9)))
    assert got == want
