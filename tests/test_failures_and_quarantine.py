"""Fail modes raise on bad input; drop modes write what they leave out."""

from __future__ import annotations

import os

import pytest

from clickguard.plans import ingest as ing
from clickguard.plans import preparation as prep
from clickguard.session import new_work_path
from tests.conftest import sf_dir


@pytest.mark.parametrize("job", [
    lambda spark, d: prep.parse_feature_vectors(spark, d, on_bad="fail"),
    lambda spark, d: prep.prepare_shallow_examples(spark, d, on_bad="fail"),
    lambda spark, d: prep.prepare_deep_examples(spark, d, on_bad="fail"),
    lambda spark, d: ing.validate_labelled_lines(spark, d, on_bad="fail"),
    lambda spark, d: ing.decode_visit_messages(spark, d, on_bad="fail"),
], ids=["parse", "shallow", "deep", "lines", "messages"])
def test_fail_mode_raises_on_real_defects(spark, job):
    with pytest.raises(Exception):
        job(spark, sf_dir("sf0.01")).collect()


def test_rejected_lines_reach_the_quarantine(spark):
    data = sf_dir("sf0.01")
    out = new_work_path(spark, "test-quarantine")
    accepted = ing.read_labelled_csv(spark, data, out_dir=out).count()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    lines = spark.read.parquet(os.path.join(data, "labelled_lines.parquet"))
    empty = lines.where("line = ''").count()
    assert accepted + quarantined.count() + empty == lines.count()
    assert {r["reason"] for r in quarantined.collect()} <= {"wrong_field_count", "bad_label"}


def test_prepared_outputs_are_written(spark):
    data = sf_dir("sf0.01")
    out = new_work_path(spark, "test-prepared")
    examples = prep.prepare_shallow_examples(spark, data, out_dir=out)
    assert {r["split"] for r in examples.select("split").distinct().collect()} == {"train", "validation", "test"}
    scaler = spark.read.parquet(f"{out}/scaler").first()
    assert len(scaler["feature_mean"]) == 75 and scaler["clip_limit"] == 5.0
    assert spark.read.parquet(f"{out}/quarantine").count() > 0
