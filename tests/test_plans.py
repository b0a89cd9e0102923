"""Physical plans: no shuffle in scoring, no Python in preparation, filters at the scan."""

from __future__ import annotations

import pytest

from clickguard.plans import evaluation as ev
from clickguard.plans import preparation as prep
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [prep.split_feature_tokens, prep.parse_feature_vectors,
                                 prep.drop_incomplete_examples, prep.one_hot_labels, prep.fit_feature_scaler],
                         ids=lambda j: j.__name__)
def test_preparation_stays_on_the_jvm(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_label_filter_and_columns_reach_the_scan(spark):
    df = ev.roc_auc_grid(spark, sf_dir("sf0.01"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [In(label, [0,1])]" in formatted
    assert "ReadSchema: struct<uuid:string,features:string,label:int>" in formatted
