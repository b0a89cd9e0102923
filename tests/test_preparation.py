"""Preparation jobs against their DuckDB statements, on real and odd tables."""

from __future__ import annotations

import pytest

from clickguard.plans import preparation as prep
from tests.conftest import duck_for, odd_dir, sf_dir
from tests.frames import assert_same_rows, duck_rows, spark_rows

CASES = [
    (prep.split_feature_tokens, prep.SPLIT_FEATURE_TOKENS_SQL, ["uuid", "label", "tokens"]),
    (prep.parse_feature_vectors, prep.PARSE_FEATURE_VECTORS_SQL, ["uuid", "label", "features"]),
    (prep.select_training_examples, prep.SELECT_TRAINING_EXAMPLES_SQL, ["uuid", "features", "label"]),
    (prep.drop_incomplete_examples, prep.DROP_INCOMPLETE_EXAMPLES_SQL, ["uuid", "label", "tokens"]),
    (prep.one_hot_labels, prep.ONE_HOT_LABELS_SQL, ["uuid", "label", "label_onehot"]),
    (prep.assign_data_splits, prep.ASSIGN_DATA_SPLITS_SQL, ["uuid", "h", "split"]),
    (prep.fit_feature_scaler, prep.FIT_FEATURE_SCALER_SQL, ["feature_index", "n", "mean", "scale"]),
    (prep.standardise_features, prep.STANDARDISE_FEATURES_SQL, ["uuid", "split", "label", "features"]),
    (prep.clip_standardised_features, prep.CLIP_STANDARDISED_FEATURES_SQL,
     ["uuid", "split", "label", "features"]),
    (prep.prepare_shallow_examples, prep.PREPARE_SHALLOW_EXAMPLES_SQL, ["uuid", "split", "label", "features"]),
    (prep.prepare_deep_examples, prep.PREPARE_DEEP_EXAMPLES_SQL, ["uuid", "label", "features", "label_onehot"]),
    (prep.assign_minibatches, prep.ASSIGN_MINIBATCHES_SQL, ["epoch", "shard", "batch_no", "rows"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, columns):
    data = odd_dir() if folder == "odd" else sf_dir(folder)
    got = spark_rows(job(spark, data), columns)
    want = duck_rows(duck_for(data), sql, columns)
    assert_same_rows(got, want)
