"""Toxicity: non-negative positive-unlabelled learning.

The classifier sees confirmed toxic texts and unlabelled texts only.  The
unlabelled texts hold toxic ones too; their share, the class prior, corrects
the estimated risk, which is kept from falling below zero.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.linear_text import (
    N_BUCKETS,
    SparseRows,
    buckets,
    count_by_row,
    fit_in_one_task,
    rows_in_slices,
    sigmoid,
    spread_sample,
    with_texts,
)
from clickguard.llm.words import BY_KIND, LOWER, hash_words, in_slices, row_of, sum_by_row
from clickguard.session import ship_package

#: Bytes of a word's beginning that count as a feature of their own, for inflected forms.
STEM_BYTES = 4

LEAST_TOXIC = 3


def word_rows(texts: pa.Array) -> SparseRows:
    """Distinct buckets of each text's lower-cased words and word beginnings, each with value 1."""
    words = hash_words(texts, BY_KIND, LOWER, STEM_BYTES)
    row = row_of(words.first)
    found = count_by_row(np.concatenate([row, row]), np.concatenate([buckets(words.hash), buckets(words.head)]),
                         len(texts))
    return found._replace(value=np.ones(len(found.bucket)))


def _keep_shared(rows: SparseRows, toxic: np.ndarray) -> SparseRows:
    """Leave out buckets that fewer than LEAST_TOXIC toxic texts have; they would only be learnt by heart."""
    row = row_of(rows.first)
    shared = np.bincount(rows.bucket[toxic[row]], minlength=N_BUCKETS) >= LEAST_TOXIC
    kept = shared[rows.bucket]
    return SparseRows(rows.bucket[kept], rows.value[kept], np.searchsorted(row[kept], np.arange(len(rows.first))))


def train_positive_unlabelled(texts: pa.Array, positive: np.ndarray, prior: float, rate: float = 0.15,
                              l1: float = 0.001, passes: int = 20) -> np.ndarray:
    """Weights of all buckets, then the bias, that minimise the non-negative risk.

    The risk is prior * R(toxic as toxic) + max(0, R(unlabelled as clean) -
    prior * R(toxic as clean)) under the logistic loss.  Where a batch drives
    the second part below zero, its gradient is reversed.  The result is the
    mean over the second half of the passes, which evens out such steps.
    """
    rows = _keep_shared(rows_in_slices(texts, word_rows), positive == 1)
    weights = np.zeros(N_BUCKETS + 1)
    weights[-1] = math.log(prior / (1 - prior))
    squares = np.full(N_BUCKETS + 1, 1e-6)
    toxic, unlabelled = np.flatnonzero(positive == 1), np.flatnonzero(positive == 0)
    if not len(toxic) or not len(unlabelled):
        return weights
    random = np.random.default_rng(0)
    n_batches = max(1, len(unlabelled) // min(512, max(32, len(unlabelled) // 16)))

    def part(picked):
        chosen = rows.take(picked)
        return chosen, sigmoid(sum_by_row(weights[chosen.bucket], chosen.first) + weights[-1])

    mean = np.zeros_like(weights)
    for done in range(passes):
        for some_toxic, some in zip(np.array_split(random.permutation(toxic), n_batches),
                                    np.array_split(random.permutation(unlabelled), n_batches), strict=True):
            if not len(some_toxic):
                some_toxic = toxic
            (t, p_toxic), (u, p_some) = part(some_toxic), part(some)
            clean_risk = prior * np.log1p(-p_toxic).mean() - np.log1p(-p_some).mean()
            if clean_risk >= 0:
                d_toxic = -prior / len(some_toxic) * np.ones(len(some_toxic))
                d_some = p_some / len(some)
            else:
                d_toxic, d_some = prior * p_toxic / len(some_toxic), -p_some / len(some)
            gradient = np.bincount(np.concatenate([t.bucket, u.bucket]),
                                   np.concatenate([np.repeat(d_toxic, np.diff(t.first)),
                                                   np.repeat(d_some, np.diff(u.first))]), N_BUCKETS + 1)
            gradient[-1] = d_toxic.sum() + d_some.sum()
            squares += gradient ** 2
            step = rate / np.sqrt(squares)
            weights -= step * gradient
            weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - l1 * step[:-1], 0)
        if done >= passes // 2:
            mean += weights
    return mean / (passes - passes // 2)


def fit_toxicity_classifier(documents: DataFrame, toxic: DataFrame, prior: float, max_toxic: int = 3_000,
                            max_unlabelled: int = 12_000) -> np.ndarray:
    """Train on the texts of the confirmed ``toxic`` doc_ids against texts of ``documents`` at large.

    ``prior`` is the share of toxic texts in ``documents``.  Both samples are
    bounded and picked by hash.  Without toxic examples the scores are the prior.
    """
    known = spread_sample(toxic.select("doc_id").distinct(), max_toxic).withColumn("label", F.lit(1))
    rest = spread_sample(documents.select("doc_id"), max_unlabelled).withColumn("label", F.lit(0))
    prior = min(max(prior, 1e-4), 0.5)
    return fit_in_one_task(with_texts(documents, known.unionByName(rest)),
                           lambda texts, label: train_positive_unlabelled(texts, label, prior))


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row; a column of that name is replaced.

    Null and empty texts get the score that the bias alone gives.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(weights if len(weights) else np.zeros(N_BUCKETS + 1, np.float32))

    @F.arrow_udf("double")
    @in_slices
    def score(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, BY_KIND, LOWER, STEM_BYTES)
        weight, row = model.value, row_of(words.first)
        bucket = np.concatenate([buckets(words.hash), buckets(words.head)])
        row = np.concatenate([row, row])
        counts = weight[bucket] != 0  # the others add nothing, and most are among them
        found = count_by_row(row[counts], bucket[counts], len(texts))
        return pa.array(sigmoid(sum_by_row(weight[found.bucket], found.first) + weight[-1]))

    return documents.withColumn("score", score("text"))
