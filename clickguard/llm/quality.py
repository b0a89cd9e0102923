"""Text quality: logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates on a bounded
sample of labelled rows; a score is one sparse dot product per document.
"""

from __future__ import annotations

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
from clickguard.llm.words import BY_KIND, hash_words, in_slices, row_of, sum_by_row, window_hashes
from clickguard.session import ship_package


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words, of the word pairs (-1 where a pair would cross rows), and each row's first word.

    All pairs of a word with itself share a bucket, so stuttering text is
    recognised whatever word it repeats.
    """
    words = hash_words(texts, BY_KIND)
    pairs = np.full(len(words.hash), -1, np.int64)
    if len(pairs) > 1:
        pairs[:-1] = buckets(window_hashes(words.hash, 2))
        pairs[:-1][words.hash[1:] == words.hash[:-1]] = 0
        last = words.first[1:][np.diff(words.first) > 0] - 1
        pairs[last] = -1
    return buckets(words.hash), pairs, words.first


def ngram_shares(texts: pa.Array) -> SparseRows:
    """Share of each n-gram bucket in all n-grams of its text."""
    single, pairs, first = ngram_buckets(texts)
    row = row_of(first)
    found = count_by_row(np.concatenate([row, row[pairs >= 0]]), np.concatenate([single, pairs[pairs >= 0]]),
                         len(texts))
    total = np.maximum(sum_by_row(found.value, found.first), 1)
    return found._replace(value=found.value / np.repeat(total, np.diff(found.first)))


def train_ftrl(texts: pa.Array, labels: np.ndarray, alpha: float = 20.0, beta: float = 0.01, l1: float = 0.001,
               passes: int = 2) -> np.ndarray:
    """Weights of all buckets, then the bias, after FTRL-proximal updates row by row."""
    rows = rows_in_slices(texts, ngram_shares)
    z, squares = np.zeros(N_BUCKETS + 1), np.zeros(N_BUCKETS + 1)
    penalty = np.full(N_BUCKETS + 1, l1)
    penalty[-1] = 0.0

    def weights(at):
        kept = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -kept * alpha / (beta + np.sqrt(squares[at]))

    for _ in range(passes):
        for i, label in enumerate(labels):
            part = slice(rows.first[i], rows.first[i + 1])
            at, x = np.append(rows.bucket[part], N_BUCKETS), np.append(rows.value[part], 1.0)
            now = weights(at)
            gradient = (sigmoid(now @ x) - label) * x
            step = (np.sqrt(squares[at] + gradient ** 2) - np.sqrt(squares[at])) / alpha
            z[at] += gradient - step * now
            squares[at] += gradient ** 2
    return weights(slice(None))


def fit_quality_classifier(documents: DataFrame, labelled: DataFrame, max_rows: int = 12_000) -> np.ndarray:
    """Train on ``labelled`` (doc_id, label 0 or 1) with the texts of ``documents``.

    At most ``max_rows`` labelled rows are used, picked by hash.  Rows whose
    label is null or whose text is missing teach nothing.
    """
    picked = spread_sample(labelled.where("label is not null").select("doc_id", "label"), max_rows)
    return fit_in_one_task(with_texts(documents, picked), train_ftrl)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row; a column of that name is replaced.

    Null and empty texts get the score that the bias alone gives, 0.5 from
    an untrained model.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(weights if len(weights) else np.zeros(N_BUCKETS + 1, np.float32))

    @F.arrow_udf("double")
    @in_slices
    def score(texts: pa.Array) -> pa.Array:
        single, pairs, first = ngram_buckets(texts)
        weight = model.value
        total = sum_by_row(weight[single] + np.where(pairs >= 0, weight[pairs], 0), first)
        n = np.maximum(sum_by_row(1.0 + (pairs >= 0), first), 1)
        return pa.array(sigmoid(total / n + weight[-1]))

    return documents.withColumn("score", score("text"))
