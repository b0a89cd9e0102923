"""Byte-pair encoding, vector codes and whitening against brute-force versions; all rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickguard.llm import byte_pairs, queries, vector_codes, whitening
from clickguard.session import new_work_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def encoding():
    with open(rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    pick = random.Random(3)
    signs = "abcxyzéßñ 01\t\n.,'  　漢字かなкот😀́\x85"
    return [None, "", " ", "  two  spaces \n\n end ", "it's we'll 'tis 12345 <|endoftext|>", "same text", "same text",
            "x" * 3000, "ab" * 700, "😀" * 50, " many words" * 5000,
            *("".join(pick.choices(signs, k=pick.randrange(1, 60))) for _ in range(150)),
            *("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(50))]


def test_ids_equal_the_reference_library_and_decode_to_the_text(spark, encoding):
    folder = new_work_path(spark, "texts")
    rows = [(i, t, "x", [1]) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string, key string, token_ids array<int>").write.parquet(
        f"{folder}/documents.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    codec = byte_pairs.BytePairCodec(spark, rank_file())
    found = {r.doc_id: r for r in codec.encode(documents).withColumn("back", codec.decode(F.col("token_ids"))).collect()}
    digests = {r.doc_id: r for r in queries.encode_documents(spark, folder, rank_file()).collect()}
    assert len(found) == len(digests) == len(rows)
    for i, text, *_ in rows:
        ids = encoding.encode_ordinary(text or "")
        assert found[i].token_ids == ids
        assert bytes(found[i].back) == (text or "").encode()
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert codec.encode(documents.limit(0)).count() == 0


def test_words_that_are_not_frequent_get_the_same_ids(spark, encoding, monkeypatch):
    monkeypatch.setattr(byte_pairs, "FREQUENT_WORDS", 1)
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    found = byte_pairs.BytePairCodec(spark, rank_file()).encode(documents).collect()
    assert all(r.token_ids == encoding.encode_ordinary(r.text or "") for r in found)


def plain_codes(x, parts, entries, rounds):
    """Codebooks and codes by computing every distance in every round."""
    books = [part[:entries].copy() for part in np.split(x, parts, axis=1)]
    for number in range(rounds + 1):
        codes, errors = [], 0
        for p, part in enumerate(np.split(x, parts, axis=1)):
            squares = ((part[:, None] - books[p]) ** 2).sum(2)
            code = squares.argmin(1)
            codes.append(code)
            errors = errors + squares.min(1)
            if number < rounds:
                for k in set(code.tolist()):
                    books[p][k] = part[code == k].sum(0) // (code == k).sum()
    return np.stack(codes, 1), errors, np.stack(books)


@pytest.mark.parametrize(("spread", "entries"), [(2, 16), (50, 40), (900, 100), (10 ** 8, 3)])
def test_codes_equal_those_of_all_distances(spark, spread, entries):
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread, (900, 8)) + rng.integers(-3, 4, (900, 1)) * spread
    x[300:420] = x[7]                                    # copies, and with them ties
    rows = spark.createDataFrame([(i, v.tolist(), "c") for i, v in enumerate(x)] + [(-5, None, "d")],
                                 "vec_id long, x array<long>, close string").repartition(5)
    coded, books = vector_codes.encode_vectors(rows, parts=4, entries=entries)
    found = sorted(coded.collect(), key=lambda r: r.vec_id)
    codes, errors, entries_now = plain_codes(x, 4, entries, 4)
    assert np.array_equal(books.entries, entries_now)
    assert np.array_equal([r.code for r in found], codes)
    assert [r.error for r in found] == errors.tolist()


def test_bounds_settle_most_parts(spark):
    """On rows in clear groups hardly a distance is left to compute after the first rounds."""
    rng = np.random.default_rng(4)
    x = rng.integers(-4000, 4000, (30, 8))[rng.integers(0, 30, 3000)] + rng.integers(-20, 20, (3000, 8))
    part, moved = x[:, :4], np.zeros(30)
    entries = np.unique(part // 100 * 100, axis=0)[:200]
    moved = np.ones(len(entries))
    start = (np.zeros((3000, 32), int), np.zeros((3000, 32)), np.full(3000, -np.inf))
    close, bounds, outer, own, place = vector_codes.assign_part(part, entries, moved * 0, *start, 16)
    assert place.min() == 32 and close.shape == (3000, 16)
    _, _, _, again, place = vector_codes.assign_part(part, entries, moved, close, bounds, outer, 16)
    assert np.array_equal(own, again) and (place == 1).mean() > 0.5 and place.max() <= 16


def embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{folder}/embeddings.parquet")
    return folder


ODD_VECTORS = [(900, None, 1), (901, [1.0, None, 0.0, 0.0], None), (902, [math.nan, 0.0, 0.0, 0.0], 2),
               (903, [math.inf, 0.0, 0.0, 0.0], 2)]


def test_compressed_embeddings_add_up_by_label(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 4)).astype(np.float32)
    labels = [None if i % 7 == 0 else i % 3 for i in range(500)]
    folder = embeddings(spark, new_work_path(spark, "vectors"),
                        [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels))] + ODD_VECTORS)
    found = sorted(queries.compress_embeddings(spark, folder).collect(), key=lambda r: r.vec_id)
    x = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64)
    codes, errors, books = plain_codes(x, 4, 256, 4)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    for i, r in enumerate(found):
        same = [errors[j] for j in range(500) if labels[j] == labels[i]]
        assert (r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) == (
            i, "".join(f"{k:02x}" for k in codes[i]), errors[i], sum(same), digest)
    assert len(found) == 500
    empty = embeddings(spark, new_work_path(spark, "no-vectors"), ODD_VECTORS)
    assert queries.compress_embeddings(spark, empty).count() == 0
    assert queries.whiten_embeddings(spark, empty).count() == 0


def test_whitened_embeddings_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 40)) * np.linspace(3, 0.5, 40) + 2).astype(np.float32)
    vectors[100:250] = vectors[3]                        # copies count once in the fit
    folder = embeddings(spark, new_work_path(spark, "vectors"),
                        [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + ODD_VECTORS)
    found = {(r.vec_id, r.component): r for r in queries.whiten_embeddings(spark, folder).collect()}
    x = np.floor(vectors.astype(np.float64) * 256)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    n, sums = len(fit), fit.sum(0).astype(int)
    assert len(found) == 400 * 4
    for c in range(1, 5):
        want = (x - fit.mean(0)) @ directions[:, -c] / np.sqrt(values[-c])
        got = np.array([found[i, c].whitened for i in range(400)])
        assert np.allclose(got, want * np.sign(got @ want), atol=1e-9)
        assert found[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-10)
    for i in range(0, 400, 50):
        r = found[i, 1]
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)))
        assert r.identity_error < 1e-10


def test_components_are_found_next_to_a_dominant_one():
    for matrix in (np.diag(np.r_[1e9, 1e5, 3, 2.9, np.linspace(2.8, 0, 60)]), np.diag(np.r_[1.0, np.zeros(63)])):
        values, directions, _ = whitening.strongest(lambda block: matrix @ block, 64, 4, np.trace(matrix))
        assert np.allclose(values, np.diag(matrix)[:4], rtol=1e-9, atol=1e-12)
        assert np.allclose(matrix @ directions, directions * values, atol=1e-12 * values[0])


def test_a_pass_over_few_vectors_takes_few_tasks(spark):
    """However many partitions the vectors come in, every core gets one task at most."""
    rows = spark.createDataFrame([([i, 2 * i, i * i],) for i in range(50)], "x array<long>").repartition(90)
    covariance = whitening.Covariance(rows, 50, [sum(r.x[k] for r in rows.collect()) for k in range(3)])
    assert covariance.rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    x = np.array([[i, 2 * i, i * i] for i in range(50)])
    assert np.allclose(covariance.times(np.eye(3)), np.cov(x.T, bias=True), rtol=1e-12)


def test_vectors_without_spread_have_no_components(spark):
    same = spark.createDataFrame([(i, [1, 2, 3]) for i in range(5)], "vec_id long, x array<long>")
    assert whitening.whiten(same, 4).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 3]) for i in range(5)], "vec_id long, x array<long>")
    found = whitening.whiten(line, 4).collect()
    assert {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)
