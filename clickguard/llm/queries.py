"""The text operators applied to the tables of a data folder; each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import (
    byte_pairs,
    decontaminate,
    host_reputation,
    maxscore,
    packing,
    pii,
    quality,
    repeats,
    ring_shards,
    simhash,
    toxicity,
    vector_codes,
    whitening,
)
from clickguard.session import reusable
from clickguard.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(n: int):
    """Remainder that decides which rows may teach a classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the doc_ids is held out from training."""
    documents = read(spark, data_dir, "documents")
    labelled = read(spark, data_dir, "labels").where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    weights = quality.fit_quality_classifier(documents, labelled)
    return quality.score_quality(documents.select("doc_id", "text"), weights).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: A document counts as toxic from this score on.
TOXIC_SCORE = 0.3


def fit_toxicity(documents: DataFrame, labels: DataFrame):
    """Train on the labelled rows outside the held-out quarter; their toxic share is the class prior."""
    labelled = labels.where((_fold(4) != 2) & F.col("toxic").isNotNull())
    prior = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.fit_toxicity_classifier(documents.where(_fold(4) != 2), labelled.where("toxic = 1"), prior)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the doc_ids is held out from training."""
    documents = read(spark, data_dir, "documents")
    weights = fit_toxicity(documents, read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), weights).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and the digest of the words left without repeated passages."""
    cleaned = repeats.drop_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


#: Host, start of the path, verdict.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url: by the longest rule that fits, else by its host's reputation.

    A host's reputation comes from the quality of the texts on its pages.
    """
    weights = quality.fit_quality_classifier(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")))
    text = host_reputation.page_text(F.col("html"))
    scored = quality.score_quality(read(spark, data_dir, "pages").select("page_id", "url", text.alias("text")), weights)
    # Saved, as the reputation of hosts and the verdicts both read it.
    pages = reusable(scored.select("page_id", "url", F.when(F.trim("text") != "", (F.col("score") >= 0.5).cast("int")).alias(
        "good")))
    return host_reputation.judge_urls(pages, URL_RULES, "good").select("page_id", "host", "path", "rule", "verdict")


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with equal numbers of documents in all shards."""
    text = F.coalesce("text", F.lit(""))
    sizes = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return ring_shards.assign_shards(sizes, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in training documents, one row per document and item."""
    return decontaminate.find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def finite(vector: str):
    """Whether a vector is there and has neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def steps_of(vector: str, size: int):
    """Components as whole steps of 1/size, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * size))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector, over components in steps of 1/64."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", F.when(finite("embedding"), steps_of("embedding", 64)).alias("terms"))
    return maxscore.search_top_k(vectors.where("vec_id % 20 = 0"), vectors)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, the digest of the patterns' spans, and all spans."""
    found = pii.personal_spans(read(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [pii.count_kind("spans", kind).alias(f"n_{kind}") for kind in pii.KINDS[:pii.TERM]]
    patterns = F.filter("spans", lambda s: s["kind"] < pii.TERM)
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(patterns), 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"))


def encode_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes that they decode to, as counts and digests."""
    codec = byte_pairs.BytePairCodec(spark, ranks or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    encoded = codec.encode(read(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.transform("token_ids", lambda k: k.cast("string")), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("token_ids")), 256).alias("decoded_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, its error, the error of its label, and the digest of the codebooks."""
    vectors = read(spark, data_dir, "embeddings").where(finite("embedding")).select(
        "vec_id", "label", steps_of("embedding", 1024).alias("x"))
    coded, books = vector_codes.encode_vectors(vectors)
    text = F.array_join(F.transform("code", lambda k: F.lower(F.lpad(F.hex(k), 2, "0"))), "")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest components of every embedding, whitened, with what they explain."""
    vectors = read(spark, data_dir, "embeddings").where(finite("embedding")).select(
        "vec_id", steps_of("embedding", 256).alias("x"))
    return whitening.whiten(vectors, components=4)
