"""Readers for the visit tables, always with an explicit schema.

Every table lives at ``<data_dir>/<name>.parquet``.  Passing the schema
keeps scans independent of file footers and lets Catalyst prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABELLED_VISITS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("visit_time", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("features", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

LABELLED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

VISIT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

MODEL_VERSIONS_SCHEMA = T.StructType([
    T.StructField("model_version", T.IntegerType()),
    T.StructField("preset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("input_dim", T.IntegerType()),
    T.StructField("output_kind", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("clip_limit", T.DoubleType()),
    T.StructField("feature_mean", T.ArrayType(T.DoubleType())),
    T.StructField("feature_scale", T.ArrayType(T.DoubleType())),
    T.StructField("input_name", T.StringType()),
    T.StructField("output_name", T.StringType()),
])

MODEL_LAYERS_SCHEMA = T.StructType([
    T.StructField("model_version", T.IntegerType()),
    T.StructField("layer_no", T.IntegerType()),
    T.StructField("in_dim", T.IntegerType()),
    T.StructField("out_dim", T.IntegerType()),
    T.StructField("activation", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "labelled_visits": LABELLED_VISITS_SCHEMA,
    "labelled_lines": LABELLED_LINES_SCHEMA,
    "visit_messages": VISIT_MESSAGES_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "model_layers": MODEL_LAYERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one visit table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def labelled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_visits")


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_lines")


def visit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_messages")
