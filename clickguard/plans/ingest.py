"""Ingestion jobs: labelled CSV lines and raw input messages.

CSV records are decoded with Spark's CSV reader inside a projection
(``from_csv``) and their field counts measured with a regular expression,
so malformed records are classified rather than silently padded or cut.
Rejected records always go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import FEATURE_DIM, LABELLED_FIELDS, VISIT_FIELDS
from clickguard.functions.csv_fields import encode_record
from clickguard.functions.features import parse_checked
from clickguard.operators.prepare import fail_if
from clickguard.session import new_work_path, reusable
from clickguard.sources.csv_records import decode_labelled_lines, decode_messages
from clickguard.sources.messages import publish_values
from clickguard.sources.tables import labelled_lines, labelled_visits, visit_messages

# --------------------------------------------------------------------------
# DuckDB statements of the same results.  Fields are cut with a regular expression that
# takes a quoted field whole, instead of Spark's CSV reader.
# --------------------------------------------------------------------------

_FIELDS_SQL = r"""regexp_extract_all({col}, '(^|,)("([^"]|"")*"|[^,]*)', 2)"""
_UNQUOTE_SQL = r"""CASE WHEN f = '' THEN NULL
  WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:len(f) - 1], '""', '"')
  ELSE f END"""

_LINES_SQL_CTE = f"""
raw AS (SELECT line_id, line, list_transform({_FIELDS_SQL.format(col='line')}, lambda f: {_UNQUOTE_SQL}) AS fs
        FROM labelled_lines),
cls AS (
  SELECT line_id, line, fs,
    CASE WHEN line = '' THEN 'empty_line'
         WHEN len(fs) <> 6 THEN 'wrong_field_count'
         WHEN fs[6] IS NOT NULL AND NOT regexp_full_match(fs[6], '-?[0-9]+') THEN 'bad_label'
    END AS reject
  FROM raw
),
accepted AS (
  SELECT line_id, fs[1] AS uuid, fs[2] AS visit_time, fs[3] AS user_id, fs[4] AS item_id, fs[5] AS features,
         try_cast(fs[6] AS INTEGER) AS label
  FROM cls WHERE reject IS NULL
)"""

READ_LABELLED_CSV_SQL = f"""
WITH {_LINES_SQL_CTE}
SELECT * FROM accepted
"""

READ_LABELLED_CSV_WITH_DEFAULTS_SQL = f"""
WITH {_LINES_SQL_CTE}
SELECT line_id, coalesce(uuid, '-1') AS uuid, coalesce(visit_time, '-1') AS visit_time,
       coalesce(user_id, '-1') AS user_id, coalesce(item_id, '-1') AS item_id,
       coalesce(features, array_to_string(list_transform(range(75), lambda i: '0'), ' ')) AS features,
       coalesce(label, 0) AS label
FROM accepted
"""

_NUMBER_SQL = r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?"

VALIDATE_LABELLED_LINES_SQL = f"""
WITH {_LINES_SQL_CTE},
chk AS (
  SELECT *, string_split(fs[5], ' ') AS parts FROM cls
),
tagged AS (
  SELECT CASE
    WHEN line = '' THEN 'empty_line'
    WHEN len(fs) <> 6 THEN 'wrong_field_count'
    WHEN fs[6] IS NULL THEN 'missing_label'
    WHEN fs[6] NOT IN ('0', '1') THEN 'bad_label'
    WHEN fs[5] IS NULL THEN 'missing_features'
    WHEN len(parts) <> 75
      OR NOT list_bool_and(list_transform(parts, lambda t: t = '' OR regexp_full_match(t, '{_NUMBER_SQL}')))
      OR list_bool_or(list_transform(parts, lambda t: t <> '' AND isinf(try_cast(t AS DOUBLE)))) THEN 'bad_features'
    ELSE 'ok' END AS reason
  FROM chk
)
SELECT reason, count(*) AS lines FROM tagged GROUP BY reason
"""

_MESSAGES_SQL_CTE = f"""
mraw AS (SELECT msg_offset, value, list_transform({_FIELDS_SQL.format(col='value')}, lambda f: {_UNQUOTE_SQL}) AS fs
         FROM visit_messages)"""

DECODE_VISIT_MESSAGES_SQL = f"""
WITH {_MESSAGES_SQL_CTE}
SELECT msg_offset, fs[1] AS uuid, fs[2] AS visit_time, fs[3] AS user_id, fs[4] AS item_id, fs[5] AS features
FROM mraw WHERE value <> '' AND len(fs) = 5
"""

_FIVE_FIELDS_SQL = " || ',' || ".join(
    """CASE WHEN {x} IS NULL THEN '' WHEN regexp_matches({x}, '[,"\\r\\n]')
       THEN '"' || replace({x}, '"', '""') || '"' ELSE {x} END""".format(x=c)
    for c in ("uuid", "visit_time", "user_id", "item_id", "features"))

PUBLISH_VISITS_TO_TOPIC_SQL = f"""
SELECT {_FIVE_FIELDS_SQL} AS value FROM labelled_visits
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {_MESSAGES_SQL_CTE}
SELECT msg_offset, value,
       CASE WHEN value = '' THEN 'empty' WHEN len(fs) < 5 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM mraw WHERE value = '' OR len(fs) <> 5
"""

# --------------------------------------------------------------------------
# Labelled lines
# --------------------------------------------------------------------------


def decoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_labelled_lines(labelled_lines(spark, data_dir).select("line_id", "line"))


def _write_quarantine(df: DataFrame, out_dir: str | None, spark: SparkSession, purpose: str) -> str:
    out_dir = out_dir or new_work_path(spark, purpose)
    df.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return out_dir


def read_labelled_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted lines of the labelled file as seven typed columns.

    Empty lines are skipped; lines with a wrong field count or a label that
    is not an integer go to ``<out_dir>/quarantine`` with their reason.
    """
    dec = decoded_lines(spark, data_dir)
    rejected = dec.where(F.col("reject").isNotNull() & (F.col("reject") != "empty_line"))
    _write_quarantine(rejected.select("line_id", "line", F.col("reject").alias("reason")), out_dir, spark,
                      "labelled-csv")
    return dec.where(F.col("reject").isNull()).select("line_id", *LABELLED_FIELDS)


def with_defaults(df: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Fill missing fields: '-1' for ids and time, ``dim`` zeros, label 0."""
    zeros = " ".join(["0"] * dim)
    return df.select(
        "line_id",
        *[F.coalesce(F.col(c), F.lit("-1")).alias(c) for c in ("uuid", "visit_time", "user_id", "item_id")],
        F.coalesce(F.col("features"), F.lit(zeros)).alias("features"),
        F.coalesce(F.col("label"), F.lit(0)).alias("label"))


def read_labelled_csv_with_defaults(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted lines with fixed defaults for empty fields; no nulls remain."""
    return with_defaults(read_labelled_csv(spark, data_dir, out_dir))


def line_reason(dec: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Each decoded line with the first failing check, or 'ok'."""
    feats = F.col("features")
    good = parse_checked(feats, dim).isNotNull()
    reason = (F.when(F.col("reject") == "empty_line", F.lit("empty_line"))
              .when(F.col("reject") == "wrong_field_count", F.lit("wrong_field_count"))
              .when(F.col("label_text").isNull(), F.lit("missing_label"))
              .when(~F.col("label_text").isin("0", "1"), F.lit("bad_label"))
              .when(feats.isNull(), F.lit("missing_features"))
              .when(~good, F.lit("bad_features"))
              .otherwise(F.lit("ok")))
    return dec.select("line_id", "line", reason.alias("reason"))


def validate_labelled_lines(spark: SparkSession, data_dir: str, on_bad: str = "drop",
                            out_dir: str | None = None) -> DataFrame:
    """Count lines per first failing check; failing lines go to quarantine.

    Under ``on_bad='fail'`` the job raises when any line is not 'ok'.
    """
    # The per-line reasons feed both the quarantine and the counts; save them once.
    checked = reusable(line_reason(decoded_lines(spark, data_dir)))
    if on_bad == "fail":
        checked = checked.withColumn(
            "reason", fail_if(F.col("reason") != "ok",
                              F.concat(F.lit("line "), F.col("line_id").cast("string"), F.lit(" fails: "),
                                       F.col("reason")), F.col("reason")))
    _write_quarantine(checked.where(F.col("reason") != "ok"), out_dir, spark, "line-checks")
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


# --------------------------------------------------------------------------
# Messages
# --------------------------------------------------------------------------


def decode_visit_messages(spark: SparkSession, data_dir: str, on_bad: str = "drop") -> DataFrame:
    """Messages with exactly five fields as five string columns.

    Under ``on_bad='fail'`` the first malformed message fails the job.
    """
    dec = decode_messages(visit_messages(spark, data_dir).select("msg_offset", "value"))
    if on_bad == "fail":
        # The check sits on an output column so that pruning cannot drop it.
        offset = fail_if(F.col("problem").isNotNull(),
                         F.concat(F.lit("malformed message at offset "), F.col("msg_offset").cast("string"),
                                  F.lit(": "), F.col("problem")), F.col("msg_offset"))
        return dec.select(offset.alias("msg_offset"), *VISIT_FIELDS)
    return dec.where(F.col("problem").isNull()).select("msg_offset", *VISIT_FIELDS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every message without exactly five fields, with the reason.

    The quarantine is also written as a table under ``out_dir``.
    """
    dec = decode_messages(visit_messages(spark, data_dir).select("msg_offset", "value"))
    bad = dec.where(F.col("problem").isNotNull()).select(
        "msg_offset", F.col("_value").alias("value"), F.col("problem").alias("reason"))
    out_dir = _write_quarantine(bad, out_dir, spark, "message-quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def visit_values(visits: DataFrame) -> DataFrame:
    """Unlabelled CSV message values of visit rows, fields in file order."""
    return visits.select(encode_record(*[F.col(c) for c in VISIT_FIELDS]).alias("value"))


def publish_visits_to_topic(spark: SparkSession, data_dir: str, topic: str | None = None,
                            servers: str | None = None) -> DataFrame:
    """Load every labelled visit into the input topic as an unlabelled message.

    Without a broker the topic is a folder under the checkpoint root; the
    job returns the published values as read back from it.
    """
    values = visit_values(labelled_visits(spark, data_dir))
    if servers:
        publish_values(values, topic, servers)
        return values
    folder = topic or new_work_path(spark, "input-topic")
    publish_values(values, folder)
    return spark.read.parquet(folder).select("value")
