"""Monitoring jobs over the input topic, scored by the models that serve it.

The registry of serving models is the pair of tables ``served_models`` and
``served_layers``; it fills while the topic runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import monitoring
from clickguard.operators.prepare import collect_scaler
from clickguard.operators.registry import serving_registry
from clickguard.operators.scoring import ServedModels, score_raw, with_valid_features
from clickguard.plans.evaluation import scored_usable
from clickguard.plans.ingest import DECODE_VISIT_MESSAGES_SQL
from clickguard.plans.model_review import SERVING_SQL_CTE
from clickguard.plans.preparation import FIT_FEATURE_SCALER_SQL, fit_feature_scaler
from clickguard.plans.scoring import BATCH_SCORE_MESSAGES_SQL
from clickguard.plans.streams import files_per_trigger, stage_input_topic
from clickguard.session import finish_once, new_work_path
from clickguard.sources.csv_records import decode_messages
from clickguard.sources.messages import read_topic_stream
from clickguard.sources.tables import visit_messages
from clickguard.streaming.scoring import pinned_version, run_to_end

MONITOR_FEATURE_DRIFT_SQL = f"""
WITH scored AS ({BATCH_SCORE_MESSAGES_SQL}), training AS ({FIT_FEATURE_SCALER_SQL}),
live AS (
  SELECT timezone('UTC', arrival_ts)::DATE AS arrival_date, unnest(range(75)) AS feature_index,
         unnest(list_transform(string_split(features, ' '), lambda t: CASE WHEN t = '' THEN 0 ELSE t::DOUBLE END)) AS v
  FROM ({DECODE_VISIT_MESSAGES_SQL}) JOIN scored USING (msg_offset) JOIN visit_messages USING (msg_offset))
SELECT arrival_date, feature_index::INTEGER AS feature_index, count(*) AS messages, avg(v) AS live_mean,
       (avg(v) - any_value(mean)) / any_value(scale) AS shift,
       avg(CASE WHEN (v - mean) / scale BETWEEN -5 AND 5 THEN 0.0 ELSE 1.0 END) AS clipped_share
FROM live JOIN training USING (feature_index) GROUP BY ALL
"""

TRACK_SPAM_SESSIONS_SQL = f"""
WITH {SERVING_SQL_CTE}, scored AS ({BATCH_SCORE_MESSAGES_SQL}),
visits AS (
  SELECT DISTINCT value, nullif(trim(user_id), '') AS user_id, nullif(trim(item_id), '') AS item_id, epoch(arrival_ts) AS a,
         CASE WHEN regexp_full_match(visit_time, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN epoch(try_cast(replace(visit_time, '/', '-') AS TIMESTAMP))
              WHEN regexp_full_match(visit_time, '[0-9]{{10}}') THEN visit_time::DOUBLE END AS t
  FROM ({DECODE_VISIT_MESSAGES_SQL}) JOIN scored USING (msg_offset) JOIN visit_messages USING (msg_offset)
  WHERE data = '1'),
once AS (SELECT DISTINCT value, user_id, item_id, t FROM visits WHERE user_id IS NOT NULL AND abs(a - t) <= 72 * 3600),
marked AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 3600, true)::INTEGER AS is_first FROM once),
numbered AS (SELECT *, sum(is_first) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, make_timestamp((min(t) * 1000000)::BIGINT) AS session_start,
       make_timestamp((max(t) * 1000000)::BIGINT) AS session_end, count(*) AS spam_visits, count(DISTINCT item_id) AS spam_items
FROM numbered GROUP BY user_id, session
"""


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of the topic, decoded."""
    return _decode(visit_messages(spark, data_dir))


def _decode(messages: DataFrame) -> DataFrame:
    """Messages of the right shape with their fields, arrival time and the digest of their value."""
    decoded = decode_messages(messages, keep=("msg_offset", "arrival_ts"))
    return decoded.where("problem is null").withColumn("digest", F.sha2("_value", 256))


def report_spam_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and predicted spam of every visiting account, to find the accounts behind the spam."""
    model = serving_registry(spark, data_dir).load()
    return monitoring.spam_accounts(score_raw(_decoded(spark, data_dir), model, outputs=("pred_label",),
                                              keep=("digest", "user_id", "item_id")))


def score_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and on-time messages per hour of arrival, and how much of each is spam."""
    model = serving_registry(spark, data_dir).load()
    return monitoring.lateness_report(score_raw(_decoded(spark, data_dir), model, outputs=("pred_label",),
                                                keep=("arrival_ts", "visit_time")))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that repeat an earlier one, and whether both deliveries got the same prediction.

    Each delivery has the prediction of the stream that follows the registry,
    so a model change between two deliveries can part them.
    """
    scored = ServedModels(serving_registry(spark, data_dir)).score(
        with_valid_features(_decoded(spark, data_dir)), ("msg_offset",))
    messages = visit_messages(spark, data_dir).select("msg_offset", F.sha2("value", 256).alias("digest"))
    return monitoring.redeliveries(messages.join(
        scored.select("msg_offset", F.col("pred_label").cast("string").alias("data")), "msg_offset", "left"))


def evaluate_split_drift(spark: SparkSession, data_dir: str, limit: float = 1.95) -> DataFrame:
    """Flag a split whose class balance or scores no longer look like those of the others."""
    scored = scored_usable(spark, data_dir, split=None, registry=serving_registry(spark, data_dir))
    return monitoring.split_drift(scored, limit)


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival and feature, how far messages have moved from the training data."""
    scaler = collect_scaler(fit_feature_scaler(spark, data_dir))
    return monitoring.feature_drift(with_valid_features(_decoded(spark, data_dir)), scaler)


def track_spam_sessions(spark: SparkSession, data_dir: str, work: str | None = None, topic: str | None = None,
                        most_hours_apart: int = 72) -> DataFrame:
    """Sessions of predicted spam per account: when it strikes, how often and at how many items.

    A stream scores the topic and appends the spam visits to ``<work>/spam``.
    It keeps no state besides its position, so its memory does not grow and
    the order of arrival does not matter.  Called again with the same
    ``work``, it goes on with what is new, scored by the same model.
    Messages that arrive more than ``most_hours_apart`` hours before or after
    their visit are ignored.
    """
    work = work or new_work_path(spark, "sessions")
    topic = topic or finish_once(spark, f"{work}/topic", lambda folder: stage_input_topic(spark, data_dir, folder))
    registry = serving_registry(spark, data_dir)
    model = registry.load(pinned_version(spark, registry, f"{work}/checkpoint"))
    stream = read_topic_stream(spark, topic, max_files_per_trigger=files_per_trigger(spark))
    user, item = (F.nullif(F.trim(c), F.lit("")).alias(c) for c in ("user_id", "item_id"))
    scored = score_raw(_decode(stream), model, outputs=("pred_label",),
                       keep=("digest", "arrival_ts", "visit_time", "user_id", "item_id"))
    spam = scored.where("pred_label = 1").select(
        "digest", user, item, F.unix_seconds(monitoring.visit_instant(F.col("visit_time"))).alias("visit_s"),
        F.unix_micros("arrival_ts").alias("arrival_us"))
    apart = F.abs(F.col("arrival_us") - F.col("visit_s") * 1_000_000)
    spam = spam.where(F.col("user_id").isNotNull() & (apart <= most_hours_apart * 3_600_000_000)).drop("arrival_us")
    run_to_end([spam.writeStream.format("parquet").option("path", f"{work}/spam").option(
        "checkpointLocation", f"{work}/checkpoint/spam").trigger(availableNow=True).start()])
    return monitoring.spam_sessions(spark.read.schema(spam.schema).parquet(f"{work}/spam"))
