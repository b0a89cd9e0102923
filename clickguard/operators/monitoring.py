"""Reports on messages and examples: who sends spam and when, what comes late or twice, which data drifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.config import CLIP_LIMIT, GRID_SIZE
from clickguard.operators.metrics import grid_bucket
from clickguard.operators.prepare import ScalerModel
from clickguard.session import reusable

_CLOCK = r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def visit_instant(text: Column) -> Column:
    """Visit time as a timestamp, read as UTC; null unless it is a full date and time or ten digits of epoch seconds."""
    dated = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _CLOCK) | text.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}" + _CLOCK)
    return (F.when(dated, F.concat(F.translate(text, "/", "-"), F.lit("Z")).try_cast("timestamp"))
            .when(text.rlike(r"^[0-9]{10}\z"), F.timestamp_seconds(text.try_cast("long"))))


def lateness_report(scored: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Scored, late and on-time messages per UTC hour of arrival, with the spam share of both groups.

    ``scored`` has ``arrival_ts``, ``visit_time`` (text) and ``pred_label``.
    Messages whose visit time cannot be read are neither late nor on time.
    """
    seconds = F.unix_seconds("arrival_ts")
    delay = F.unix_micros("arrival_ts") - F.unix_micros("visit_at")
    rows = scored.withColumn("visit_at", visit_instant(F.col("visit_time"))).select(
        F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("arrival_hour"), "pred_label",
        (delay > late_after_s * 1_000_000).alias("is_late"))
    return rows.groupBy("arrival_hour").agg(
        F.count("*").alias("scored"), F.count_if("is_late").alias("late"), F.count_if(~F.col("is_late")).alias("on_time"),
        F.count_if(F.col("is_late").isNull()).alias("unknown_time"),
        F.avg(F.when(F.col("is_late"), F.col("pred_label"))).alias("late_spam_share"),
        F.avg(F.when(~F.col("is_late"), F.col("pred_label"))).alias("on_time_spam_share"))


def spam_accounts(scored: DataFrame) -> DataFrame:
    """Visits and predicted spam per account: (user_id, visits, spam_visits, spam_share, spam_items).

    ``scored`` has ``digest`` (equal for redeliveries of one message),
    ``user_id``, ``item_id`` and ``pred_label``.  Redeliveries count once,
    spaces around ids do not matter, and visits without an account are left
    out.  Counts are summed per account and item first, so that a very busy
    account is no burden to a single task.
    """
    user, item = (F.nullif(F.trim(c), F.lit("")).alias(c) for c in ("user_id", "item_id"))
    visits = scored.select("digest", user, item, "pred_label").where("user_id is not null").distinct()
    by_item = visits.groupBy("user_id", "item_id").agg(F.count("*").alias("n"), F.sum("pred_label").alias("spam"))
    return by_item.groupBy("user_id").agg(
        F.sum("n").alias("visits"), F.sum("spam").alias("spam_visits"), (F.sum("spam") / F.sum("n")).alias("spam_share"),
        F.count_if((F.col("spam") > 0) & F.col("item_id").isNotNull()).alias("spam_items"))


def spam_sessions(visits: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Runs of one account's visits, each at most ``gap_s`` seconds after the one before.

    ``visits`` has ``digest`` (equal for redeliveries of one message, which
    count once), ``user_id``, ``item_id`` and ``visit_s``, the visit time in
    seconds.  Returns (user_id, session_start, session_end, spam_visits,
    spam_items); missing items are not counted.

    Visits within one stretch of ``gap_s`` seconds always belong together, so
    they are summed by stretch first.  Only stretches are put in order, and
    a very busy account is no burden to a single task.
    """
    stretch = F.floor(F.col("visit_s") / gap_s).alias("stretch")
    by_item = reusable(visits.select("digest", "user_id", "item_id", "visit_s").distinct().groupBy(
        "user_id", stretch, "item_id").agg(F.count("*").alias("n"), F.min("visit_s").alias("first"),
                                           F.max("visit_s").alias("last")))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    stretches = by_item.groupBy("user_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = stretches.select("user_id", "stretch", F.when(F.coalesce(pause > gap_s, F.lit(True)), F.col("first")).alias(
        "start")).select("user_id", "stretch", F.last("start", ignorenulls=True).over(in_order).alias("start"))
    return (by_item.join(starts, ["user_id", "stretch"])
            .groupBy("user_id", "start", "item_id").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
            .groupBy("user_id", "start").agg(F.max("last").alias("last"), F.sum("n").alias("spam_visits"),
                                             F.count("item_id").alias("spam_items"))
            .select("user_id", F.timestamp_seconds("start").alias("session_start"),
                    F.timestamp_seconds("last").alias("session_end"), "spam_visits", "spam_items"))


def feature_drift(messages: DataFrame, scaler: ScalerModel, clip: float = CLIP_LIMIT) -> DataFrame:
    """Per UTC day of arrival and feature: how far the messages lie from the training data.

    ``messages`` has ``arrival_ts`` and the parsed vector ``x``, null for
    messages that don't count.  ``shift`` is the distance of the means in
    training deviations, ``clipped_share`` the share of values beyond
    ``clip`` deviations, which the model only sees clamped.  At most one
    row per task, day and feature is shuffled.
    """
    mean, scale = (F.array(*map(F.lit, values))[F.col("feature_index")] for values in (scaler.mean, scaler.scale))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86400).cast("int")).alias("arrival_date")
    values = messages.select(day, F.posexplode("x").alias("feature_index", "value"))
    daily = values.groupBy("arrival_date", "feature_index").agg(
        F.count("*").alias("messages"), F.avg("value").alias("live_mean"),
        F.avg((F.abs((F.col("value") - mean) / scale) > clip).cast("double")).alias("clipped_share"))
    return daily.select("arrival_date", "feature_index", "messages", "live_mean",
                        ((F.col("live_mean") - mean) / scale).alias("shift"), "clipped_share")


def redeliveries(messages: DataFrame) -> DataFrame:
    """Messages that repeat an earlier one: (msg_offset, first_offset, data, first_data, agree).

    ``messages`` has ``msg_offset``, ``digest`` of the whole value and the
    prediction ``data``, null where there is none.
    """
    rows = reusable(messages.select("msg_offset", "digest", "data"))
    firsts = rows.groupBy("digest").agg(F.min(F.struct("msg_offset", "data")).alias("first"), F.count("*").alias("n"))
    return rows.join(firsts.where("n > 1"), "digest").where("msg_offset > first.msg_offset").select(
        "msg_offset", F.col("first.msg_offset").alias("first_offset"), "data", F.col("first.data").alias("first_data"),
        (F.col("data") == F.col("first.data")).alias("agree"))


def split_drift(scored: DataFrame, limit: float = 1.95) -> DataFrame:
    """Compare each split with all other rows: class balance and the distribution of scores.

    ``scored`` has ``split``, ``y`` and ``p``.  ``score_gap`` is the largest
    difference between the shares of rows above any threshold of the metric
    grid.  A split has drifted when a gap exceeds what samples of these sizes
    show by chance, with ``limit`` as the critical value of the two-sample test.
    """
    buckets = scored.groupBy("split", grid_bucket(F.col("p")).alias("bucket")).agg(
        F.count("*").alias("n"), F.sum(F.col("y").cast("long")).alias("spam"), F.sum("p").alias("p"))
    # At most 201 buckets a split from here on, each compared with every threshold.
    grid = buckets.select("*", F.explode(F.sequence(F.lit(0), F.lit(GRID_SIZE - 1))).alias("threshold")).groupBy(
        "split", "threshold").agg(F.sum("n").alias("n"), F.sum("spam").alias("spam"), F.sum("p").alias("p"), F.sum(
            F.when(F.col("threshold") < F.col("bucket"), F.col("n")).otherwise(0)).alias("above"))
    everyone = Window.partitionBy("threshold")
    others = F.nullif(F.sum("n").over(everyone) - F.col("n"), F.lit(0))

    def gap(column: str) -> Column:
        return F.abs(F.col(column) / F.col("n") - (F.sum(column).over(everyone) - F.col(column)) / others)

    compared = grid.select("split", "n", (F.col("spam") / F.col("n")).alias("spam_share"),
                           (F.col("p") / F.col("n")).alias("mean_score"), gap("spam").alias("balance_gap"),
                           gap("above").alias("score_gap"), (limit * F.sqrt(1 / F.col("n") + 1 / others)).alias("chance"))
    return compared.groupBy("split").agg(
        F.max("n").alias("rows"), *[F.max(c).alias(c) for c in ("spam_share", "mean_score", "balance_gap", "score_gap")],
        F.coalesce(F.greatest(F.max("balance_gap"), F.max("score_gap")) > F.max("chance"), F.lit(False)).alias("drifted"))
