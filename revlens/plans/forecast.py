"""Buyer revenue forecast from recency, frequency and monetary features.

The forecast answers: how much will each buyer spend over the next
``horizon_days`` days?  It is learned from the data's own past:

1. *Snapshot* features per buyer as of a day (one grouped pass gives both
   snapshots and the label below): purchase frequency, purchase
   rows, days since the last and the first purchase, mean and total value,
   and events of any kind in the 30 days before the day.
2. *Training rows*: the snapshot as of ``as_of - horizon_days`` (``as_of`` is
   the latest event day), labelled with the revenue each buyer actually made
   in the following ``horizon_days`` days.
3. The model is an RFM segment table: buyers fall into segments by
   recency, frequency and recent activity; each segment's forecast is the
   mean label of its training buyers, shrunk toward the overall mean label
   by ``(n * segment_mean + k * overall_mean) / (n + k)``.  Small segments
   lean on the overall mean, large ones on their own history, so the
   forecast degrades gracefully to the overall mean where the features carry
   no signal instead of chasing noise.
4. The *forecast* joins the snapshot as of ``as_of`` to the segment table.

All steps are aggregations and joins: the per-user features are one shuffle
on the user id (partially aggregated), the segment table has one row per
segment (a few dozen, whatever the data size) and is broadcast, and the
reference day is one global aggregate handed to every task as a scalar subquery.
``holdout_scores`` measures the model on buyers left out of training against
the overall-mean forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.scalars import attach_totals
from revlens.operators.tables import materialize
from revlens.plans.clickstream import PURCHASE, event_day, is_event
from revlens.sources import read_table

FEATURES = [
    "frequency", "purchase_rows", "days_since_last_purchase", "days_since_first_purchase", "avg_value", "revenue",
    "recent_events",
]
ACTIVITY_DAYS = 30
# Segment bounds: days since the last purchase, valued purchases, events in the last 30 days.
RECENCY_BOUNDS = (7, 30, 60)
FREQUENCY_BOUNDS = (1, 2, 3)
ACTIVITY_BOUNDS = (1, 6)
PRIOR_WEIGHT = 20.0


def _latest_day(ev: DataFrame) -> DataFrame:
    return ev.agg(F.max(event_day()).alias("_latest"))


def _snapshot_aggs(as_of: Column, prefix: str) -> list[Column]:
    """Aggregates of the features as of ``as_of`` (rows after it are ignored), named with ``prefix``."""
    seen = F.col("_day") <= as_of
    purchase = seen & is_event(PURCHASE)
    value = F.when(purchase, F.col("event_value_in_usd"))
    return [
        F.count(value).alias(f"{prefix}frequency"),
        F.count_if(purchase).alias(f"{prefix}purchase_rows"),
        F.max(F.when(purchase, F.col("_day"))).alias(f"{prefix}last"),
        F.min(F.when(purchase, F.col("_day"))).alias(f"{prefix}first"),
        F.coalesce(F.avg(value), F.lit(0.0)).alias(f"{prefix}avg_value"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias(f"{prefix}revenue"),
        F.count_if(seen & (F.col("_day") > F.date_sub(as_of, ACTIVITY_DAYS))).alias(f"{prefix}recent_events"),
    ]


def _snapshot(per_user: DataFrame, as_of: str, prefix: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The buyers of one snapshot with the forecast's feature columns."""
    p = prefix
    return per_user.where(F.col(f"{p}purchase_rows") > 0).select(
        "user_pseudo_id",
        F.col(as_of).alias("as_of"),
        F.col(f"{p}frequency").cast("double").alias("frequency"),
        F.col(f"{p}purchase_rows").cast("double").alias("purchase_rows"),
        F.datediff(as_of, f"{p}last").cast("double").alias("days_since_last_purchase"),
        F.datediff(as_of, f"{p}first").cast("double").alias("days_since_first_purchase"),
        F.col(f"{p}avg_value").cast("double").alias("avg_value"),
        F.col(f"{p}revenue").cast("double").alias("revenue"),
        F.col(f"{p}recent_events").cast("double").alias("recent_events"),
        *extra,
    )


def buyer_history(ev: DataFrame, horizon_days: int = 30) -> DataFrame:
    """One row per user: the features as of the cut and as of the latest day, and the label.

    The cut is ``horizon_days`` before the latest event day; the label is the
    revenue of the user's purchases after the cut.  Both snapshots and the
    label come from one grouped pass over the events, stored once for
    training and scoring.
    """
    latest = materialize(_latest_day(ev))
    rows = attach_totals(
        ev.where(F.col("user_pseudo_id").isNotNull()).select(
            "user_pseudo_id", "event_name", "event_value_in_usd", event_day().alias("_day")
        ),
        latest,
    ).withColumn("_cut", F.date_sub("_latest", horizon_days))
    after_cut = is_event(PURCHASE) & (F.col("_day") > F.col("_cut"))
    per_user = rows.groupBy("user_pseudo_id").agg(
        F.first("_cut").alias("cut"),
        F.first("_latest").alias("latest"),
        *_snapshot_aggs(F.col("_cut"), "c_"),
        *_snapshot_aggs(F.col("_latest"), "n_"),
        F.coalesce(F.sum(F.when(after_cut, F.col("event_value_in_usd"))), F.lit(0.0)).cast("double").alias("label"),
    )
    return materialize(per_user)


def training_rows(history: DataFrame) -> DataFrame:
    """Buyers as of the cut with their features and the revenue that followed (``label``)."""
    return _snapshot(history, "cut", "c_", ("label",))


def current_rows(history: DataFrame) -> DataFrame:
    """Buyers as of the latest day with their features."""
    return _snapshot(history, "latest", "n_")


def _bucket(col: str, bounds: tuple[int, ...]) -> Column:
    """Index of the first bound the value is below; ``len(bounds)`` past the last."""
    out = F.lit(len(bounds))
    for i, bound in reversed(list(enumerate(bounds))):
        out = F.when(F.col(col) < F.lit(float(bound)), F.lit(i)).otherwise(out)
    return out


def segment(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn(
        "segment",
        F.concat_ws(
            "/",
            _bucket("days_since_last_purchase", RECENCY_BOUNDS),
            _bucket("frequency", FREQUENCY_BOUNDS),
            _bucket("recent_events", ACTIVITY_BOUNDS),
        ),
    )


def fit_model(train: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """The segment table: segment, training buyers, mean label and the shrunk forecast (stored once)."""
    labelled = segment(train)
    overall = labelled.agg(F.avg("label").alias("_overall"))
    per_segment = labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.avg("label").alias("segment_mean")
    )
    k = F.lit(prior_weight)
    table = attach_totals(per_segment, overall).select(
        "segment",
        "buyers",
        "segment_mean",
        F.col("_overall").alias("overall_mean"),
        ((F.col("buyers") * F.col("segment_mean") + k * F.col("_overall")) / (F.col("buyers") + k)).alias(
            "forecast"
        ),
    )
    return materialize(table)


def apply_model(model: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Forecast per buyer; buyers in a segment unseen in training get the overall mean."""
    # One row per segment: a few dozen rows at any data size.
    overall = model.agg(F.first("overall_mean").alias("_overall"))
    scored = segment(snapshot).join(F.broadcast(model.select("segment", "forecast")), "segment", "left")
    return attach_totals(scored, overall).withColumn(
        "prediction", F.coalesce(F.col("forecast"), F.col("_overall"), F.lit(0.0))
    ).drop("forecast", "_overall")


def _in_holdout(share: float) -> Column:
    """A stable pseudo-random split of users by a hash of the id."""
    return (F.abs(F.xxhash64("user_pseudo_id")) % F.lit(10_000)) < F.lit(int(share * 10_000))


def holdout_scores(ev: DataFrame, horizon_days: int = 30, share: float = 0.3) -> DataFrame:
    """Held-out buyers: root mean squared error of the model and of the overall-mean forecast, and totals."""
    rows = training_rows(buyer_history(ev, horizon_days))
    model = fit_model(rows.where(~_in_holdout(share)))
    scored = apply_model(model, rows.where(_in_holdout(share)))
    overall = model.agg(F.first("overall_mean").alias("_overall"))
    return attach_totals(scored, overall).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("_overall") - F.col("label")) ** 2)).alias("mean_rmse"),
        F.sum("prediction").alias("forecast_total"),
        F.sum("label").alias("actual_total"),
    )


def ltv_forecast(ev: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Per buyer: the features as of the latest day and the forecast revenue of the next ``horizon_days``."""
    history = buyer_history(ev, horizon_days)
    model = fit_model(training_rows(history))
    scored = apply_model(model, current_rows(history))
    return scored.select(
        "user_pseudo_id",
        "as_of",
        *FEATURES,
        "segment",
        F.lit(horizon_days).alias("horizon_days"),
        F.col("prediction").alias("forecast_revenue"),
    )


def run_ltv_forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of the forecast against the overall-mean forecast, to track its quality."""
    return holdout_scores(read_table(spark, base_dir, "web_events"))


def run_ltv_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_forecast(read_table(spark, base_dir, "web_events"))
