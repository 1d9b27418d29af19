"""Plans that train models on the archives. Those with a ``cutoff`` train only on rows before it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import instant
from orderflow.models import (
    anomalies,
    baskets,
    demand,
    payment_failure,
    recommendations,
    segments,
)
from orderflow.sources.tables import read_archives, read_table
from orderflow.workspace import scratch_folder, write_table

DEFAULT_CUTOFF = "2025-04-07"


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that users frequently order on the same day, as candidates for bundles.

    An itemset must appear in at least five baskets and have a support of at least 1/400. A ``lift``
    above 1 means that it occurs more often than expected by chance.
    """
    return baskets.frequent_item_sets(read_table(spark, data_dir, "order_archive"))


def user_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a five-segment model, then reload it and assign each user to a segment.

    Users are clustered by order recency, frequency and monetary value, for targeting offers.
    """
    model_dir = model_dir or scratch_folder(spark, "segment-model")
    features = segments.user_features(read_table(spark, data_dir, "order_archive"))
    segments.SegmentModel.fit(features).save(spark, model_dir)
    return segments.SegmentModel.load(spark, model_dir).assign(features)


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each holdout order's first payment.

    The model is trained on data before the cutoff, saved, and reloaded to score later orders, so
    the result reflects how it would perform in production.
    """
    model_dir = model_dir or scratch_folder(spark, "failure-model")
    return payment_failure.backtest(*read_archives(spark, data_dir), cutoff, model_dir)


def item_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual orders per item for the week starting at the cutoff.

    Intended for inventory planning. ``baseline_orders``, the value from one week earlier, is the
    naive baseline to evaluate the forecast against.
    """
    orders = read_table(spark, data_dir, "order_archive")
    menu = read_table(spark, data_dir, "menu_prices")
    return demand.forecast_week(orders, menu, date.fromisoformat(cutoff))


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five items that each user has not yet ordered, then write and return that table.

    Recommendations come from users with similar preferences, based on orders placed before the
    cutoff.
    """
    orders = read_table(spark, data_dir, "order_archive").filter(
        F.col("event_time") < instant(cutoff)
    )
    recommended = recommendations.recommend(
        orders, read_table(spark, data_dir, "menu_prices")
    )
    return write_table(recommended, scratch_folder(spark, "recommendations"))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by how far they and their payments deviate from the user's usual behaviour.

    Review the top-ranked orders for fraud or errors. ``main_signal`` names the most anomalous
    feature.
    """
    return anomalies.score_orders(*read_archives(spark, data_dir))
