"""User segmentation by recency, frequency and spend (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import money
from orderflow.functions.times import utc_date
from orderflow.models.parameters import load_parameters, save_parameters
from orderflow.workspace import cached, materialize

FEATURES = ("order_count", "spend", "idle_days")


def user_features(orders: DataFrame) -> DataFrame:
    """Compute each non-null user's order count, spend and days since last order, as of the table's latest date."""
    value = money.order_value()
    users = materialize(
        orders.groupBy("user_name").agg(
            F.count("*").alias("order_count"),
            money.finite_total(F.when(value > 0, value)).alias("spend"),
            utc_date(F.max("event_time")).alias("last_date"),
        ),
        "user-traits",
    )
    as_of_date = F.lit(users.agg(F.max("last_date")).first()[0]).cast("date")
    known_users = users.filter(F.isnotnull("user_name"))
    return known_users.withColumn(
        "idle_days", F.datediff(as_of_date, "last_date")
    ).drop("last_date")


@dataclass(frozen=True)
class SegmentModel:
    """K-means centres in the space of standardised ``ln(1 + feature)``."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, users: DataFrame, num_segments: int = 5, seed: int = 1
    ) -> SegmentModel:
        """Fit on :func:`user_features` output. With too few distinct feature vectors, each is its own segment."""
        log_features = [F.log1p(feature) for feature in FEATURES]
        means, scales = users.agg(
            F.array(*[F.coalesce(F.avg(col), F.lit(0.0)) for col in log_features]),
            F.array(
                *[
                    F.when(F.min(col) < F.max(col), 1 / F.stddev_pop(col)).otherwise(
                        0.0
                    )
                    for col in log_features
                ]
            ),
        ).first()
        points = users.select(
            F.array(*_standardise_features(means, scales)).alias("point")
        )
        distinct_points = [
            row.point for row in points.distinct().take(num_segments + 1)
        ]
        if len(distinct_points) <= num_segments:
            return cls(
                means, scales, sorted(distinct_points) or [[0.0] * len(FEATURES)]
            )
        with cached(
            points.select(array_to_vector("point").alias("features"))
        ) as vectors:
            model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=0.002).fit(
                vectors
            )
        return cls(
            means, scales, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        return cls(**load_parameters(spark, path))

    def assign(self, users: DataFrame) -> DataFrame:
        """Add ``segment_id``, the index of the nearest centre. Segment 0 has the lowest order frequency."""
        point = _standardise_features(self.means, self.scales)
        distances = [
            F.struct(
                sum((x - c) ** 2 for x, c in zip(point, centre)),
                F.lit(segment_id).alias("number"),
            )
            for segment_id, centre in enumerate(self.centres)
        ]
        return users.withColumn(
            "segment_id", F.array_min(F.array(*distances))["number"]
        )


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.log1p(feature) - mean) * scale
        for feature, mean, scale in zip(FEATURES, means, scales)
    ]
