"""Counting the events that follow each row, without forming the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.times import SECOND
from orderflow.operators import ordered
from orderflow.operators.skew import measure_skew

_PRECEDING_OFFSET = -1


def count_following(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    bounds_seconds: Sequence[float],
) -> DataFrame:
    """For each anchor, ``counts``: per bound, the events of its key in ``[time, time + bound]``.

    Each count is the difference of two running counts along the key's timeline, so the work is
    linear even where a key has very many rows on both sides. Null keys match nothing. Equal
    anchors may come back as one row; ``copies`` says how many a row stands for.
    """

    def points(rows: DataFrame, weight: int) -> DataFrame:
        return rows.select(
            key, F.unix_micros(time).alias("at"), F.lit(weight).alias("events")
        )

    timeline = points(anchors, 0).unionByName(
        points(events.filter(F.isnotnull(key)), 1)
    )
    reaches = [round(seconds * SECOND) for seconds in bounds_seconds]
    load = measure_skew(timeline, [key])
    if load.is_skewed:
        is_hot = load.is_hot([key])
        counted = _count_with_window_frames(
            timeline.filter(~is_hot), key, reaches
        ).unionByName(
            _count_with_probe_rows(
                timeline.filter(is_hot), key, reaches, load.hot_pieces
            )
        )
    else:
        counted = _count_with_window_frames(timeline, key, reaches)
    return counted.select(key, F.timestamp_micros("at").alias(time), "copies", "counts")


def _count_with_window_frames(
    timeline: DataFrame, key: str, reaches: Sequence[int]
) -> DataFrame:
    """One shuffle and sort. Frames that start at the beginning are summed incrementally."""
    along = Window.partitionBy(key).orderBy("at")

    def seen_by(reach: int) -> Column:
        return F.sum("events").over(
            along.rangeBetween(Window.unboundedPreceding, reach)
        )

    seen = timeline.withColumn(
        "seen", F.array(*[seen_by(reach) for reach in (_PRECEDING_OFFSET, *reaches)])
    )
    return seen.filter(F.col("events") == 0).select(
        key, "at", F.lit(1).alias("copies"), _running_count_differences(reaches)
    )


def _count_with_probe_rows(
    timeline: DataFrame, key: str, reaches: Sequence[int], block_count: int
) -> DataFrame:
    """Each anchor reads the running count through probe rows, so a timeline can be cut anywhere."""
    offsets = [_PRECEDING_OFFSET, *reaches]
    moments = timeline.groupBy(key, "at").agg(
        F.sum("events").alias("events"),
        F.count_if(F.col("events") == 0).alias("copies"),
    )
    own_events = F.when(F.col("events") > 0, F.array(F.lit(None))).otherwise(F.array())
    own_probes = F.when(F.col("copies") > 0, F.lit(offsets)).otherwise(F.array())
    points = moments.withColumn("offset", F.explode(F.concat(own_events, own_probes)))
    is_probe = F.isnotnull("offset")
    running = ordered.running_sum(F.when(is_probe, 0).otherwise(F.col("events")))
    read_at = F.col("at") + F.coalesce("offset", F.lit(0))
    seen = F.array(
        *[
            F.max(F.when(F.col("offset") == offset, F.col("running")))
            for offset in offsets
        ]
    )
    return (
        ordered.apply_windows_in_blocks(
            points, [key], [read_at, is_probe], {"running": running}, block_count
        )
        .filter(is_probe)
        .groupBy(key, "at", "copies")
        .agg(seen.alias("seen"))
        .select(key, "at", "copies", _running_count_differences(reaches))
    )


def _running_count_differences(reaches: Sequence[int]) -> Column:
    seen = F.col("seen")
    before = F.coalesce(seen[0], F.lit(0))
    return F.array(*[seen[index + 1] - before for index in range(len(reaches))]).alias(
        "counts"
    )
