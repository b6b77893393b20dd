"""Reduce overlapping time intervals to a timeline of the minimum active value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import lookup_join
from ledgermill.operators.ordering import number_rows
from ledgermill.sources.scratch import materialize


def least_in_force(claims: DataFrame, key: str, value: str) -> DataFrame:
    """Return the minimum active `value` per key at each interval boundary; null if none is active.

    Each row of `claims` is an interval from `valid_from` until `valid_to`, where null means
    unbounded. Intervals with the same key and value must not overlap. The result contains the key,
    the value, and the `time` and `step` of each boundary, as expected by `as_of_join`.

    Checking every interval at every boundary would be quadratic for a key with many intervals.
    Instead, each key's steps are bucketed into cells of size 1, 2, 4, ..., as in a segment tree.
    Each interval is covered by at most two cells per level, and each step queries the one cell
    per level that contains it.
    """
    events = _build_boundary_events(claims, key, value)
    step_ranges = events.groupBy(key, value, "valid_from").agg(
        F.min("step").alias("first"),
        F.coalesce(
            F.max(F.when(F.col("ends"), F.col("step"))), F.max("steps") + 1
        ).alias("after"),
    )
    first_cell = _cell_index(F.col("first") - 1) + 1
    last_cell = _cell_index(F.col("after")) - 1
    cell_minimums = (
        step_ranges.withColumn(
            "level", _explode_levels(F.col("after") - F.col("first"))
        )
        .where(first_cell <= last_cell)
        .withColumn("cell", F.explode(F.array_distinct(F.array(first_cell, last_cell))))
        .groupBy(key, "level", "cell")
        .agg(F.min(value).alias(value))
    )
    point_queries = events.select(
        key, "time", "step", _explode_levels(F.col("steps")).alias("level")
    ).withColumn("cell", _cell_index(F.col("step")))
    candidates = lookup_join(point_queries, cell_minimums, [key, "level", "cell"])
    return candidates.groupBy(key, "time", "step").agg(F.min(value).alias(value))


def _build_boundary_events(claims: DataFrame, key: str, value: str) -> DataFrame:
    """Build start and end events for non-empty intervals, numbered `step` of `steps` per key."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    events = (
        claims.where(start.isNull() | end.isNull() | (start < end))
        .groupBy(key, start, end)
        .agg(F.min(value).alias(value))
        .withColumn("ends", F.explode(F.lit([False, True])))
        .where(~F.col("ends") | end.isNotNull())
        .withColumn("time", F.when(F.col("ends"), end).otherwise(start))
        .drop("valid_to")
    )
    numbered = number_rows(
        events, [key], ["time", value, "ends"], "step", sized_by=claims
    )
    event_counts = events.groupBy(key).agg(F.count("*").alias("steps"))
    return materialize(lookup_join(numbered, event_counts, [key]))


def _explode_levels(length: Column) -> Column:
    """Generate one row per level whose cell size, 2**level, does not exceed `length`."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1))


def _cell_index(step: Column) -> Column:
    return F.call_function("shiftright", step, F.col("level"))
