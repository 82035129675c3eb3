"""As-of join: match each row to the nearest earlier or later observation with the same key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import SortedRows


def attach_as_of(
    df: DataFrame,
    observations: DataFrame,
    *,
    key: str,
    row_time: str,
    observed_time: str,
    take: Mapping[str, str],
    row_identity: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Add the ``take`` columns from the latest observation at or before each row's time.

    With ``forward``, use the earliest observation at or after that time. Rows with a null key or time, or without a
    matching observation, get nulls. ``observations`` must be unique by key and time.

    Rows and observations are unioned, sorted and forward-filled, which avoids join fan-out. ``row_identity`` breaks
    ties between rows with the same key and time, so that even those can be split across tasks.
    """
    payload = F.struct(
        F.col(key).alias("_key"),
        *(F.col(source).alias(name) for name, source in take.items()),
    )
    valid_observations = observations.dropna(subset=[key, observed_time]).select(
        key,
        F.col(observed_time).alias(row_time),
        F.lit(False).alias("_is_row"),
        payload.alias("_seen"),
    )
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        valid_observations, allowMissingColumns=True
    )
    time_order = (
        F.desc_nulls_first(row_time) if forward else F.asc_nulls_first(row_time)
    )
    filled = SortedRows(
        timeline, [key, time_order, "_is_row", *row_identity]
    ).fill_forward("_seen")
    is_same_key = F.col("_seen._key") == F.col(key)
    matched_cols = (
        F.when(is_same_key, F.col("_seen")[name]).alias(name) for name in take
    )
    return filled.where("_is_row").select(*df.columns, *matched_cols)
