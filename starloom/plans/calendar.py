"""Build a continuous date dimension for reporting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.dimensions import add_calendar_attributes
from starloom.plans.model import Calendar
from starloom.sources.scratch import materialize


def build_continuous_calendar(
    source_df: DataFrame, calendar: Calendar, date_roles: Mapping[str, Column]
) -> DataFrame:
    """Return one row per day from the earliest to the latest source date, with surrogate keys 1..N.

    ``date_roles`` maps output column names to source date expressions; each output column counts source rows per day.
    """
    daily_counts_df = materialize(
        source_df.select(
            F.posexplode(F.array(*date_roles.values())).alias("usage", calendar.day)
        )
        .dropna()
        .groupBy(calendar.day)
        .agg(
            *(
                F.count_if(F.col("usage") == i).alias(name)
                for i, name in enumerate(date_roles)
            )
        )
    )
    # The sequence is bounded regardless of source size: four-digit years span fewer than four million days.
    date_spine_df = (
        daily_counts_df.agg(
            F.min(calendar.day).alias("first"), F.max(calendar.day).alias("last")
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("last", "first")))
        )
        .withColumns(
            {
                calendar.key: F.col("offset").cast("long") + 1,
                calendar.day: F.date_add("first", "offset"),
            }
        )
    )
    return (
        add_calendar_attributes(date_spine_df, calendar)
        .join(daily_counts_df, calendar.day, "left")
        .fillna(0, list(date_roles))
        .select(*calendar.columns, *date_roles)
    )
