"""Flag rows with the names of the conditions they satisfy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of true conditions, in argument order. Null conditions are treated as false."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")
