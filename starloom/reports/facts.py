"""Join sales facts to the dimension attributes that reports group by."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.facts import join_dimension_attributes
from starloom.plans.model import Tables
from starloom.retail.model import CALENDAR, SALES, SALES_STAR


def get_sales_with_attributes(
    star: Tables,
    *required: str,
    **attributes_by_role: Mapping[str, str] | Sequence[str],
) -> DataFrame:
    """Return sales facts with no nulls in the ``required`` columns, joined to the given attributes of each role."""
    facts = star[SALES]
    for column in required:
        facts = facts.where(F.isnotnull(column))
    return join_dimension_attributes(facts, SALES_STAR, star, **attributes_by_role)


def get_dated_sales(
    star: Tables,
    *required: str,
    **attributes_by_role: Mapping[str, str] | Sequence[str],
) -> DataFrame:
    """Like `get_sales_with_attributes`, but add ``ordered_on`` and drop facts with no order date in the calendar."""
    facts = get_sales_with_attributes(
        star, *required, order_date={"ordered_on": CALENDAR.day}, **attributes_by_role
    )
    return facts.where(F.isnotnull("ordered_on"))
