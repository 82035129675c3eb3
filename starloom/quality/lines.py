"""Row-level validation and outlier detection for export lines."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.flags import true_condition_names
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.quantiles import exact_quantiles
from starloom.retail.model import NUMBER_COLUMNS, parse_line_date
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Snapshot, Warehouse

CLEAN_LINES = "clean_lines"
QUARANTINED_LINES = "quarantined_lines"

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
_IQR_MULTIPLIER = 3


def broken_rules() -> Column:
    """Return the names of the rules that a line violates. Nulls only violate rules that explicitly check for them."""
    order_date = parse_line_date("order_date")
    ship_date = parse_line_date("ship_date")
    return true_condition_names(
        missing_key=reduce(
            or_, map(F.isnull, ["order_id", "customer_id", "product_id"])
        ),
        bad_date=F.isnull(order_date)
        | (F.isnotnull("ship_date") & F.isnull(ship_date)),
        ships_before_order=ship_date < order_date,
        missing_measure=reduce(or_, map(F.isnull, NUMBER_COLUMNS)),
        quantity_not_positive=F.col("quantity") <= 0,
        discount_out_of_range=~F.col("discount").between(0, 1),
    )


def split_by_rules(lines: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Publish valid lines to `CLEAN_LINES`, and invalid lines with their violated rules to `QUARANTINED_LINES`."""
    checked = lines.withColumn("broken_rules", broken_rules())
    is_clean = F.size("broken_rules") == 0
    return warehouse.replace(
        {
            CLEAN_LINES: checked.where(is_clean).drop("broken_rules"),
            QUARANTINED_LINES: checked.where(~is_clean),
        }
    )


def find_outliers(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return rows whose integer ``value_col`` is outside Tukey's outer fences for their group, with the quartiles."""
    quartiles = materialize(
        exact_quantiles(
            df, [group_col], value_col, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
        )
    )
    q1, q3 = (F.col(name).cast("decimal(20,0)") for name in ("q1", "q3"))
    margin = _IQR_MULTIPLIER * (q3 - q1)
    # A bound that overflows a long becomes null, so it flags no values.
    output_cols = {
        "q1": "q1",
        "q3": "q3",
        "low": (q1 - margin).try_cast("long"),
        "high": (q3 + margin).try_cast("long"),
    }
    with_bounds = join_lookups(
        df, Lookup(quartiles, [group_col], output_cols, match_nulls=True)
    )
    return with_bounds.where(
        (F.col(value_col) < F.col("low")) | (F.col(value_col) > F.col("high"))
    ).drop("low", "high")
