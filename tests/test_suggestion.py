"""Tests for the shuffle cost of star schema suggestion."""

from starloom.quality.suggestion import suggest_roles
from tests.support import count_shuffled_rows


def test_shuffle_size_scales_linearly_with_column_count(spark):
    df = spark.range(10_000).selectExpr(
        *(f"concat('{name}', id % 2400) AS {name}" for name in "abcdefghij")
    )
    suggestions = []
    assert (
        count_shuffled_rows(spark, lambda: suggestions.extend(suggest_roles(df)))
        < 3 * 10 * 10_000
    )
    assert sorted(column.role for column in suggestions) == ["attribute"] * 9 + [
        "natural_key"
    ]
