"""Combine CSV exports from different tools into one typed source table for refreshing the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.errors import SourceError
from starloom.operators.ordering import add_row_numbers
from starloom.plans.refresh import LoadReport, stage_table
from starloom.retail.loads import ExportOptions
from starloom.retail.model import EXPORT
from starloom.sources.csv_files import Field
from starloom.sources.extract import CSV_PREFIX, open_source
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import Warehouse, open_warehouse

TYPED_LINES = "typed_lines"


def load_exports(
    spark: SparkSession,
    exports: Mapping[str, ExportOptions],
    destination: Warehouse | str,
    *,
    row_id_header: str | None = None,
) -> LoadReport:
    """Overwrite `TYPED_LINES` with ``row_id``, ``export_no`` and the 23 typed fields of every row in the exports.

    ``exports`` maps each Latin-1 CSV file or directory to its read options; ``export_no`` is its 0-based index.
    ``row_id`` is read from the ``row_id_header`` column if given; otherwise rows are numbered sequentially from 1
    across all exports. A missing column or unparseable value in any export fails the load and overwrites nothing.
    """
    if not exports:
        raise SourceError("There are no exports to load")
    paths = list(exports)
    row_id_fields = (Field(row_id_header, "row_id", "long"),) if row_id_header else ()

    def read_export(export_no: int) -> DataFrame:
        options = exports[paths[export_no]]
        layout = replace(options.layout, fields=EXPORT.fields + row_id_fields)
        lines_df = open_source(
            spark,
            CSV_PREFIX + str(paths[export_no]).removeprefix(CSV_PREFIX),
            layout,
            "row_id",
        )
        return options.apply(lines_df).withColumn(
            "export_no", F.lit(export_no).cast("long")
        )

    with scratch_scope(spark):
        lines_df = reduce(
            DataFrame.union, map_concurrently(spark, read_export, range(len(paths)))
        )
        rows_extracted = lines_df.count()
        if not row_id_header:
            lines_df = add_row_numbers(
                lines_df.withColumnRenamed("row_id", "place"),
                ["export_no", "place"],
                "row_id",
            )
        typed_df = lines_df.select("row_id", "export_no", *EXPORT.names)
        with open_warehouse(spark, destination).change() as transaction:
            return stage_table(
                transaction, TYPED_LINES, lambda: typed_df, rows_extracted
            )
