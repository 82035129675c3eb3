"""Stage delivered files, quarantining invalid records instead of failing the load."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.sources.csv_files import ERROR_TYPES, CsvFiles, Layout
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.warehouse import Snapshot, Warehouse

STAGING = "staged_lines"
QUARANTINE = "quarantined_records"


def stage_with_quarantine(
    files: CsvFiles, layout: Layout, warehouse: Warehouse
) -> Snapshot:
    """Overwrite `STAGING` with the valid, typed records and `QUARANTINE` with the invalid ones.

    Every data record is written to exactly one table. Quarantined records store their raw bytes and most severe error.
    """
    most_severe_error = F.coalesce(
        *(F.when(F.col(error_type), error_type) for error_type in ERROR_TYPES)
    )
    is_valid = F.isnull("reason")
    records_df = (
        files.typed(layout)
        .withColumn("reason", most_severe_error)
        .select(
            "file_id",
            "record_no",
            "reason",
            F.when(~is_valid, F.col("raw")).alias("raw"),
            *layout.names,
        )
    )
    with scratch_scope(warehouse.spark):
        validated_df = materialize(files.with_line_numbers(records_df))
        return warehouse.replace(
            {
                STAGING: validated_df.where(is_valid).select(
                    "file_id", "line_no", *layout.names
                ),
                QUARANTINE: validated_df.where(~is_valid).select(
                    "file_id", "line_no", "reason", "raw"
                ),
            }
        )
