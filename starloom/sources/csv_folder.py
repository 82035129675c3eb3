"""Read and write a table as a folder of Latin-1 CSV files with Spark's built-in CSV source, preserving row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.errors import SourceError
from starloom.functions.fields import null_if_marker
from starloom.functions.text import LATIN_1, to_latin_1
from starloom.operators.ordering import add_row_numbers
from starloom.operators.sizing import get_shuffle_partitions
from starloom.sources.csv_files import Layout

_DIALECT = {
    "header": True,
    "encoding": LATIN_1,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark pads the task number in a file name to five digits; beyond that, file name order would not match row order.
_MAX_WRITER_TASKS = 100_000


def write_csv_folder(
    df: DataFrame,
    path: str,
    layout: Layout,
    order: str,
    records_per_file: int = 1_000_000,
) -> None:
    """Write the layout's columns to a new CSV folder, sorted by ``order`` across files in file name order.

    Characters outside Latin-1 are replaced with question marks. Files are kept small because CSV files that may
    contain quoted line breaks are not splittable.
    """
    num_tasks = min(max(get_shuffle_partitions(df.sparkSession), 2), _MAX_WRITER_TASKS)
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    columns = [
        to_latin_1(name) if name in string_columns else name for name in layout.names
    ]
    sorted_df = (
        df.repartitionByRange(num_tasks, order)
        .sortWithinPartitions(order)
        .select(*columns)
        .toDF(*layout.headers)
    )
    sorted_df.write.options(
        **_DIALECT, maxRecordsPerFile=records_per_file, quoteAll=True
    ).csv(path)


def read_csv_folder(
    spark: SparkSession, path: str, layout: Layout, schema: StructType
) -> DataFrame:
    """Read a CSV folder using the types in ``schema`` and add a 1-based ``line_no`` column.

    Columns are matched by header and may be in any order, as long as it is the same in every file. A mismatched header
    or a malformed record fails the job.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    headers = reader.csv(path).columns
    if missing_headers := [
        header for header in layout.headers if header not in headers
    ]:
        raise SourceError(
            f"{path} lacks the required columns {', '.join(missing_headers)}"
        )
    types = {field.header: schema[field.name].dataType for field in layout.fields}
    raw_df = reader.csv(
        path,
        StructType(
            [StructField(header, types.get(header, StringType())) for header in headers]
        ),
    )
    indexed_df = raw_df.select(
        *(F.col(field.header).alias(field.name) for field in layout.fields),
        F.col("_metadata.file_name").alias("file"),
        # Files are never split, so an ID that increases within each task also increases within each file.
        F.monotonically_increasing_id().alias("row"),
    )
    string_columns = [
        name for name in layout.names if isinstance(schema[name].dataType, StringType)
    ]
    return (
        add_row_numbers(indexed_df, ["file", "row"], "line_no")
        .withColumns(
            {
                name: null_if_marker(F.col(name), layout.markers)
                for name in string_columns
            }
        )
        .select("line_no", *layout.names)
    )
