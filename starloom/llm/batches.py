"""Apply vectorized Arrow functions to a DataFrame in size-bounded slices, without a shuffle."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Kernel = Callable[..., Mapping[str, Sequence]]
_SLICE_BYTES = 2**21


def with_computed_columns(
    df: DataFrame,
    kernel: Kernel,
    input_cols: Sequence[Column],
    output_schema: str,
    slice_bytes: int = _SLICE_BYTES,
    if_null: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the columns declared in the DDL string ``output_schema``, replacing any with the same name.

    ``kernel`` takes one Arrow array per input column and returns one value per row for each output column. Each call
    receives at most ``slice_bytes`` of the first input, or a single oversized row. Other columns never leave the JVM.
    ``if_null`` maps an output to a fallback column of ``df``, so the kernel can return null for unchanged text instead
    of serializing it back.
    """
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in iter_slices(
                batch if isinstance(batch, tuple) else (batch,), slice_bytes
            ):
                values = kernel(*arrays)
                columns = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    temp_col = f"_{uuid.uuid4().hex}"
    computed = df.withColumn(temp_col, F.arrow_udf(apply_kernel, schema)(*input_cols))
    output_cols = {name: F.col(temp_col)[name] for name in schema.names}
    output_cols |= {
        name: F.coalesce(output_cols[name], fallback)
        for name, fallback in (if_null or {}).items()
    }
    return computed.withColumns(output_cols).drop(temp_col)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], output_schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow record batches, dropping empty input and output batches."""
    return df.mapInArrow(
        lambda batches: filter(len, func(filter(len, batches))), output_schema
    )


def as_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def unpack_struct(struct_col: str, field_names: Iterable[str]) -> list[Column]:
    """Return struct fields as columns. Packing rows in a struct avoids name collisions with an operator's columns."""
    return [F.col(struct_col)[name].alias(name) for name in field_names]


def iter_slices(
    arrays: Sequence[pa.Array], max_bytes: int = _SLICE_BYTES
) -> Iterator[Sequence[pa.Array]]:
    """Yield non-empty slices of equal-length arrays, halving until the first fits in ``max_bytes`` or has one row."""
    mid = len(arrays[0]) // 2
    if mid and arrays[0].nbytes > max_bytes:
        yield from iter_slices([array[:mid] for array in arrays], max_bytes)
        yield from iter_slices([array[mid:] for array in arrays], max_bytes)
    elif len(arrays[0]):
        yield arrays
