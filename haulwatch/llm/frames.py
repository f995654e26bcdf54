"""Helpers for adding computed columns to a text DataFrame, regardless of its other columns."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Tasks process this many bytes at a time, regardless of the session's Arrow batch size.
_SLICE_BYTES = 4 << 20
# Row-wise operations gain nothing from slices that large, and need many times the slice size in memory.
ROW_WISE_BYTES = 1 << 20


def to_valid_text(column: str | Column) -> Column:
    """Cast the column to valid UTF-8, replacing nulls with empty strings."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any existing columns with the same names.

    Using a generator expression prevents Catalyst from recomputing the struct for a downstream filter.
    """
    field_names = df.schema[struct_column].dataType.names
    return (
        df.drop(*field_names)
        .select("*", inline(array(struct_column)))
        .drop(struct_column)
    )


def slices(values: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes``. A single larger value is never split."""
    if pa.types.is_nested(values.type):
        sizes = np.full(len(values), values.nbytes // max(len(values), 1))
    else:
        sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds))


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield a task's batches, releasing unused memory to the OS before the first batch and after each one.

    Spark reuses its Python workers, and both the Arrow and libc allocators retain freed memory.
    Otherwise a worker would hold both allocators' peak usage from all earlier stages for its lifetime.
    """
    _release_memory()
    for batch in batches:
        yield batch
        _release_memory()


def add_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each Arrow array of ``source`` values."""
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            for row_slice in slices(batch, ROW_WISE_BYTES):
                columns = zip(compute(batch[row_slice]), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    temp_column = temp_column_name()
    return flatten_struct(
        df.withColumn(temp_column, arrow_udf(compute_fields, return_type)(source)),
        temp_column,
    )


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
