"""Input schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from haulwatch.errors import SchemaError

# Transfer columns required by the jobs. A log may contain additional columns.
TRANSFER_COLUMNS = {
    "transfer_id": "bigint",
    "inserted_time": "timestamp",
    "direction": "string",
    "protocol": "string",
    "file_size": "bigint",
    "transfer_time": "double",
    "api": "string",
}
FEED_COLUMNS = {"change_id": "bigint", "visible_time": "timestamp", **TRANSFER_COLUMNS}
EXPORT_COLUMNS = {"line_id": "bigint", "export_file": "string", "line_text": "string"}

# Field layout of the hub's source log table and its text exports. Positions are zero-based.
LOG_FIELD_COUNT = 37
LOG_POSITIONS = {
    "transfer_id": 0,
    "direction": 1,
    "protocol": 8,
    "file_size": 17,
    "transfer_time": 18,
    "api": 26,
    "inserted_time": 36,
}

# Source types that can be widened to each target type. Timestamps without a time zone are treated as UTC.
_WIDENABLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "decimal"},
    "timestamp": {"timestamp_ntz"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str] = TRANSFER_COLUMNS
) -> DataFrame:
    """Validate that ``df`` has ``columns`` and widen narrower types. Other columns are unchanged.

    Raises SchemaError listing every column that is missing or has an incompatible type.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in columns.items()
        if not _is_compatible_type(actual_types.get(name, ""), dtype)
    ]
    if errors:
        raise SchemaError("unusable input: " + "; ".join(errors))
    casts = {
        name: _widen(name, dtype)
        for name, dtype in columns.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def _is_compatible_type(actual: str, expected: str) -> bool:
    if actual.startswith("decimal"):
        actual = "bigint" if actual.endswith(",0)") else "decimal"
    return actual == expected or actual in _WIDENABLE_TYPES.get(expected, ())


def _widen(name: str, dtype: str) -> Column:
    if dtype == "timestamp":
        return concat(col(name).cast("string"), lit("Z")).cast(dtype)
    return col(name).cast(dtype)
