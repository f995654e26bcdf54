"""Parse the log's CSV export by column position.

Spark's CSV reader is permissive: it pads short lines and accepts stray quotes. That could silently
put a wrong value in a column, so lines are validated against the expected format instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    trim,
    when,
)

from haulwatch.functions.evaluation import evaluate_once
from haulwatch.functions.numbers import parse_integer, parse_number
from haulwatch.functions.times import parse_time
from haulwatch.operators.validation import OUTBOUND
from haulwatch.schemas import (
    EXPORT_COLUMNS,
    LOG_POSITIONS,
    LOG_FIELD_COUNT,
    TRANSFER_COLUMNS,
)

# A field is either fully quoted with inner quotes doubled, or has no quotes or commas. Each match is
# anchored to the end of the previous one and the quantifiers are possessive, so matching takes linear time.
_FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

_PARSERS = {"bigint": parse_integer, "double": parse_number, "timestamp": parse_time}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed transfer columns and a rejection ``reason``, which is null for valid lines."""
    raw_cols = {name: col(f"text.{name}") for name in TRANSFER_COLUMNS}
    target_types = {
        name: dtype for name, dtype in TRANSFER_COLUMNS.items() if dtype in _PARSERS
    }
    parsed_cols = raw_cols | {
        name: _PARSERS[dtype](raw_cols[name]) for name, dtype in target_types.items()
    }
    reason = coalesce(
        "fault",
        when(raw_cols["transfer_id"].isNull(), "no_transfer_id"),
        when(raw_cols["transfer_id"] == "transfer_id", "header"),
        *(
            when(raw_cols[name].isNotNull() & isnull(name), f"bad_{name}")
            for name in target_types
        ),
    )
    transfer_struct = struct(
        *(column.alias(name) for name, column in parsed_cols.items())
    )
    return (
        _with_fields(lines_df)
        .withColumn("transfer", evaluate_once(transfer_struct))
        .select("*", "transfer.*")
        .select(*EXPORT_COLUMNS, *TRANSFER_COLUMNS, reason.alias("reason"))
    )


def select_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed transfers from valid lines, with their source line id and file."""
    return parsed_df.filter("reason IS NULL").select(
        *TRANSFER_COLUMNS, "line_id", "export_file"
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw invalid lines, each with its first validation error."""
    return parsed_df.filter("reason IS NOT NULL").select(*EXPORT_COLUMNS, "reason")


def count_lines_per_file(parsed_df: DataFrame) -> DataFrame:
    """Count the valid, invalid and valid outbound lines in each file."""
    is_valid = isnull("reason")
    return parsed_df.groupBy("export_file").agg(
        count_if(is_valid).alias("good_count"),
        count_if(~is_valid).alias("bad_count"),
        count_if(is_valid & (col("direction") == OUTBOUND)).alias("outbound_count"),
    )


def parse_measures_leniently(lines_df: DataFrame) -> DataFrame:
    """Parse size and time from well-formed outbound lines. Unparseable values default to 0 and are flagged."""
    size, time = (
        parse_number(trim(f"text.{name}")) for name in ("file_size", "transfer_time")
    )
    return (
        _with_fields(lines_df)
        .filter(isnull("fault") & (col("text.direction") == OUTBOUND))
        .select(
            "line_id",
            "text.protocol",
            coalesce(size, lit(0.0)).alias("file_size"),
            coalesce(time, lit(0.0)).alias("transfer_time"),
            size.isNull().alias("size_defaulted"),
            time.isNull().alias("time_defaulted"),
        )
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line and add ``fault`` (null if well-formed) and ``text`` (a struct of the fields in use)."""
    fields = regexp_extract_all(concat("line_text", lit(",")), lit(_FIELD_AND_COMMA))
    error_sql = f"""CASE WHEN line_text = '' THEN 'empty_line'
                     WHEN NOT array_join(fields, ',') <=> line_text THEN 'bad_quoting'
                     WHEN size(fields) < {LOG_FIELD_COUNT} THEN 'too_few_fields'
                     WHEN size(fields) > {LOG_FIELD_COUNT} THEN 'too_many_fields' END"""
    text_struct = struct(
        *(
            _unquote_field(position).alias(name)
            for name, position in LOG_POSITIONS.items()
        )
    )
    return lines_df.withColumn("fields", evaluate_once(fields)).withColumns(
        {"fault": expr(error_sql), "text": text_struct}
    )


def _unquote_field(position: int) -> Column:
    """Return the unquoted field at ``position``. Empty fields, quoted or not, become null."""
    field_sql = f"get(fields, {position})"
    unquoted_sql = (
        f"""replace(substring({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
    )
    return expr(
        f"""nullif(if(startswith({field_sql}, '"'), {unquoted_sql}, {field_sql}), '')"""
    )
