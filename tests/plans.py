"""Helpers for inspecting physical query plans."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def without_settings(spark: SparkSession, *names: str) -> Iterator[None]:
    """Temporarily disable optimisations that would mask large-scale behaviour on small test data."""
    for name in names:
        spark.conf.set(name, "false" if name.endswith("enabled") else "-1")
    try:
        yield
    finally:
        for name in names:
            spark.conf.unset(name)
