"""Helpers to avoid repeated evaluation of expensive Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of how many downstream filters reference it.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference. A generator blocks this pushdown, even if it produces only one row.
    """
    return explode(array(expr))
