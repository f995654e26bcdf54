"""Reader for view documents published externally as plain JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.operators.documents import View
from haulwatch.schemas import to_ddl


def read_documents(spark: SparkSession, path: str, view: View) -> DataFrame:
    """Read the documents under ``path`` with the view's declared schema, failing on malformed records."""
    return spark.read.json(path, schema=to_ddl(view.fields), mode="FAILFAST")
