import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haulwatch.llm.frames import iter_with_memory_release, add_computed_columns


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024
    )


def test_freed_batch_memory_is_released_to_os():
    for num_arrays in iter_with_memory_release([100]):
        arrays = [pa.repeat(1, 1 << 17) for _ in range(num_arrays)]
        peak_rss_mb = resident_megabytes()
        arrays.clear()
    assert resident_megabytes() < peak_rss_mb - 60


def test_large_batch_is_processed_in_one_megabyte_chunks(spark):
    docs = spark.range(0, 3_000, 1, 1).selectExpr("repeat('a', 1024) AS text")
    result = add_computed_columns(
        docs, col("text"), lambda texts: ([len(texts)] * len(texts),), "together long"
    )
    assert tuple(result.agg(count("*"), F.max("together")).first()) == (3_000, 1_024)
