"""Spark session setup, shared storage, and helpers for data small enough to hold on the driver."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulwatch.errors import ModelError, SetupError

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Polls and micro-batches repeat the same query plans, so avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every Column operation dominates the runtime of short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("haulwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SetupError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="haulwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, for use when no output path is given."""
    return f"{get_shared_folder(spark)}/haulwatch/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block completes.

    Keeps disk usage from accumulating in multi-step jobs that store the result of each step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for parallelizing work that is expensive even on small inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse within the block and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def observe_metrics(
    frame: DataFrame, *metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an Observation to ``frame`` that computes ``metrics`` on its next action, without an extra pass."""
    observation = Observation()
    return frame.observe(observation, *metrics), observation


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_to_local_frame(frame: DataFrame) -> DataFrame:
    """Collect ``frame`` into a local DataFrame (see ``create_local_frame``). The caller must bound its size."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``frame`` to the driver, raising ModelError if it has more than ``limit`` rows."""
    table = frame.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ModelError(
            f"found more than {limit:,} {description}, which is too many for a model"
        )
    return [Row(**record) for record in table.to_pylist()]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
