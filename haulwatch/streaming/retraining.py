"""A streaming detector that hot-swaps its model without a restart."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_micros

from haulwatch.functions.times import from_micros, timestamp_literal, to_micros
from haulwatch.jobs.reporting import publish, report
from haulwatch.model import Model
from haulwatch.operators.alerts import alert_count_aggregates
from haulwatch.operators.kmeans import KMeansSettings
from haulwatch.operators.scoring import score
from haulwatch.operators.training import train_model
from haulwatch.operators.validation import (
    DETECTION_COLUMNS,
    filter_scorable_with_timestamp,
)
from haulwatch.session import observe_metrics
from haulwatch.sources.model_store import ModelStore
from haulwatch.sources.versions import VersionedFolder
from haulwatch.streaming.job import StreamJob


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retrain on all transfers scored so far once the current model has scored ``after_rows`` transfers.

    If set, ``history`` limits how far the training data looks back from the last batch's median timestamp.
    """

    after_rows: int = 1_000_000
    history: timedelta | None = None
    settings: KMeansSettings = KMeansSettings()


class HotSwapDetector(StreamJob):
    """Scores each batch with the latest model in a model folder and records the model version used.

    Models change only between batches, and a committed batch is never rescored, so every transfer
    has exactly one scoring result. New models may come from any job that saves to the folder. With a
    ``policy``, the detector also retrains on the transfers it has scored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_folder: str,
        policy: RetrainingPolicy | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._models = ModelStore(spark, model_folder)
        self._policy = policy
        self._batches = VersionedFolder(spark, f"{output}/batches")
        self._loaded: dict[int, Model] = {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_scorable_with_timestamp(stream_df).select(
            "transfer_id", *DETECTION_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._batches.begin_batch(batch_id)
        if version is None:
            return
        previous = self._batches.latest()
        progress = previous.details if previous else {}
        model_version = self._models.versions.current().number
        scored_count = (
            progress["judged_by_model"]
            if progress.get("model_version") == model_version
            else 0
        )
        if self._policy and scored_count >= max(self._policy.after_rows, 1):
            model_version = self._retrain(
                datetime.fromisoformat(progress["stream_time"])
            )
            scored_count = 0

        # Track event-time progress with the median timestamp, which is robust to outliers.
        median_timestamp = expr(
            "percentile_approx(unix_micros(inserted_time), 0.5, 100) AS stamp"
        )
        scored_df = score(batch_df, self._model(model_version)).withColumn(
            "model_version", lit(model_version)
        )
        scored_df, observation = observe_metrics(
            scored_df, *alert_count_aggregates(), median_timestamp
        )
        version.append("verdicts", scored_df, mark=unix_micros("inserted_time"))
        metrics = dict(observation.get)
        stream_time = from_micros(metrics.pop("stamp"))
        publish(
            version,
            "stream",
            batch_id=batch_id,
            model_version=model_version,
            judged_by_model=scored_count + metrics["checked_count"],
            stream_time=(
                stream_time.isoformat() if stream_time else progress.get("stream_time")
            ),
            **metrics,
        )

    def result(self) -> DataFrame:
        return self._batches.current().read("verdicts")

    def _model(self, model_version: int) -> Model:
        if model_version not in self._loaded:
            self._loaded = {model_version: self._models.load(model_version)}
        return self._loaded[model_version]

    def _retrain(self, stream_time: datetime) -> int:
        training_df = self.result()
        if self._policy.history is not None:
            lookback_start = stream_time - self._policy.history
            training_df = (
                self._batches.current()
                .read("verdicts", to_micros(lookback_start))
                .filter(col("inserted_time") >= timestamp_literal(lookback_start))
            )
        model = train_model(
            training_df.select("transfer_id", *DETECTION_COLUMNS), self._policy.settings
        )
        model_version = self._models.save(model, training_rows=model.training_rows)
        report("retrain", version=model_version, training_rows=model.training_rows)
        return model_version
