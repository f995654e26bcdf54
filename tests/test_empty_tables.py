"""Test that queries handle empty input tables, as on a hub with no traffic yet."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulwatch.errors import NoTrainingRowsError, SetupError
from haulwatch.plans.catalog import QUERIES

POPULATED_TABLES = ("model_protocols", "model_scaler", "model_centroids")
QUERIES_REQUIRING_ROWS = (
    "train_model_job",
    "sampled_training",
    "train_then_detect_job",
    "holdout_evaluation",
    "retrained_model_comparison",
)
PER_CLUSTER_QUERIES = (
    "model_store_job",
    "cluster_thresholds",
    "recalibrate_thresholds",
    "refine_centroids",
    "trimmed_refit",
)
EXPECTED_ROW_COUNTS = {
    **dict.fromkeys(PER_CLUSTER_QUERIES, 7),
    "scaler_update": 8,
    "clustering_cost": 1,
}


@pytest.fixture(scope="module")
def empty_tables(awkward, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for file in Path(awkward.path).iterdir():
        table = pq.read_table(file)
        pq.write_table(
            table if file.stem in POPULATED_TABLES else table.slice(0, 0),
            folder / file.name,
        )
    return str(folder)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_ROWS]
)
def test_query_returns_only_model_derived_rows_on_empty_input(
    spark, empty_tables, name
):
    assert len(QUERIES[name](spark, empty_tables).collect()) == EXPECTED_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_ROWS)
def test_training_raises_on_empty_input(spark, empty_tables, name):
    with pytest.raises((NoTrainingRowsError, SetupError)):
        QUERIES[name](spark, empty_tables)
