import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from haulwatch.errors import ModelError, NothingPublishedError, SetupError
from haulwatch.session import collect_at_most, create_local_frame, get_shared_folder
from haulwatch.sources import keyed_table, versions
from haulwatch.sources.keyed_table import KeyedTable
from haulwatch.sources.model_store import ModelStore, import_model
from haulwatch.sources.versions import VersionedFolder
from tests.builders import FIVE_SECOND_MODEL, at
from tests.comparison import assert_same_rows
from tests.plans import get_query_plan

MODEL_TABLES = ("model_protocols", "model_scaler", "model_centroids", "model_distances")
KEY_VALUE_COLUMNS = {"key": "bigint", "value": "bigint"}


def pairs(spark, values_by_key):
    return create_local_frame(spark, values_by_key.items(), "key bigint, value bigint")


def test_uncommitted_version_leaves_previous_version_current(spark, folder):
    output = VersionedFolder(spark, folder)
    with pytest.raises(NothingPublishedError):
        output.current()
    for value, should_commit in ((1, True), (2, False), (3, True), (4, False)):
        version = output.begin()
        version.write("rows", pairs(spark, {0: value}))
        version.append("history", pairs(spark, {0: value}))
        if should_commit:
            version.commit(value=value)
    reopened = VersionedFolder(spark, folder)
    assert reopened.current().details == {"value": 3}
    assert_same_rows(reopened.current().read("rows"), [(0, 3)])
    assert_same_rows(reopened.current().read("history"), [(0, 1), (0, 3)])
    assert [Path(path).name for path in reopened.superseded()] == ["v00000002"]


def test_appended_parts_are_compacted_until_full_and_pruned_by_high_water_mark(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versions, "_MAX_OPEN_PARTS", 3)
    monkeypatch.setattr(versions, "_FULL_PART_ROWS", 5)
    output = VersionedFolder(spark, folder)
    for key in range(12):
        version = output.begin()
        version.append("rows", pairs(spark, {key: 0}), mark=col("key"))
        version.commit()
        assert_same_rows(version.read("rows"), [(i, 0) for i in range(key + 1)])
        assert len(version.read("rows").inputFiles()) <= 3 + key // 5
    assert (
        {10, 11}
        <= {row.key for row in version.read("rows", marked_from=10).collect()}
        <= set(range(5, 12))
    )
    in_use = {Path(file).parts[-3] for file in version.read("rows").inputFiles()}
    assert {Path(path).name for path in output.superseded()} == {
        path.name for path in Path(folder).glob("v*")
    } - in_use


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MAX_PARTS", 3)
    rng, expected = random.Random(0), {key: key for key in range(3_000)}
    table = KeyedTable(spark, folder, KEY_VALUE_COLUMNS, ["key"])
    table.replace(pairs(spark, expected))
    for step in range(7):
        changes = {key: rng.choice([step, None]) for key in rng.sample(range(-5, 5), 4)}
        table.upsert(pairs(spark, changes), is_deleted=isnull("value"))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())
        superseded = {
            Path(path).name for path in VersionedFolder(spark, folder).superseded()
        }
        assert not superseded & {
            Path(file).parts[-3] for file in table.read().inputFiles()
        }
    table.compact()
    assert_same_rows(table.read(), expected.items())
    assert "Join" not in get_query_plan(table.read())


def test_keyed_table_skips_replayed_batch_and_rejects_different_checkpoint(
    spark, folder
):
    table = KeyedTable(spark, folder, KEY_VALUE_COLUMNS, ["key"])
    aggregations = [F.sum("value").alias("value")]
    for batch_id in (0, 1, 1):
        table.accumulate(pairs(spark, {7: 10}), aggregations, batch_id)
        table.compact()
    assert_same_rows(table.read(), [(7, 20)])
    with pytest.raises(SetupError, match="another checkpoint"):
        table.upsert(pairs(spark, {}), batch_id=0)


def test_key_lookup_prunes_date_partitions(spark, folder):
    table = KeyedTable(spark, folder, {"time": "timestamp"}, ["time"], time_key="time")
    table.replace(
        create_local_frame(spark, [(at(0),), (at(1),), (at(86_400),)], "time timestamp")
    )
    (pruned_file,) = Path(folder).glob("*/rows/log_date=2016-01-08/*.parquet")
    pruned_file.write_text("made-up damage that would fail any read of this file")
    assert_same_rows(
        table.matching(create_local_frame(spark, [(at(1),)], "time timestamp")),
        [(at(1),)],
    )


def test_model_save_and_load_round_trip(spark, folder, awkward_model):
    store = ModelStore(spark, folder)
    store.save(awkward_model)
    assert ModelStore(spark, folder).load() == awkward_model
    models_by_key = {"line\u2028break": awkward_model, "": FIVE_SECOND_MODEL}
    assert store.load_all(store.save_all(models_by_key)) == models_by_key


def test_uncommitted_model_is_never_loaded(
    spark, folder, awkward_model, stopping_at_commit
):
    store = ModelStore(spark, folder)
    with stopping_at_commit():
        store.save(awkward_model)
    for version_number in (None, 1):
        with pytest.raises(NothingPublishedError):
            store.load(version_number)
    store.save(FIVE_SECOND_MODEL)
    with stopping_at_commit():
        store.save(awkward_model)
    assert store.load() == FIVE_SECOND_MODEL


def test_load_rejects_model_with_missing_file(spark, folder):
    ModelStore(spark, folder).save(FIVE_SECOND_MODEL)
    next(Path(folder).glob("*/thresholds.json")).unlink()
    with pytest.raises(ModelError, match="manifest"):
        ModelStore(spark, folder).load()


@pytest.mark.parametrize(
    ("table", "column", "damage"),
    [
        ("model_protocols", "idx", "idx + 1"),
        ("model_protocols", "idx", "5 - idx"),
        ("model_protocols", "protocol", "'same'"),
        ("model_scaler", "mean", "double('NaN')"),
        ("model_scaler", "stdev", "if(idx = 7, NULL, stdev)"),
        ("model_centroids", "center", "slice(center, 1, 7)"),
        (
            "model_centroids",
            "center",
            "array_append(slice(center, 1, 7), double('Infinity'))",
        ),
        ("model_distances", "cluster_id", "cluster_id + 1000"),
        ("model_distances", "distance", "if(distance < 0.01, -1, distance)"),
        ("model_distances", "distance", "if(distance < 0.01, NULL, distance)"),
        (
            "model_distances",
            "distance",
            "if(distance < 0.01, double('Infinity'), distance)",
        ),
    ],
)
def test_import_model_rejects_invalid_or_inconsistent_tables(
    awkward, table, column, damage
):
    model_tables = {name: awkward.table(name) for name in MODEL_TABLES}
    model_tables[table] = model_tables[table].withColumn(column, expr(damage))
    with pytest.raises(ModelError):
        import_model(*model_tables.values())


@pytest.mark.parametrize("copies", [0, 2])
def test_model_rejects_missing_or_duplicate_clusters(copies):
    with pytest.raises(ModelError):
        replace(FIVE_SECOND_MODEL, clusters=FIVE_SECOND_MODEL.clusters * copies)


def test_collect_at_most_enforces_row_limit(spark):
    assert len(collect_at_most(spark.range(10), 10, "things")) == 10
    with pytest.raises(ModelError, match="more than 10 things"):
        collect_at_most(spark.range(11), 10, "things")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
