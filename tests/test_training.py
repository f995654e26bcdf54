"""Check training results against a brute-force reference without requiring specific cluster centers."""

import logging
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from haulwatch.errors import NoTrainingRowsError, SetupError
from haulwatch.jobs.training import recalibrate, train_and_save, train_then_detect
from haulwatch.operators import kmeans, seeding, tile_math, tiles
from haulwatch.operators.features import fit_scaler, fit_scalers
from haulwatch.operators.kmeans import KMeansSettings
from haulwatch.operators.scoring import score
from haulwatch.operators.training import (
    Sampling,
    sample_rows,
    train_model,
    train_models,
)
from haulwatch.operators.validation import filter_scorable
from haulwatch.plans import training
from haulwatch.sources.model_store import ModelStore
from haulwatch.sources.versions import VersionedFolder
from tests import brute_force
from tests.brute_force import (
    best_kmeans_cost,
    compute_cluster_stats,
    standardise_features,
    load_training_rows,
)
from tests.builders import FIVE_SECOND_MODEL, at, make_log_df, transfer
from tests.comparison import assert_same_rows

FAST_KMEANS_SETTINGS = KMeansSettings(k=2, starts=2)
# Maximum allowed ratio of a fit's cost to that of standard k-means++ with ten initialisations.
COST_TOLERANCE_FACTOR = 1.1


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_cluster_stats_match(clusters: pd.DataFrame, vectors: np.ndarray) -> None:
    clusters = clusters.sort_values("cluster_id").replace({np.nan: None})
    stats = clusters[["cluster_id", "row_count", "cluster_cost", "threshold"]]
    assert_same_rows(
        stats.itertuples(index=False),
        compute_cluster_stats(vectors, np.stack(clusters.center)),
    )


def assert_verdicts_match_training_rows(
    verdicts: pd.DataFrame, rows: pd.DataFrame, split_col: str
) -> None:
    assert sorted(verdicts.transfer_id) == list(rows.transfer_id)
    rows = rows.merge(verdicts, on="transfer_id")
    train = rows[rows[split_col] == "train"]
    assert (train.distance**2).sum() <= COST_TOLERANCE_FACTOR * best_kmeans_cost(
        standardise_features(train), 13
    )
    thresholds = rows.cluster_id.map(
        train.groupby("cluster_id").distance.agg(brute_force.threshold)
    )
    assert list(rows.threshold) == pytest.approx(list(thresholds), nan_ok=True)
    conditions = [
        ~rows.protocol.isin(train.protocol),
        thresholds.isna(),
        rows.distance > rows.threshold,
    ]
    expected_statuses = np.select(
        conditions, ["unknown_protocol", "no_threshold", "anomaly"], "normal"
    )
    assert list(rows.status) == list(expected_statuses)


@pytest.mark.parametrize("direct_sum_rows", [0, 10**9])
def test_tile_cluster_sums_match_row_level_sums(
    larger_sample, monkeypatch, direct_sum_rows
):
    monkeypatch.setattr(tile_math, "_PACKED_ROWS", 4_000)
    monkeypatch.setattr(tiles, "_DIRECT_SUM_ROWS", direct_sum_rows)
    df = filter_scorable(larger_sample.log())
    vectors = standardise_features(load_training_rows(larger_sample))
    scaler = fit_scaler(df)
    # Jitter the centers so that no row is equidistant from two of them and assigned by floating-point error.
    jittered_centers = vectors[:40] + np.random.default_rng(0).normal(
        0, 1e-4, vectors[:40].shape
    )
    center_sets = [vectors[:1], jittered_centers, vectors[[5, 5, 9]]]
    with tiles.Tiles(df, {None: scaler}) as tile_set:
        results = tile_set.cluster_sums([(None, centers) for centers in center_sets])
    for centers, sums in zip(center_sets, results, strict=True):
        labels, _ = brute_force.nearest(vectors, centers)
        assert list(kmeans.cluster_sizes(sums)) == list(
            np.bincount(labels, minlength=len(centers))
        )
        assert sums[-1].sum() == pytest.approx(brute_force.cost(vectors, centers))
        updated_centers = kmeans.update_centers(scaler, centers, sums)
        assert updated_centers == pytest.approx(
            brute_force.means(vectors, labels, centers), abs=1e-9
        )


def test_tiles_evicted_between_passes_are_recomputed(spark, awkward):
    df = filter_scorable(awkward.log())
    runs = [(None, standardise_features(load_training_rows(awkward))[:3])]
    block_manager_master = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
    )
    with tiles.Tiles(df, {None: fit_scaler(df)}) as tile_set:
        (sums_before,) = tile_set.cluster_sums(runs)
        (cached_rdd_id,) = spark.sparkContext._jsc.getPersistentRDDs()
        block_manager_master.removeRdd(cached_rdd_id, True)
        (sums_after,) = tile_set.cluster_sums(runs)
    assert sums_after.tolist() == sums_before.tolist()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_trained_model_has_correct_stats_and_cost_within_tolerance(spark, data):
    clusters = training.train_model_job(spark, data.path).toPandas()
    vectors = standardise_features(load_training_rows(data))
    assert len(clusters) == 13
    assert_cluster_stats_match(clusters, vectors)
    assert clusters.cluster_cost.sum() <= COST_TOLERANCE_FACTOR * best_kmeans_cost(
        vectors, 13
    )


def test_sampled_training_computes_thresholds_from_all_rows(spark, data):
    clusters = training.sampled_training(spark, data.path).toPandas()
    vectors = standardise_features(load_training_rows(data))
    assert_cluster_stats_match(clusters, vectors)
    assert clusters.cluster_cost.sum() <= 2 * len(vectors)


def test_stratified_sampling_applies_fraction_and_per_protocol_minimum(spark):
    protocol_expr = "CASE WHEN id < 60 THEN 'all' WHEN id < 360 THEN 'floor' ELSE 'tenth' END AS protocol"
    df = spark.range(50_360).selectExpr(
        "id AS transfer_id", protocol_expr, "id AS file_size", "1d AS transfer_time"
    )
    sampled = sample_rows(df, fit_scalers(df), None, Sampling(), seed=0)
    counts = dict(sampled.groupBy("protocol").count().collect())
    assert counts == {
        "all": 60,
        "floor": pytest.approx(100, abs=25),
        "tenth": pytest.approx(5_000, abs=200),
    }

    model = train_model(df, KMeansSettings(k=1, starts=1), Sampling())
    assert model.scaler.unscale(model.centers)[0, -2] == pytest.approx(
        sampled.selectExpr("avg(file_size)").first()[0]
    )
    assert model.training_rows == 50_360


def test_candidates_are_sampled_in_proportion_to_squared_distance():
    points = tile_math.Points(
        np.zeros(3, int), np.array([0.0, 1.0, 3.0]), np.zeros(3), np.ones(3)
    )
    origin = tile_math.Centers(np.zeros((1, 1)), np.zeros(1), np.zeros(1))
    seeds = np.random.default_rng(0).integers(0, 2**63, 3_000)
    sampled_sizes = [
        seeding.sample_candidates(
            points, np.arange(3), seeding.CandidateDraw(origin, 1, int(seed))
        )[0, 2]
        for seed in seeds
    ]
    assert [sampled_sizes.count(size) / 3_000 for size in (0, 1, 3)] == pytest.approx(
        [0, 0.1, 0.9], abs=0.02
    )


def test_each_restart_initialises_from_input_rows_and_runs_at_most_twenty_iterations(
    spark, sample
):
    df = filter_scorable(sample.log())
    vectors = standardise_features(load_training_rows(sample))
    with tiles.Tiles(df.repartition(3), {None: fit_scaler(df)}) as tile_set:
        center_sets = kmeans.sample_initial_centers(
            tile_set, [(None, 13, i) for i in range(10)], seed=0
        ).values()
    fits = sorted(training.kmeans_restarts(spark, sample.path).collect())
    for centers, fit in zip(center_sets, fits, strict=True):
        assert (
            len(np.unique(centers, axis=0)) == 13
            and brute_force.nearest(centers, vectors)[1].max() < 1e-9
        )
        assert np.array(fit.centers) == pytest.approx(
            brute_force.run_lloyd(vectors, centers), abs=1e-9
        )
    assert len({round(fit.total_cost, 3) for fit in fits}) > 2


@pytest.mark.parametrize(
    ("costs", "best"),
    [
        ([9.0, 5.0 + 1e-14, 5.0], 1),
        ([9.0, 5.0, 5.0 + 1e-14], 1),
        ([5.000001, 5.0], 1),
        ([1e-28, 0.0], 0),
    ],
)
def test_select_best_fit_ignores_rounding_errors(costs, best):
    fits = [kmeans.FitResult(np.zeros((1, 3)), [1], cost) for cost in costs]
    assert kmeans.select_best_fit(fits) is fits[best]


def test_single_task_fit_matches_distributed_fit_for_small_groups(awkward, monkeypatch):
    df = filter_scorable(awkward.log()).repartition(3)
    settings = KMeansSettings(k=3, starts=2)
    single_task_models = train_models(df, "protocol", settings)
    monkeypatch.setattr(kmeans, "_HELD_ROWS", 0)
    monkeypatch.setattr(tiles, "_DIRECT_SUM_ROWS", 0)
    for protocol, model in train_models(df, "protocol", settings).items():
        assert model.centers == pytest.approx(single_task_models.pop(protocol).centers)
    assert not single_task_models


def test_per_protocol_models_are_scaled_separately_and_within_cost_tolerance(
    spark, data
):
    all_clusters = training.per_protocol_models(spark, data.path).toPandas()
    for protocol, rows in load_training_rows(data).groupby("protocol"):
        clusters = all_clusters[all_clusters.protocol == protocol]
        vectors = standardise_features(rows)[:, -2:]
        assert_cluster_stats_match(clusters, vectors)
        assert (
            clusters.cluster_cost.sum()
            <= COST_TOLERANCE_FACTOR * best_kmeans_cost(vectors, 3) + 1e-9
        )


def test_k_sweep_reports_fit_within_cost_tolerance_for_each_k(spark, data):
    vectors = standardise_features(load_training_rows(data))
    fits = sorted(training.k_sweep(spark, data.path).collect())
    assert [(fit.k, len(fit.centers)) for fit in fits] == [
        (5, 5),
        (9, 9),
        (13, 13),
        (17, 17),
    ]
    for fit in fits:
        _, distances = brute_force.nearest(vectors, fit.centers)
        assert fit[1:4] == pytest.approx(
            (len(vectors), (distances**2).sum(), distances.mean())
        )
        assert fit.total_cost <= COST_TOLERANCE_FACTOR * best_kmeans_cost(
            vectors, fit.k
        )


def test_each_restart_reports_cost_and_anomaly_count(spark, data):
    vectors = standardise_features(load_training_rows(data))
    fits = sorted(training.kmeans_restarts(spark, data.path).collect())
    assert [fit.start_no for fit in fits] == list(range(1, 11))
    assert [fit for fit in fits if fit.is_best] == [
        min(fits, key=lambda fit: fit.total_cost)
    ]
    assert len({str(fit.centers) for fit in fits}) == 10
    for fit in fits:
        labels, distances = brute_force.nearest(vectors, fit.centers)
        thresholds = np.array(
            [stats[-1] for stats in compute_cluster_stats(vectors, fit.centers)],
            dtype=float,
        )
        assert fit.total_cost == pytest.approx((distances**2).sum())
        assert fit.anomaly_count == (distances > thresholds[labels] + 1e-12).sum()


def test_deterministic_training_uses_farthest_first_seeding_then_lloyd(spark, data):
    rows = load_training_rows(data)
    vectors = standardise_features(rows)
    seed_indices = [0]
    while len(seed_indices) < 13:
        seed_indices.append(
            brute_force.nearest(vectors, vectors[seed_indices])[1].argmax()
        )
    centers = brute_force.run_lloyd(vectors, vectors[seed_indices])
    sizes = np.bincount(brute_force.nearest(vectors, centers)[0], minlength=13)
    assert_same_rows(
        training.deterministic_training(spark, data.path),
        zip(
            range(13),
            rows.transfer_id.iloc[seed_indices],
            centers.tolist(),
            sizes.tolist(),
        ),
    )


def test_backtest_scores_each_week_with_previous_week_model(spark, data):
    rows = load_training_rows(data).dropna(subset="inserted_time")
    week_starts = [
        day - timedelta(days=day.weekday()) for day in rows.inserted_time.dt.date
    ]
    rows_by_week = dict(iter(rows.groupby(np.array(week_starts))))
    result = (
        training.weekly_retrain_backtest(spark, data.path)
        .toPandas()
        .sort_values("cluster_id")
    )
    assert set(result.week_start) == {
        week for week in rows_by_week if week - timedelta(weeks=1) in rows_by_week
    }
    for week, clusters in result.groupby("week_start"):
        train_rows = rows_by_week[week - timedelta(weeks=1)]
        centers = np.stack(clusters.center)
        _, sizes, costs, thresholds = zip(
            *compute_cluster_stats(standardise_features(train_rows), centers)
        )
        test_rows = rows_by_week[week][
            rows_by_week[week].protocol.isin(train_rows.protocol)
        ]
        labels, distances = brute_force.nearest(
            standardise_features(test_rows, train_rows), centers
        )
        anomaly_labels = labels[
            distances > np.array(thresholds, dtype=float)[labels] + 1e-12
        ]
        assert (
            sum(costs)
            <= COST_TOLERANCE_FACTOR
            * best_kmeans_cost(standardise_features(train_rows), 13)
            + 1e-9
        )
        assert tuple(clusters.training_rows) == sizes
        assert list(clusters.checked_count) == list(
            np.bincount(labels, minlength=len(centers))
        )
        assert list(clusters.anomaly_count) == list(
            np.bincount(anomaly_labels, minlength=len(centers))
        )


def test_holdout_alarm_rate_is_about_one_percent(spark, larger_sample, caplog):
    with caplog.at_level(logging.INFO, "haulwatch"):
        verdicts = training.holdout_evaluation(spark, larger_sample.path).toPandas()
    assert_verdicts_match_training_rows(
        verdicts, load_training_rows(larger_sample), "subset"
    )
    assert 0.005 < (verdicts.query("subset == 'test'").status != "normal").mean() < 0.02
    assert caplog.text.count("alarm_rate") == 2


def test_holdout_evaluation_fits_only_on_training_split(spark, awkward):
    verdicts = training.holdout_evaluation(spark, awkward.path).toPandas()
    assert_verdicts_match_training_rows(verdicts, load_training_rows(awkward), "subset")


def test_train_then_detect_fits_only_on_rows_before_cursor(spark, data):
    verdicts = training.train_then_detect_job(spark, data.path).toPandas()
    rows = load_training_rows(data).dropna(subset="inserted_time")
    assert_verdicts_match_training_rows(verdicts, rows, "phase")
    train_rows = rows[rows.inserted_time < data.cursor()]
    assert set(verdicts.query("phase == 'train'").transfer_id) == set(
        train_rows.transfer_id
    )


def test_model_comparison_lists_exactly_the_changed_verdicts(spark, data):
    df = filter_scorable(data.log())
    saved, retrained = (
        score(df, model).toPandas().set_index("transfer_id").sort_index()
        for model in (data.model(), train_model(df))
    )
    changes = training.retrained_model_comparison(spark, data.path).toPandas()
    assert (
        sorted(changes.transfer_id)
        == list(saved.index[saved.status != retrained.status])
        != []
    )
    for change in changes.fillna(-1).itertuples():
        shares = (
            saved.cluster_id[retrained.cluster_id == change.fresh_cluster_id]
            .fillna(-1)
            .value_counts(True)
        )
        assert (
            shares[change.matched_cluster_id]
            == shares.max()
            == pytest.approx(change.match_share)
        )
        assert (change.change == "newly_flagged") == (change.saved_status == "normal")


def test_injected_outlier_is_detected_and_published(spark, folder):
    inliers = [
        transfer(second, file_size=size, transfer_time=1.0)
        for second in range(9)
        for size in (10, 99)
    ]
    log_df = make_log_df(spark, *inliers, transfer(8, file_size=10, transfer_time=50.0))
    train_then_detect(log_df, at(5), folder, FAST_KMEANS_SETTINGS)
    detection_output = VersionedFolder(spark, f"{folder}/detected").current()
    assert [
        row.transfer_id for row in detection_output.read("anomalies").collect()
    ] == [19]
    assert detection_output.details["checked_count"] == 9
    assert ModelStore(spark, f"{folder}/model").load().training_rows == 10


def test_each_distinct_vector_gets_a_center_when_k_exceeds_distinct_count(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "id AS transfer_id",
        "'FTP' AS protocol",
        "CASE WHEN id = 1 THEN 1L WHEN id < 50000 THEN 0L ELSE 1000L END AS file_size",
        "0.1d AS transfer_time",
    )
    model = train_model(duplicates_df, KMeansSettings(k=5, starts=2))
    assert sorted(cluster.training_rows for cluster in model.clusters) == [
        1,
        49_999,
        50_000,
    ]
    assert score(duplicates_df, model).where("is_flagged").isEmpty()


def test_training_reports_metrics_and_quarantines_invalid_rows(spark, folder):
    log_df = make_log_df(
        spark,
        *(transfer(file_size=size) for size in (0, 2, 100, 102)),
        transfer(protocol=None),
    )
    train_and_save(log_df, folder, FAST_KMEANS_SETTINGS)
    metrics = ModelStore(spark, folder).versions.current().details
    stdev = np.std([0, 2, 100, 102])
    assert metrics["training_rows"] == 4
    assert metrics["total_cost"] == pytest.approx(4 / stdev**2)
    assert metrics["mean_distance"] == pytest.approx(1 / stdev)
    quarantine_df = (
        VersionedFolder(spark, f"{folder}/quarantine").current().read("quarantine")
    )
    assert_same_rows(
        quarantine_df.select("transfer_id", "reasons"), [(5, ["no_protocol"])]
    )


def test_training_raises_without_valid_rows_or_cursor(spark, folder):
    with pytest.raises(NoTrainingRowsError):
        train_and_save(make_log_df(spark, transfer(transfer_time=None)), folder)
    assert ModelStore(spark, folder).versions.latest() is None
    with pytest.raises(SetupError, match="cursor"):
        train_then_detect(make_log_df(spark, transfer()), None, folder)


def test_recalibrate_saves_new_version_and_preserves_previous(spark, folder):
    store = ModelStore(spark, folder)
    first_version = store.save(FIVE_SECOND_MODEL)
    recalibrate(make_log_df(spark, transfer(transfer_time=7.0)), folder)
    assert store.load().clusters[0].threshold == 7.0
    assert store.load().centers.tolist() == FIVE_SECOND_MODEL.centers.tolist()
    assert store.load(first_version) == FIVE_SECOND_MODEL
