import math
from dataclasses import replace

import numpy as np
import pytest

from haulwatch.errors import ModelError
from haulwatch.jobs.detection import detect_anomalies
from haulwatch.model import Model
from haulwatch.operators import alerts, model_health
from haulwatch.operators.features import fit_scaler
from haulwatch.operators.scoring import assign, score
from haulwatch.sources.versions import VersionedFolder
from tests import brute_force
from tests.builders import (
    FIVE_SECOND_MODEL,
    cluster,
    make_log_df,
    make_unscaled_model,
    transfer,
)
from tests.comparison import assert_same_rows

MODEL = make_unscaled_model(
    cluster(8, 100.0, 0.0, 2.0), cluster(3, 0.0, 0.0, 5.0), cluster(9, 900.0, 0.0, None)
)


def make_log_from_points(spark, *sizes_and_times):
    return make_log_df(
        spark,
        *(
            transfer(file_size=size, transfer_time=time)
            for size, time in sizes_and_times
        ),
    )


def test_cluster_thresholds_are_exclusive_and_ties_resolve_to_lowest_id(spark):
    expected = [
        (0, 0.0, 3, 0.0, "normal"),
        (3, 4.0, 3, 5.0, "normal"),
        (6, 8.0, 3, 10.0, "anomaly"),
        (0, 3.0, 3, 3.0, "normal"),
        (100, -3.0, 8, 3.0, "anomaly"),
        (50, 0.0, 3, 50.0, "anomaly"),
        (900, 0.0, 9, 0.0, "no_threshold"),
    ]
    scored_df = score(
        make_log_from_points(spark, *(row[:2] for row in expected)), MODEL
    )
    result_df = scored_df.select(
        "file_size", "transfer_time", "cluster_id", "distance", "status"
    )
    assert_same_rows(result_df, expected)


def test_unknown_protocol_is_flagged_or_raises_in_strict_mode(spark, folder):
    log = make_log_df(spark, transfer(protocol="ftp"))
    result_df = score(log, MODEL).drop(*log.columns)
    assert_same_rows(result_df, [(None, None, None, "unknown_protocol", True)])
    with pytest.raises(ModelError, match="does not know the protocol 'ftp'"):
        detect_anomalies(log, MODEL, folder, strict=True)
    assert VersionedFolder(spark, folder).latest() is None


def test_threshold_percentile_is_configurable(spark):
    (base_cluster,) = FIVE_SECOND_MODEL.clusters
    model = make_unscaled_model(
        replace(base_cluster, thresholds={**base_cluster.thresholds, 75: 1.0})
    )
    assert (
        score(make_log_from_points(spark, (0, 2.0)), model, percent=75)
        .first()
        .is_flagged
    )
    with pytest.raises(ValueError):
        score(make_log_from_points(spark), model, percent=50)


def test_each_row_is_scored_by_the_model_for_its_key(spark):
    log = make_log_df(
        spark, *(transfer(api=api, file_size=100) for api in ("near", "far", "none"))
    )
    scored_df = score(log, {"near": MODEL, "far": FIVE_SECOND_MODEL}, by="api")
    assert_same_rows(
        scored_df.select("api", "cluster_id", "distance", "threshold"),
        [("near", 8, 0.0, 2.0), ("far", 0, 100.0, 5.0), ("none", None, None, None)],
    )


def test_assignment_matches_brute_force_with_many_protocols_and_clusters(spark):
    rng = np.random.default_rng(3)
    samples = zip(rng.integers(0, 300, 900), rng.integers(0, 99, 900), rng.random(900))
    log = make_log_df(
        spark,
        *(
            transfer(protocol=f"p{p}", file_size=s, transfer_time=t)
            for p, s, t in samples
        ),
    )
    scaler = fit_scaler(log)
    centers = rng.normal(size=(60, scaler.width))
    labels, distances = brute_force.nearest(
        brute_force.standardise_features(log.toPandas()), centers
    )
    assert_same_rows(
        assign(log, Model.of_centers(scaler, centers)).select(
            "transfer_id", "cluster_id", "distance"
        ),
        zip(range(1, 901), labels.tolist(), distances.tolist()),
    )


def test_tied_anomaly_causes_prefer_time_over_size(spark):
    causes_df = alerts.explain_anomalies(
        make_log_from_points(spark, (9, 9.0), (0, -9.0), (9, 0.0), (-8, 6.0)), MODEL
    )
    assert_same_rows(
        causes_df.select("transfer_id", "cause", "cause_share"),
        [(1, "slow", 0.5), (2, "fast", 1.0), (3, "large", 1.0), (4, "small", 0.64)],
    )


def test_separation_metrics_are_null_for_single_cluster(spark):
    separation_df = model_health.compute_cluster_separation(
        make_log_from_points(spark, (3, 4.0)), FIVE_SECOND_MODEL
    )
    assert_same_rows(separation_df, [(0, 1, 5.0, None, None, None)])


def test_detection_publishes_anomalies_quarantine_and_counts_idempotently(
    spark, folder
):
    times = (1.0, 6.0, math.inf)
    log = make_log_df(
        spark,
        *(transfer(3.5, transfer_time=time) for time in times),
        transfer(direction="receive"),
    )
    for _ in range(2):
        detect_anomalies(log, FIVE_SECOND_MODEL, folder)
    version = VersionedFolder(spark, folder).current()
    assert version.details == {"checked_count": 2, "flagged_count": 1, "quarantined": 1}
    assert_same_rows(
        version.read("anomalies"), [(2, "FTP", 0, 6.0, "2016-1-7 9:5:3", "anomaly")]
    )
    quarantine_df = version.read("quarantine").select("transfer_id", "reasons")
    assert_same_rows(quarantine_df, [(3, ["non_finite_time"])])
