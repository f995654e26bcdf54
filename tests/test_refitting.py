import numpy as np
import pytest

from haulwatch.plans import saved_model
from tests.brute_force import (
    cost,
    vectorise_known_protocols,
    run_lloyd,
    means,
    nearest,
    threshold,
    load_training_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(data):
    return data.model()


def sizes(labels, model):
    return np.bincount(labels, minlength=len(model.clusters)).tolist()


def test_warm_start_matches_lloyd_from_saved_centers(spark, data, model):
    _, vectors = vectorise_known_protocols(model, load_training_rows(data))
    centers = run_lloyd(vectors, model.centers)
    clusters = zip(
        model.cluster_ids, centers.tolist(), sizes(nearest(vectors, centers)[0], model)
    )
    assert_same_rows(
        saved_model.refine_centroids(spark, data.path),
        [(*cluster, cost(vectors, centers)) for cluster in clusters],
    )


def test_trimmed_refit_excludes_outliers_in_each_iteration(spark, data, model):
    _, vectors = vectorise_known_protocols(model, load_training_rows(data))
    centers = model.centers
    for _ in range(5):
        labels, distances = nearest(vectors, centers)
        thresholds = {
            label: threshold(distances[labels == label]) for label in set(labels)
        }
        is_inlier = (
            distances <= np.array([thresholds[label] for label in labels]) + 1e-12
        )
        centers = means(vectors[is_inlier], labels[is_inlier], centers)
    assert_same_rows(
        saved_model.trimmed_refit(spark, data.path),
        zip(
            model.cluster_ids,
            centers.tolist(),
            sizes(labels[is_inlier], model),
            sizes(labels[~is_inlier], model),
        ),
    )


def test_daily_updates_weight_centers_by_cumulative_row_count(spark, data, model):
    rows, vectors = vectorise_known_protocols(
        model, load_training_rows(data).dropna(subset="inserted_time")
    )
    dates = rows.inserted_time.dt.date.to_numpy()
    centers = model.centers
    weights = [cluster.training_rows for cluster in model.clusters]
    history = []
    for date in sorted(set(dates)):
        daily_vectors = vectors[dates == date]
        labels, _ = nearest(daily_vectors, centers)
        for index, cluster_id in enumerate(model.cluster_ids):
            cluster_vectors = daily_vectors[labels == index]
            weighted_sum = weights[index] * centers[index] + cluster_vectors.sum(axis=0)
            weights[index] += len(cluster_vectors)
            if len(cluster_vectors):
                centers[index] = weighted_sum / weights[index]
            history.append(
                (
                    date,
                    cluster_id,
                    len(cluster_vectors),
                    weights[index],
                    centers[index].tolist(),
                )
            )
    assert_same_rows(saved_model.daily_centroid_updates(spark, data.path), history)
