from itertools import repeat

import pytest

from haulwatch.errors import ModelError
from haulwatch.functions.times import utc_date
from haulwatch.model import MAX_PROTOCOLS
from haulwatch.operators.features import (
    EMPTY_SCALER,
    compute_feature_moments,
    fit_scaler,
    merge_moments,
    vocabulary,
    with_features,
)
from haulwatch.operators.slots import Slots
from haulwatch.operators.training import with_train_test_split
from haulwatch.operators.validation import filter_scorable
from haulwatch.plans.training import train_test_split
from tests.builders import make_log_df, transfer
from tests.comparison import assert_same_rows


def test_scaler_uses_population_stdev_and_only_centers_constant_features(spark):
    sizes = (2, 4, 4, 4, 5, 5, 7, 9)
    scaler = fit_scaler(
        make_log_df(
            spark, *(transfer(file_size=size, transfer_time=5.0) for size in sizes)
        )
    )
    assert scaler.means == (1, 5, 5) and scaler.stdevs == pytest.approx((0, 2, 0))
    scaled = with_features(
        make_log_df(spark, transfer(file_size=9, transfer_time=8.0)), scaler
    )
    assert scaled.first().features == pytest.approx([0, 2, 3])


def test_stdev_is_numerically_stable_for_large_values(spark):
    scaler = fit_scaler(
        make_log_df(
            spark, *(transfer(file_size=10**9 + offset) for offset in (1, 2, 3))
        )
    )
    assert scaler.stdevs[-2] == pytest.approx(0.816497, abs=1e-6)


def test_empty_input_returns_empty_scaler(spark):
    assert fit_scaler(make_log_df(spark)) == EMPTY_SCALER
    assert with_features(make_log_df(spark, transfer()), EMPTY_SCALER).isEmpty()


def test_vocabulary_indices_match_scaler_protocol_order(awkward):
    df = filter_scorable(awkward.log())
    assert_same_rows(
        vocabulary(df).select("idx", "protocol"), enumerate(fit_scaler(df).protocols)
    )


def test_merged_moments_match_scaler_fitted_on_all_rows(awkward):
    df = filter_scorable(awkward.log())
    is_old = (df.transfer_time < 1) & (df.protocol != "FTP")
    old_df = df.filter(is_old)
    new_df = df.filter(~is_old)
    merged = merge_moments(
        compute_feature_moments(old_df), old_df.count(), compute_feature_moments(new_df)
    )
    scaler = fit_scaler(df)
    assert_same_rows(
        merged.drop("is_new"),
        zip(scaler.features, repeat(scaler.row_count), scaler.means, scaler.stdevs),
    )


def test_max_protocols_applies_to_models_but_not_moments(spark):
    def make_protocols_df(count):
        return spark.range(count).selectExpr(
            "string(id) AS protocol", "id % 2 AS file_size", "1d AS transfer_time"
        )

    moments = compute_feature_moments(make_protocols_df(MAX_PROTOCOLS + 25_000))
    merged = merge_moments(moments, MAX_PROTOCOLS + 25_000, moments)
    assert_same_rows(
        merged.groupBy("row_count", "mean").count(),
        [(250_000, 8e-6, 125_000), (250_000, 0.5, 1), (250_000, 1.0, 1)],
    )
    assert (
        len(Slots({None: fit_scaler(make_protocols_df(MAX_PROTOCOLS))}).pairs)
        == MAX_PROTOCOLS
    )
    with pytest.raises(ModelError):
        Slots({None: fit_scaler(make_protocols_df(MAX_PROTOCOLS + 1))})


def test_protocol_terms_equal_squared_distance_over_protocol_dimensions(awkward_model):
    scaler = awkward_model.scaler
    centers = awkward_model.centers
    vectors = scaler.vectors(
        (protocol_idx, 0, 0) for protocol_idx in range(len(scaler.protocols))
    )
    expected = ((vectors[:, None, :-2] - centers[None, :, :-2]) ** 2).sum(axis=2)
    assert scaler.protocol_terms(centers) == pytest.approx(expected)
    assert scaler.protocol_terms(vectors).diagonal().tolist() == [0] * len(vectors)


@pytest.mark.parametrize("tables", ["larger_sample", "awkward"])
def test_split_is_70_30_within_each_protocol_and_date(spark, request, tables):
    data = request.getfixturevalue(tables)
    split = train_test_split(spark, data.path).join(data.log(), "transfer_id")
    assert split.count() == data.log().filter("direction = 'send'").count()
    for group_col in ("direction", "protocol", utc_date("inserted_time")):
        for _, train, test in (
            split.groupBy(group_col)
            .pivot("subset", ["train", "test"])
            .count()
            .fillna(0)
            .collect()
        ):
            assert abs(train - 0.7 * (train + test)) <= 2 * (train + test) ** 0.5


def test_split_depends_on_seed_but_not_partitioning(sample):
    ids = sample.log().select("transfer_id")
    assert_same_rows(
        with_train_test_split(ids), with_train_test_split(ids.repartition(5))
    )
    assert (
        not with_train_test_split(ids)
        .subtract(with_train_test_split(ids, seed=1))
        .isEmpty()
    )
