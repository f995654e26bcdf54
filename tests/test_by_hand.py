"""Test reports on small inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from haulwatch.errors import SetupError
from haulwatch.operators import (
    alerts,
    changes,
    exports,
    model_health,
    rollups,
    thresholds,
)
from haulwatch.operators.validation import filter_scorable
from haulwatch.session import create_local_frame
from tests.builders import (
    FIVE_SECOND_MODEL,
    at,
    cluster,
    make_export_line,
    make_feed_df,
    make_export_df,
    make_log_df,
    make_unscaled_model,
    transfer,
)
from tests.comparison import assert_same_rows

TWO_CLUSTER_MODEL = make_unscaled_model(
    cluster(1, 0.0, 0.0, 5.0), cluster(2, 0.0, 100.0, 30.0)
)


@pytest.fixture
def scattered(spark):
    """Return transfers at distances 5, 13, 5 and 50 (midway between centers), plus one with an unknown protocol."""
    points = [
        transfer(file_size=size, transfer_time=time)
        for size, time in ((3, 4.0), (5, 112.0), (3, 4.0), (0, 50.0))
    ]
    return filter_scorable(
        make_log_df(spark, *points, transfer(protocol="new", file_size=999))
    )


def test_unparseable_measures_default_to_zero_and_are_flagged(spark):
    lines = make_export_df(
        spark,
        make_export_line(file_size=" 1e3 ", transfer_time="0"),
        make_export_line(file_size='"1,024"', transfer_time="nan", protocol=""),
        make_export_line(file_size="1e999", transfer_time="-2.5", transfer_id="no id"),
        make_export_line(file_size="", transfer_time=".5"),
        make_export_line(direction="Send"),
        make_export_line() + ",",
    )
    assert_same_rows(
        exports.parse_measures_leniently(lines),
        [
            (1, "FTP", 1000.0, 0.0, False, False),
            (2, None, 0.0, 0.0, True, True),
            (3, "FTP", 0.0, -2.5, True, False),
            (4, "FTP", 0.0, 0.0, True, True),
        ],
    )


def test_farthest_breaks_ties_by_id_and_ignores_thresholds(scattered):
    farthest_df = alerts.farthest(scattered, TWO_CLUSTER_MODEL, places=3)
    assert_same_rows(
        farthest_df,
        [
            (1, 4, 1, 50.0, "FTP", 0, 50.0),
            (2, 2, 2, 13.0, "FTP", 5, 112.0),
            (3, 1, 1, 5.0, "FTP", 3, 4.0),
        ],
    )


def test_cost_reports_sum_of_squared_distances_and_mean_distance(scattered):
    assert_same_rows(
        model_health.cost(scattered, TWO_CLUSTER_MODEL),
        [(4, 1, 25.0 + 169 + 25 + 2_500, 73 / 4)],
    )
    assert_same_rows(
        model_health.cost(scattered.filter("protocol = 'new'"), TWO_CLUSTER_MODEL),
        [(0, 1, 0.0, None)],
    )


def test_distance_extremes_assigns_distinct_ranks_to_ties(spark):
    distances = create_local_frame(
        spark,
        [(1, 2.0), (1, 9.0), (1, 9.0), (1, 1.0), (7, 4.0)],
        "cluster_id long, distance double",
    )
    assert_same_rows(
        thresholds.distance_extremes(distances, places=2),
        [
            (1, "largest", 1, 9.0, 4),
            (1, "largest", 2, 9.0, 4),
            (1, "smallest", 1, 1.0, 4),
            (1, "smallest", 2, 2.0, 4),
            (7, "largest", 1, 4.0, 1),
            (7, "smallest", 1, 4.0, 1),
        ],
    )


def test_duplicates_must_match_on_all_columns_except_id(spark):
    completed = transfer(1, file_size=7)
    running = transfer(1, file_size=7, transfer_time=None)
    log = make_log_df(
        spark,
        transfer(1.000001, file_size=7),
        completed,
        running,
        completed,
        completed,
        running,
        completed | {"direction": "receive"},
    )
    duplicates = rollups.find_duplicate_transfers(log).select(
        "first_transfer_id", "row_count", "extra_bytes"
    )
    assert_same_rows(duplicates, [(2, 3, 14), (3, 2, 7)])


def test_outcomes_by_date_count_each_row_once(spark):
    rows = [
        transfer(),
        transfer(),
        transfer(86_400, transfer_time=9.0),
        transfer(protocol="new"),
    ]
    log = make_log_df(
        spark,
        *rows,
        transfer(direction=None),
        transfer(None),
        transfer(transfer_time=None),
    )
    day = date(2016, 1, 7)
    assert_same_rows(
        alerts.count_outcomes_by_date(log, FIVE_SECOND_MODEL),
        [
            (day, "normal", 2),
            (day, "unknown_protocol", 1),
            (day, "not_outbound", 1),
            (day, "quarantined", 1),
            (None, "quarantined", 1),
            (date(2016, 1, 8), "anomaly", 1),
        ],
    )


def test_lookback_covers_late_arrivals_within_window(spark):
    # The time slice ends at second 5. The first transfer arrives on time, and the last is already in the log.
    visible_seconds = {11: 4, 12: 5, 13: 9.9, 14: 10, 15: 70, 1: 70}
    feed = make_feed_df(
        spark,
        *(
            transfer(1, transfer_id=transfer_id, visible_time=at(second))
            for transfer_id, second in visible_seconds.items()
        ),
    )
    coverage = changes.compute_lookback_coverage(
        make_log_df(spark, transfer(1)), feed, lookbacks=(5, 10, 70)
    )
    assert_same_rows(coverage, [(5, 4, 2, 0.5), (10, 4, 3, 0.75), (70, 4, 4, 1.0)])


def test_slowdown_can_be_detected_or_masked_by_cluster_reassignment(spark):
    log = make_log_df(
        spark, *(transfer(transfer_time=time) for time in (1.0, 4.0, 0.0, 9.0))
    )
    rates = model_health.simulate_slowdowns(
        filter_scorable(log), TWO_CLUSTER_MODEL, factors=(2, 10, 100)
    )
    assert_same_rows(
        rates,
        [
            ("FTP", 2, 2, 1, 0, 0.5),
            ("FTP", 10, 2, 2, 0, 1.0),
            ("FTP", 100, 2, 1, 1, 0.5),
        ],
    )


def test_daily_report_uses_local_dates_across_dst_transition(spark):
    # DST ends on 2024-10-27, so both 0:30 and 1:30 UTC are 2:30 in Paris.
    measures_by_hour = {
        (26, 21): (1, None),
        (26, 22): (7, 1.0),
        (27, 0): (4, 2.0),
        (27, 1): (4, 3.0),
        (27, 9): (8, None),
    }
    log = make_log_df(
        spark,
        *(
            transfer(
                inserted_time=datetime(2024, 10, *day_hour, 30),
                file_size=size,
                transfer_time=time,
            )
            for day_hour, (size, time) in measures_by_hour.items()
        ),
    )
    assert_same_rows(
        rollups.daily_report(log, "Europe/Paris"),
        [
            (
                date(2024, 10, 26),
                "FTP",
                1,
                1,
                None,
                None,
                None,
                "2024-10-26 23:30:0",
                1,
            ),
            (date(2024, 10, 27), "FTP", 4, 23, 2.0, 3.0, 3.0, "2024-10-27 2:30:0", 8),
        ],
    )
    with pytest.raises(SetupError, match="time zone"):
        rollups.daily_report(log, "Europe/Nowhere")
