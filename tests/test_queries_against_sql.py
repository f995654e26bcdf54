"""Test that every deterministic query matches its DuckDB reference SQL."""

import pytest

from haulwatch.plans import (
    anomalies,
    anomalies_sql,
    logs,
    logs_sql,
    saved_model,
    saved_model_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    views,
    views_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    views.transfer_stats_view: views_sql.TRANSFER_STATS_VIEW,
    views.protocol_view: views_sql.PROTOCOL_VIEW,
    views.api_view: views_sql.API_VIEW,
    views.rollup_views_job: views_sql.ROLLUP_DOCUMENTS,
    views.local_daily_report_job: views_sql.LOCAL_DAILY_REPORT,
    views.transfer_stats_by_grain: views_sql.TRANSFER_STATS_BY_GRAIN,
    views.volume_by_grain: views_sql.VOLUME_BY_GRAIN,
    views.size_band_percentiles: views_sql.SIZE_BAND_PERCENTILES,
    views.top_protocols_and_apis: views_sql.TOP_PROTOCOLS_AND_APIS,
    views.view_reconciliation: views_sql.VIEW_RECONCILIATION,
    views.traffic_spikes: views_sql.TRAFFIC_SPIKES,
    views.repeated_transfers: views_sql.REPEATED_TRANSFERS,
    views.volume_views_refresh: views_sql.VOLUME_VIEW_CHANGES,
    views.transfer_stats_refresh: views_sql.PERCENTILE_VIEW_CHANGES,
    logs.rejected_transfers: logs_sql.REJECTED_TRANSFERS,
    logs.export_ingest_job: logs_sql.INGESTED_EXPORT,
    logs.lenient_export_measures: logs_sql.LENIENT_EXPORT_MEASURES,
    logs.archive_time_slice: logs_sql.ARCHIVE_TIME_SLICE,
    logs.log_upsert_job: logs_sql.MERGED_LOG,
    logs.missed_by_cursor: logs_sql.MISSED_BY_CURSOR,
    logs.lookback_coverage: logs_sql.LOOKBACK_COVERAGE,
    anomalies.score_transfers: anomalies_sql.SCORED_TRANSFERS,
    anomalies.detect_anomalies_job: anomalies_sql.ANOMALY_DOCUMENTS,
    anomalies.poll_anomalies_job: anomalies_sql.ANOMALIES_SINCE_CURSOR,
    anomalies.poll_with_lookback: anomalies_sql.SCORED_WITH_LOOKBACK,
    anomalies.poll_run_counts: anomalies_sql.POLL_RUN_COUNTS,
    anomalies.anomaly_corrections: anomalies_sql.ANOMALY_CORRECTIONS,
    anomalies.daily_detection_counts: anomalies_sql.DAILY_DETECTION_COUNTS,
    anomalies.search_index_delivery: anomalies_sql.DOCUMENTS_PER_INDEX,
    anomalies.farthest_transfers: anomalies_sql.FARTHEST_TRANSFERS,
    anomalies.anomaly_causes: anomalies_sql.ANOMALY_CAUSES,
    anomalies.anomalies_in_context: anomalies_sql.ANOMALIES_IN_CONTEXT,
    anomalies.anomaly_rate_by_load: anomalies_sql.ANOMALY_RATE_BY_LOAD,
    anomalies.anomaly_hotspots: anomalies_sql.ANOMALY_HOTSPOTS,
    anomalies.slow_transfers: anomalies_sql.SLOW_TRANSFERS,
    saved_model.model_store_job: saved_model_sql.CLUSTERS_IN_RAW_UNITS,
    saved_model.cluster_thresholds: saved_model_sql.CLUSTER_THRESHOLDS,
    saved_model.cluster_distance_profile: saved_model_sql.CLUSTER_DISTANCE_PROFILE,
    saved_model.threshold_sensitivity: saved_model_sql.THRESHOLD_SENSITIVITY,
    saved_model.trailing_thresholds: saved_model_sql.TRAILING_THRESHOLDS,
    saved_model.recalibrate_thresholds: saved_model_sql.RECALIBRATED_THRESHOLDS,
    saved_model.clustering_cost: saved_model_sql.CLUSTERING_COST,
    saved_model.slowdown_detection_rates: saved_model_sql.SLOWDOWN_DETECTION_RATES,
    saved_model.cluster_separation: saved_model_sql.CLUSTER_SEPARATION,
    saved_model.cluster_share_drift: saved_model_sql.CLUSTER_SHARE_DRIFT,
    saved_model.feature_drift_daily: saved_model_sql.FEATURE_DRIFT_DAILY,
    saved_model.unseen_protocols: saved_model_sql.UNSEEN_PROTOCOLS,
    saved_model.scaler_update: saved_model_sql.UPDATED_SCALER,
    training.protocol_vocabulary: training_sql.PROTOCOL_VOCABULARY,
    training.feature_moments: training_sql.FEATURE_MOMENTS,
    training.scaled_features: training_sql.SCALED_FEATURES,
    streams.stream_anomalies_job: anomalies_sql.ANOMALY_DOCUMENTS,
    streams.stream_anomaly_rate: streams_sql.SLIDING_ANOMALY_RATE,
    streams.stream_anomaly_episodes: streams_sql.ANOMALY_EPISODES,
    streams.stream_volume_views: streams_sql.VOLUME_VIEWS,
    streams.stream_transfer_stats: streams_sql.COUNTED_TRANSFER_STATS,
    streams.stream_feature_moments: streams_sql.MOMENTS_PER_PROTOCOL,
    streams.stream_feed_scoring: streams_sql.CURRENT_VERDICTS,
    streams.stream_unfinished_transfers: streams_sql.UNFINISHED_TRANSFERS,
    streams.stream_feed_lateness: streams_sql.FEED_LATENESS,
    streams.stream_export_ingest: streams_sql.EXPORT_TALLY,
}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables).path
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
