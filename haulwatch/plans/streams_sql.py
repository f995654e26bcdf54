"""DuckDB reference queries for the final output of the ``streams`` plans."""

from haulwatch.plans.shared_sql import (
    FEED,
    LOG,
    OUTBOUND,
    PARSED_LINES,
    PERCENTILES,
    SCORABLE,
    SCORABLE_WITH_TIMESTAMP,
    SCORED_LOG_WITH_TIMESTAMP,
    SECOND,
    scored,
    volume_documents_sql,
)

SLIDING_ANOMALY_RATE = f"""
WITH {SCORED_LOG_WITH_TIMESTAMP}
SELECT date_trunc('minute', inserted_time) - to_minutes(age) AS period_start, protocol,
       count(*) AS checked_count, count(*) FILTER (is_flagged) AS flagged_count,
       flagged_count / checked_count AS flagged_rate
FROM scored, range(5) ages(age) GROUP BY 1, 2
"""

ANOMALY_EPISODES = f"""
WITH {SCORED_LOG_WITH_TIMESTAMP},
gaps AS (
    SELECT protocol, inserted_time, distance,
           inserted_time > lag(inserted_time) OVER (PARTITION BY protocol ORDER BY inserted_time)
               + INTERVAL 60 SECONDS AS follows_gap
    FROM scored WHERE is_flagged),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY protocol ORDER BY inserted_time)
                  AS episode
    FROM gaps)
SELECT protocol, min(inserted_time) AS first_time, max(inserted_time) AS last_time,
       count(*) AS flagged_count, max(distance) AS max_distance
FROM numbered GROUP BY protocol, episode
"""

VOLUME_VIEWS = f"WITH {LOG} {volume_documents_sql('log')}"

COUNTED_TRANSFER_STATS = f"""
WITH {LOG}
SELECT {SECOND} AS second_start, protocol, file_size AS filesize, count(*) AS row_count,
       {PERCENTILES}
FROM log WHERE {SCORABLE_WITH_TIMESTAMP} GROUP BY 1, 2, 3
"""

MOMENTS_PER_PROTOCOL = f"""
SELECT protocol, count(*) AS row_count, avg(file_size) AS size_mean,
       stddev_pop(file_size) AS size_stdev, avg(transfer_time) AS time_mean,
       stddev_pop(transfer_time) AS time_stdev
FROM transfer_log WHERE {SCORABLE} GROUP BY 1
"""

CURRENT_VERDICTS = f"""
WITH {FEED}, {scored(f"SELECT * FROM latest WHERE {SCORABLE}")}
SELECT transfer_id, change_id, cluster_id, distance, status FROM scored
"""

UNFINISHED_TRANSFERS = f"""
WITH {FEED}
SELECT transfer_id, min(visible_time) FILTER (transfer_time IS NULL) AS opened_time,
       min(visible_time) FILTER (transfer_time IS NOT NULL) AS finished_time,
       if(finished_time IS NULL, 'never_finished', 'finished_late') AS alert_kind
FROM feed WHERE {OUTBOUND} GROUP BY 1
HAVING opened_time IS NOT NULL
   AND (finished_time IS NULL OR finished_time > opened_time + INTERVAL 600 SECONDS)
"""

FEED_LATENESS = f"""
WITH {FEED},
lags AS (SELECT *, epoch_us(visible_time) - epoch_us(inserted_time) AS micros FROM feed)
SELECT date_trunc('hour', visible_time) AS hour_start, count(*) AS delivered_count,
       count(DISTINCT change_id) AS change_count,
       count(DISTINCT change_id) FILTER (micros > 5e6) AS over_5s,
       count(DISTINCT change_id) FILTER (micros > 3600e6) AS over_1h,
       count(DISTINCT change_id) FILTER (micros > 86400e6) AS over_1d,
       floor(max(micros) / 1000)::BIGINT AS max_lag_ms
FROM lags GROUP BY 1
"""

EXPORT_TALLY = f"""
WITH {PARSED_LINES}
SELECT export_file, count(*) FILTER (is_good) AS good_count,
       count(*) FILTER (NOT is_good) AS bad_count,
       count(*) FILTER (is_good AND {OUTBOUND}) AS outbound_count
FROM parsed GROUP BY 1
"""
