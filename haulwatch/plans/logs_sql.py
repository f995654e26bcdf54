"""DuckDB reference queries for the ``logs`` plans."""

from haulwatch.plans.shared_sql import CURSOR, FEED, LOG, OUTBOUND, PARSED_LINES, number

_TRANSFER = (
    "transfer_id, inserted_time, direction, protocol, file_size, transfer_time, api"
)

REJECTED_TRANSFERS = f"""
WITH {LOG},
checks AS (
    SELECT transfer_id,
           unnest([CASE WHEN inserted_time IS NULL THEN 'no_inserted_time' END,
                   CASE WHEN protocol IS NULL THEN 'no_protocol' END,
                   CASE WHEN file_size IS NULL THEN 'no_file_size' END,
                   CASE WHEN transfer_time IS NULL THEN 'no_transfer_time' END,
                   CASE WHEN api IS NULL THEN 'no_api' END,
                   CASE WHEN NOT isfinite(transfer_time) THEN 'non_finite_time' END]) AS reason,
           inserted_time
    FROM log WHERE {OUTBOUND})
SELECT * FROM checks WHERE reason IS NOT NULL
"""

INGESTED_EXPORT = f"""
WITH {PARSED_LINES}
SELECT {_TRANSFER} FROM parsed WHERE is_good
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY line_id DESC) = 1
"""

LENIENT_EXPORT_MEASURES = f"""
WITH {PARSED_LINES},
measures AS (
    SELECT line_id, protocol, {number("trim(f[18], ' ')")} AS size,
           {number("trim(f[19], ' ')")} AS seconds
    FROM parsed WHERE is_well_formed AND {OUTBOUND})
SELECT line_id, protocol, coalesce(size, 0) AS file_size, coalesce(seconds, 0) AS transfer_time,
       size IS NULL AS size_defaulted, seconds IS NULL AS time_defaulted
FROM measures
"""

ARCHIVE_TIME_SLICE = f"""
WITH {LOG}
SELECT transfer_id, inserted_time, floor(epoch_us(inserted_time) / 1000)::BIGINT AS inserted_ms,
       protocol, file_size, transfer_time, api
FROM log
WHERE {OUTBOUND} AND isfinite(transfer_time)
  AND inserted_time >= {CURSOR} AND inserted_time < {CURSOR} + INTERVAL 24 HOURS
"""

MERGED_LOG = f"""
WITH {LOG}, {FEED}
SELECT {_TRANSFER}, NULL::BIGINT AS last_change_id, 'log' AS origin
FROM log ANTI JOIN latest USING (transfer_id)
UNION ALL SELECT {_TRANSFER}, change_id, 'updated' FROM latest SEMI JOIN log USING (transfer_id)
UNION ALL SELECT {_TRANSFER}, change_id, 'inserted' FROM latest ANTI JOIN log USING (transfer_id)
"""

MISSED_BY_CURSOR = f"""
WITH {LOG}, {FEED},
stamped AS (
    SELECT transfer_id,
           time_bucket(INTERVAL 5 SECONDS, inserted_time) + INTERVAL 5 SECONDS AS slice_end
    FROM latest ANTI JOIN log USING (transfer_id)
    WHERE {OUTBOUND} AND inserted_time IS NOT NULL AND transfer_time IS NOT NULL),
seen AS (
    SELECT transfer_id, min(visible_time) AS first_visible,
           min(visible_time) FILTER (transfer_time IS NOT NULL) AS ready_time
    FROM feed GROUP BY 1)
SELECT transfer_id, slice_end, ready_time,
       CASE WHEN first_visible >= slice_end THEN 'late_row' ELSE 'late_time' END AS reason,
       1 + (epoch_us(ready_time) - epoch_us(slice_end)) // 5000000 AS polls_behind
FROM stamped JOIN seen USING (transfer_id) WHERE ready_time >= slice_end
"""

LOOKBACK_COVERAGE = f"""
SELECT lookback_seconds, count(*) AS missed_count,
       count(*) FILTER (ready_time < slice_end + to_seconds(lookback_seconds)) AS reached_count,
       reached_count / missed_count AS reached_share
FROM ({MISSED_BY_CURSOR}), unnest([5, 60, 600, 3600, 86400, 604800]) lookbacks(lookback_seconds)
GROUP BY 1
"""
