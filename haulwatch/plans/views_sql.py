"""DuckDB reference queries for the ``views`` plans."""

from haulwatch.plans.shared_sql import (
    FEED,
    TIME_LABEL,
    LOG,
    OUTBOUND,
    PERCENTILES,
    SCORABLE_WITH_TIMESTAMP,
    SECOND,
    HAS_TIME_AND_SIZE,
    VOLUME_AGGREGATES,
    volume_documents_sql,
)

TRANSFER_STATS_VIEW = f"""
WITH {LOG}
SELECT {TIME_LABEL} AS insertedat, protocol, file_size AS filesize, {PERCENTILES}
FROM log WHERE {SCORABLE_WITH_TIMESTAMP} GROUP BY 1, 2, 3
"""

PROTOCOL_VIEW = f"""
WITH {LOG}
SELECT {TIME_LABEL} AS insertedat, protocol, {VOLUME_AGGREGATES}
FROM log WHERE {HAS_TIME_AND_SIZE} AND protocol IS NOT NULL GROUP BY 1, 2
"""

API_VIEW = f"""
WITH {LOG}
SELECT {TIME_LABEL} AS insertedat, api, {VOLUME_AGGREGATES} FROM log WHERE {HAS_TIME_AND_SIZE} AND api IS NOT NULL GROUP BY 1, 2
"""

ROLLUP_DOCUMENTS = f"""
SELECT view_name, insertedat, protocol, api, filesize, percentile50, percentile90, percentile99,
       totaltransfer, mintransfer, maxtransfer
FROM (SELECT 'transferstats' AS view_name, * FROM ({TRANSFER_STATS_VIEW})
      UNION ALL BY NAME SELECT 'protocolview' AS view_name, * FROM ({PROTOCOL_VIEW})
      UNION ALL BY NAME SELECT 'apiview' AS view_name, * FROM ({API_VIEW}))
"""

_GRAIN_VALUES = "(VALUES ('minute'), ('hour'), ('day')) grains(grain)"
_GROUPINGS_CTE = f"""grouped AS (
    SELECT 'protocol' AS grouped_by, protocol AS group_value, * FROM log WHERE {HAS_TIME_AND_SIZE}
    UNION ALL SELECT 'api', api, * FROM log WHERE {HAS_TIME_AND_SIZE})"""

TRANSFER_STATS_BY_GRAIN = f"""
WITH {LOG}
SELECT grain, date_trunc(grain, inserted_time) AS bucket_start, protocol, file_size AS filesize,
       count(*) AS row_count, {PERCENTILES}
FROM log, {_GRAIN_VALUES} WHERE {SCORABLE_WITH_TIMESTAMP} GROUP BY 1, 2, 3, 4
"""

VOLUME_BY_GRAIN = f"""
WITH {LOG}, {_GROUPINGS_CTE}
SELECT grouped_by || 'view' AS view_name, grain, date_trunc(grain, inserted_time) AS bucket_start,
       group_value, count(*) AS row_count, {VOLUME_AGGREGATES}
FROM grouped, {_GRAIN_VALUES} WHERE group_value IS NOT NULL GROUP BY 1, 2, 3, 4
"""

SIZE_BAND_PERCENTILES = f"""
WITH {LOG}
SELECT date_trunc('hour', inserted_time) AS hour_start, protocol,
       CASE WHEN file_size > 0 THEN 1::BIGINT << (length(bin(file_size)) - 1) ELSE 0 END
           AS size_band,
       count(*) AS row_count, {PERCENTILES}
FROM log WHERE {SCORABLE_WITH_TIMESTAMP} GROUP BY 1, 2, 3
"""

TOP_PROTOCOLS_AND_APIS = f"""
WITH {LOG}, {_GROUPINGS_CTE},
totals AS (
    SELECT date_trunc('hour', inserted_time) AS hour_start, grouped_by AS ranked_by, group_value,
           sum(file_size)::BIGINT AS totaltransfer
    FROM grouped WHERE group_value IS NOT NULL GROUP BY 1, 2, 3)
SELECT hour_start, ranked_by,
       (row_number() OVER (ranking ORDER BY totaltransfer DESC, group_value))::INT AS place,
       group_value, totaltransfer,
       totaltransfer / nullif(sum(totaltransfer) OVER ranking, 0) AS volume_share
FROM totals WINDOW ranking AS (PARTITION BY hour_start, ranked_by) QUALIFY place <= 10
"""

VIEW_RECONCILIATION = f"""
WITH {LOG}
SELECT {SECOND} AS second_start,
       coalesce(sum(file_size) FILTER (protocol IS NOT NULL), 0)::BIGINT AS protocol_total,
       coalesce(sum(file_size) FILTER (api IS NOT NULL), 0)::BIGINT AS api_total,
       coalesce(sum(file_size) FILTER (protocol IS NOT NULL AND api IS NULL), 0)::BIGINT
           AS size_without_api,
       coalesce(sum(file_size) FILTER (api IS NOT NULL AND protocol IS NULL), 0)::BIGINT
           AS size_without_protocol
FROM log WHERE {HAS_TIME_AND_SIZE} GROUP BY 1 HAVING protocol_total <> api_total
"""

REPEATED_TRANSFERS = f"""
WITH {LOG}
SELECT min(transfer_id) AS first_transfer_id, inserted_time, protocol, file_size, transfer_time, api,
       count(*) AS row_count, (sum(file_size) - file_size)::BIGINT AS extra_bytes
FROM log WHERE {HAS_TIME_AND_SIZE} GROUP BY 2, 3, 4, 5, 6 HAVING row_count > 1
"""

TRAFFIC_SPIKES = f"""
WITH {LOG},
seconds AS (
    SELECT {SECOND} AS second_start, count(*) AS row_count,
           coalesce(sum(file_size), 0)::BIGINT AS totaltransfer
    FROM log WHERE {OUTBOUND} AND inserted_time IS NOT NULL GROUP BY 1)
SELECT second_start, row_count,
       (sum(row_count) OVER (ORDER BY second_start RANGE INTERVAL 60 SECONDS PRECEDING)
        - row_count)::BIGINT AS previous_count,
       totaltransfer
FROM seconds QUALIFY row_count >= 10 AND 12 * row_count > previous_count
"""

_CHANGED_LOG = f"""{LOG}, {FEED},
changed AS (SELECT * FROM log ANTI JOIN latest USING (transfer_id) UNION ALL BY NAME FROM latest)"""

VOLUME_VIEW_CHANGES = f"""
WITH {_CHANGED_LOG}
SELECT view_name, second_start, group_value,
       CASE WHEN o.totaltransfer IS NULL THEN 'insert' WHEN n.totaltransfer IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       n.totaltransfer, n.mintransfer, n.maxtransfer
FROM ({volume_documents_sql("log")}) o
FULL JOIN ({volume_documents_sql("changed")}) n USING (view_name, second_start, group_value)
WHERE [o.totaltransfer, o.mintransfer, o.maxtransfer]
      IS DISTINCT FROM [n.totaltransfer, n.mintransfer, n.maxtransfer]
"""

_PERCENTILE_DOCUMENT = (
    f"{SECOND} AS second_start, protocol, file_size AS filesize, {PERCENTILES}"
)

PERCENTILE_VIEW_CHANGES = f"""
WITH {_CHANGED_LOG},
o AS (SELECT {_PERCENTILE_DOCUMENT} FROM log WHERE {SCORABLE_WITH_TIMESTAMP} GROUP BY 1, 2, 3),
n AS (SELECT {_PERCENTILE_DOCUMENT} FROM changed WHERE {SCORABLE_WITH_TIMESTAMP} GROUP BY 1, 2, 3)
SELECT second_start, protocol, filesize,
       CASE WHEN o.percentile50 IS NULL THEN 'insert' WHEN n.percentile50 IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       n.percentile50, n.percentile90, n.percentile99
FROM o FULL JOIN n USING (second_start, protocol, filesize)
WHERE [o.percentile50, o.percentile90, o.percentile99]
      IS DISTINCT FROM [n.percentile50, n.percentile90, n.percentile99]
"""

LOCAL_DAILY_REPORT = f"""
WITH local AS (
    SELECT * REPLACE (timezone('Australia/Adelaide', make_timestamptz(epoch_us(inserted_time))) AS inserted_time)
    FROM transfer_log WHERE {HAS_TIME_AND_SIZE} AND protocol IS NOT NULL),
seconds AS (
    SELECT inserted_time::DATE AS local_date, protocol, {SECOND} AS second, {TIME_LABEL} AS label,
           count(*) AS transfers, sum(file_size) AS bytes
    FROM local GROUP BY ALL),
times AS (
    SELECT inserted_time::DATE AS local_date, protocol, {PERCENTILES}
    FROM local WHERE isfinite(transfer_time) GROUP BY 1, 2)
SELECT local_date, protocol, sum(transfers)::BIGINT AS row_count, sum(bytes)::BIGINT AS totaltransfer,
       percentile50, percentile90, percentile99,
       first(label ORDER BY bytes DESC, second) AS peak_insertedat, max(bytes)::BIGINT AS peak_transfer
FROM seconds LEFT JOIN times USING (local_date, protocol) GROUP BY ALL
"""
