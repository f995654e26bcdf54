"""DuckDB reference queries for the expected results of ``anomalies``."""

from haulwatch.plans.shared_sql import (
    ASSIGNED_LOG,
    CURSOR,
    FEED,
    TIME_LABEL,
    LOG,
    SCORABLE,
    SCORABLE_WITH_TIMESTAMP,
    SCORED_LOG,
    SCORED_LOG_WITH_TIMESTAMP,
    SECOND,
    THRESHOLDS,
    ranked_percentile_sql,
    scored,
)
from haulwatch.plans.views_sql import ROLLUP_DOCUMENTS

_COUNTS = """count(*) AS checked_count, count(*) FILTER (is_flagged) AS flagged_count,
    flagged_count / checked_count AS flagged_rate"""
_DOCUMENT = f"""transfer_id, protocol AS transportprotocol, file_size AS sizeoffile,
    transfer_time AS timetotransfer, {TIME_LABEL} AS insertedat"""

SCORED_TRANSFERS = f"""
WITH {SCORED_LOG}
SELECT transfer_id, cluster_id, distance, threshold, status, is_flagged FROM scored
"""

ANOMALY_DOCUMENTS = f"""
WITH {SCORED_LOG_WITH_TIMESTAMP} SELECT {_DOCUMENT}, status FROM scored WHERE is_flagged
"""

ANOMALIES_SINCE_CURSOR = f"""
WITH {SCORED_LOG_WITH_TIMESTAMP}
SELECT {_DOCUMENT} FROM scored WHERE is_flagged AND inserted_time >= {CURSOR}
"""

_FIRST_SCORABLE = f"""
SELECT * FROM seen
WHERE {SCORABLE} AND inserted_time >= poll_end - INTERVAL 48 HOURS AND inserted_time < poll_end
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY poll_end) = 1
"""

SCORED_WITH_LOOKBACK = f"""
WITH {FEED},
polls AS (
    SELECT DISTINCT date_trunc('day', moment) + to_days(ahead) AS poll_end
    FROM (SELECT unnest([visible_time, inserted_time]) AS moment FROM feed),
         (VALUES (1), (2), (3)) midnights(ahead)),
seen AS (
    SELECT * FROM polls JOIN feed ON visible_time < poll_end
    QUALIFY row_number() OVER (PARTITION BY poll_end, transfer_id ORDER BY change_id DESC) = 1),
{scored(_FIRST_SCORABLE)}
SELECT transfer_id, poll_end, change_id, is_flagged FROM scored
"""

POLL_RUN_COUNTS = f"""
WITH {SCORED_LOG}
SELECT time_bucket(INTERVAL 5 SECONDS, log.inserted_time, (SELECT min(inserted_time) FROM log))
           AS slice_start,
       count(*) AS logged_count, count(status) AS checked_count,
       count(*) FILTER (is_flagged) AS flagged_count
FROM log LEFT JOIN scored USING (transfer_id) WHERE log.inserted_time IS NOT NULL GROUP BY 1
"""

DAILY_DETECTION_COUNTS = f"""
WITH {SCORED_LOG_WITH_TIMESTAMP}
SELECT log.inserted_time::DATE AS log_date,
       coalesce(status, if(log.direction = 'send', 'quarantined', 'not_outbound')) AS outcome,
       count(*) AS row_count
FROM log LEFT JOIN scored USING (transfer_id) GROUP BY 1, 2
"""

ANOMALY_CORRECTIONS = f"""
WITH {FEED},
earlier AS (WITH {SCORED_LOG_WITH_TIMESTAMP} SELECT transfer_id FROM scored WHERE is_flagged),
later AS (
    WITH {scored(f"SELECT * FROM latest WHERE {SCORABLE_WITH_TIMESTAMP}")}
    SELECT transfer_id FROM scored WHERE is_flagged)
SELECT transfer_id, change_id,
       CASE WHEN earlier.transfer_id IS NULL THEN 'raise'
            WHEN later.transfer_id IS NULL THEN 'retract' ELSE 'keep' END AS correction
FROM earlier FULL JOIN later USING (transfer_id) JOIN latest USING (transfer_id)
"""

DOCUMENTS_PER_INDEX = f"""
WITH span AS (
    SELECT min(epoch_us(inserted_time)) AS earliest, max(epoch_us(inserted_time)) AS latest FROM transfer_log),
documents AS (
    SELECT index_name,
           (lpad(split_part(insertedat, '-', 1), 4, '0') || regexp_extract(insertedat, '-.*'))::TIMESTAMP
               >= date_trunc('second', make_timestamp(earliest + (latest - earliest) // 3 * 2)) AS is_later
    FROM span, (SELECT view_name AS index_name, insertedat FROM ({ROLLUP_DOCUMENTS})
                UNION ALL SELECT 'anomalies', insertedat FROM ({ANOMALY_DOCUMENTS}))),
deliveries AS (SELECT index_name, is_later, count(*) AS sent FROM documents GROUP BY ALL)
SELECT index_name, count(*) AS delivery_count, sum(sent)::BIGINT AS action_count,
       action_count AS document_count, arg_max(sent, is_later) AS newest_delivery_count
FROM deliveries GROUP BY 1
"""

FARTHEST_TRANSFERS = f"""
WITH {ASSIGNED_LOG}
SELECT (row_number() OVER (ORDER BY distance DESC, transfer_id))::INT AS place,
       transfer_id, cluster_id, distance, protocol, file_size, transfer_time
FROM assigned QUALIFY place <= 100
"""

ANOMALY_CAUSES = f"""
WITH {ASSIGNED_LOG}, {THRESHOLDS},
terms AS (
    SELECT *, pow(vector[-1] - center[-1], 2) AS of_time, pow(vector[-2] - center[-2], 2) AS of_size,
           pow(list_distance(vector[:-3], center[:-3]), 2) AS of_protocol,
           greatest(of_time, of_size, of_protocol) AS main
    FROM assigned JOIN thresholds USING (cluster_id) WHERE distance > threshold AND distance > 0)
SELECT transfer_id, cluster_id, distance,
       CASE WHEN of_time = main THEN if(vector[-1] > center[-1], 'slow', 'fast')
            WHEN of_size = main THEN if(vector[-2] > center[-2], 'large', 'small')
            ELSE 'protocol' END AS cause,
       main / (distance * distance) AS cause_share
FROM terms
"""

ANOMALIES_IN_CONTEXT = f"""
WITH {SCORED_LOG_WITH_TIMESTAMP},
timed AS (SELECT *, {SECOND} AS second_start FROM scored),
peers AS (
    SELECT second_start, protocol, file_size, count(*) AS peer_count,
           count(*) FILTER (status = 'anomaly') AS peer_anomalies,
           {ranked_percentile_sql(50)} AS percentile50, {ranked_percentile_sql(99)} AS percentile99
    FROM timed GROUP BY 1, 2, 3)
SELECT transfer_id, second_start, transfer_time, peer_count, peer_anomalies, percentile50,
       percentile99
FROM timed JOIN peers USING (second_start, protocol, file_size) WHERE status = 'anomaly'
"""

ANOMALY_RATE_BY_LOAD = f"""
WITH {SCORED_LOG_WITH_TIMESTAMP},
loaded AS (SELECT *, count(*) OVER (PARTITION BY {SECOND}) AS per_second FROM scored)
SELECT 1::BIGINT << (length(bin(per_second)) - 1) AS load_band,
       count(DISTINCT {SECOND}) AS second_count, {_COUNTS}, avg(transfer_time) AS mean_time
FROM loaded GROUP BY 1
"""

ANOMALY_HOTSPOTS = f"""
WITH {SCORED_LOG}
SELECT api, remote_host, {_COUNTS}, max(inserted_time) FILTER (is_flagged) AS last_flagged
FROM scored GROUP BY 1, 2 HAVING flagged_count > 0
"""

SLOW_TRANSFERS = f"""
WITH {LOG},
peers AS (
    SELECT protocol, file_size, count(*) AS peer_count, {ranked_percentile_sql(90)} AS percentile90,
           {ranked_percentile_sql(99)} AS percentile99
    FROM log WHERE {SCORABLE} GROUP BY 1, 2)
SELECT transfer_id, protocol, file_size, transfer_time, peer_count, percentile90, percentile99,
       transfer_time > percentile99 AS beyond_p99
FROM log JOIN peers USING (protocol, file_size) WHERE {SCORABLE} AND transfer_time > percentile90
"""
