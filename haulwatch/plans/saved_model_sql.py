"""DuckDB reference queries for the non-iterative ``saved_model`` plans."""

from haulwatch.plans.shared_sql import (
    ASSIGNED_LOG,
    LOG,
    OUTBOUND,
    SCORABLE,
    SCORABLE_WITH_TIMESTAMP,
    THRESHOLDS,
    interpolated_percentile_sql,
    scored,
)

_PERCENTS = [75, 80, 85, 90, 95, 99, 100]
_RAW_VALUE = """CASE feature WHEN 'file_size' THEN file_size::DOUBLE
    WHEN 'transfer_time' THEN transfer_time WHEN 'protocol=' || protocol THEN 1 ELSE 0 END"""

CLUSTERS_IN_RAW_UNITS = f"""
WITH {THRESHOLDS},
unscaled AS (
    SELECT cluster_id, center, feature, idx, protocol,
           center[idx + 1] * if(stdev > 0, stdev, 1) + mean AS raw
    FROM model_centroids, model_scaler LEFT JOIN model_protocols USING (idx))
SELECT cluster_id, center,
       first(protocol ORDER BY raw DESC, idx) FILTER (protocol IS NOT NULL) AS main_protocol,
       max(raw) FILTER (feature = 'file_size') AS typical_size,
       max(raw) FILTER (feature = 'transfer_time') AS typical_time,
       coalesce(max(training_rows), 0) AS training_rows, max(threshold) AS threshold
FROM unscaled LEFT JOIN thresholds USING (cluster_id) GROUP BY 1, 2
"""

CLUSTER_THRESHOLDS = f"""
WITH {THRESHOLDS}
SELECT cluster_id, coalesce(len(ordered), 0) AS training_rows,
       {", ".join(f"{interpolated_percentile_sql(percent)} AS p{percent}" for percent in _PERCENTS)}
FROM model_centroids LEFT JOIN training USING (cluster_id)
"""

CLUSTER_DISTANCE_PROFILE = f"""
WITH {THRESHOLDS}
SELECT cluster_id, side, place::INT AS place, ordered[sign * place] AS distance,
       len(ordered) AS cluster_size
FROM training, (VALUES ('largest', -1), ('smallest', 1)) sides(side, sign),
     range(1, 11) places(place)
WHERE place <= len(ordered)
"""

THRESHOLD_SENSITIVITY = f"""
WITH {ASSIGNED_LOG}, {THRESHOLDS},
options AS MATERIALIZED (
    SELECT cluster_id, pct, {interpolated_percentile_sql("pct")} AS threshold
    FROM training, unnest({_PERCENTS}) percents(pct))
SELECT cluster_id, pct, threshold, count(distance) AS checked_count,
       count(*) FILTER (distance > threshold AND distance > 0) AS anomaly_count
FROM options LEFT JOIN assigned USING (cluster_id) GROUP BY 1, 2, 3
"""

_DATED = """dated AS (
    SELECT inserted_time::DATE AS log_date, cluster_id, distance
    FROM assigned WHERE inserted_time IS NOT NULL)"""

TRAILING_THRESHOLDS = f"""
WITH {ASSIGNED_LOG}, {_DATED},
history AS (
    SELECT d.log_date, d.cluster_id, list_sort(list(h.distance)) AS ordered
    FROM (SELECT DISTINCT log_date, cluster_id FROM dated) d
    JOIN dated h ON h.cluster_id = d.cluster_id AND d.log_date - h.log_date BETWEEN 1 AND 7
    GROUP BY 1, 2),
limits AS MATERIALIZED (
    SELECT log_date, cluster_id, len(ordered) AS n, {interpolated_percentile_sql(99)} AS threshold FROM history)
SELECT log_date, cluster_id, count(*) AS checked_count, coalesce(n, 0) AS history_count, threshold,
       CASE WHEN n > 0 THEN count(*) FILTER (distance > threshold AND distance > 0) END
           AS anomaly_count
FROM dated LEFT JOIN limits USING (log_date, cluster_id) GROUP BY log_date, cluster_id, n, threshold
"""

RECALIBRATED_THRESHOLDS = f"""
WITH {ASSIGNED_LOG}, {THRESHOLDS},
renewed AS (SELECT cluster_id, list_sort(list(distance)) AS ordered FROM assigned GROUP BY 1)
SELECT cluster_id, coalesce(len(ordered), 0) AS row_count, threshold AS old_threshold,
       {interpolated_percentile_sql(99)} AS new_threshold
FROM model_centroids LEFT JOIN thresholds USING (cluster_id) LEFT JOIN renewed USING (cluster_id)
"""

CLUSTERING_COST = f"""
WITH {ASSIGNED_LOG}
SELECT count(*) AS row_count, (SELECT count(*) FROM used) - count(*) AS unknown_count,
       coalesce(sum(distance * distance), 0) AS total_cost, avg(distance) AS mean_distance
FROM assigned
"""

CLUSTER_SEPARATION = f"""
WITH {ASSIGNED_LOG},
rivals AS (
    SELECT a.cluster_id, a.distance AS a, r.distance AS b, r.cluster_id AS rival,
           count(*) OVER (PARTITION BY a.cluster_id, r.cluster_id) AS votes
    FROM assigned a
    LEFT JOIN (FROM candidates WHERE closeness = 2) r USING (protocol, file_size, transfer_time))
SELECT cluster_id, count(*) AS row_count, avg(a) AS mean_distance, avg(b) AS mean_rival_distance,
       avg(CASE WHEN b = 0 THEN 0 ELSE (b - a) / b END) AS separation,
       first(rival ORDER BY votes DESC, rival) AS main_rival
FROM rivals GROUP BY 1
"""

CLUSTER_SHARE_DRIFT = f"""
WITH {ASSIGNED_LOG}, {THRESHOLDS}, {_DATED},
shares AS (
    SELECT log_date, c.cluster_id, count(*) FILTER (d.cluster_id = c.cluster_id) AS row_count,
           row_count / count(*) AS day_share,
           coalesce(max(training_rows) / (SELECT count(*) FROM model_distances), 0)
               AS training_share
    FROM dated d, (FROM model_centroids LEFT JOIN thresholds USING (cluster_id)) c GROUP BY 1, 2)
SELECT *, sum(abs(day_share - training_share)) OVER (PARTITION BY log_date) / 2 AS day_drift
FROM shares
"""

FEATURE_DRIFT_DAILY = f"""
WITH {LOG}
SELECT inserted_time::DATE AS log_date, feature, count(*) AS row_count,
       avg({_RAW_VALUE}) AS day_mean, stddev_pop({_RAW_VALUE}) AS day_stdev,
       (day_mean - mean) / if(stdev > 0, stdev, 1) AS mean_shift
FROM log, model_scaler WHERE {SCORABLE_WITH_TIMESTAMP} GROUP BY log_date, feature, mean, stdev
"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

UNSEEN_PROTOCOLS = f"""
WITH {LOG}
SELECT log.protocol, count(*) AS row_count, min(inserted_time) AS first_seen,
       max(inserted_time) AS last_seen, count(DISTINCT api) AS api_count,
       (SELECT arg_min(known.protocol, idx) FROM model_protocols known
        WHERE translate(trim(known.protocol, ' '), '{_UPPER}', '{_LOWER}')
              = translate(trim(log.protocol, ' '), '{_UPPER}', '{_LOWER}')) AS looks_like
FROM log ANTI JOIN model_protocols USING (protocol)
WHERE {OUTBOUND} AND log.protocol IS NOT NULL GROUP BY 1
"""

UPDATED_SCALER = f"""
WITH {LOG},
used AS (SELECT * FROM log WHERE {SCORABLE}),
features AS (SELECT feature FROM model_scaler UNION SELECT 'protocol=' || protocol FROM used),
added AS (
    SELECT feature, count(*) AS n, avg({_RAW_VALUE}) AS mean, stddev_pop({_RAW_VALUE}) AS stdev
    FROM features, used GROUP BY 1),
parts AS (
    SELECT *, sum(n * mean) OVER every / sum(n) OVER every AS overall
    FROM (FROM added UNION ALL
          SELECT feature, (SELECT count(*) FROM model_distances), coalesce(mean, 0),
                 coalesce(stdev, 0)
          FROM features LEFT JOIN model_scaler USING (feature))
    WINDOW every AS (PARTITION BY feature))
SELECT feature, feature NOT IN (SELECT feature FROM model_scaler) AS is_new,
       sum(n)::BIGINT AS row_count, max(overall) AS mean,
       sqrt(sum(n * (pow(parts.stdev, 2) + pow(parts.mean - overall, 2))) / sum(n)) AS stdev
FROM parts GROUP BY 1
"""

_SLOWED_DOWN = f"""
WITH {LOG}, {scored(f"SELECT * FROM log WHERE {SCORABLE} AND transfer_time > 0")}
SELECT [transfer_id, factor] AS transfer_id, protocol, file_size, transfer_time * factor AS transfer_time,
       cluster_id AS own_cluster_id, factor
FROM scored, (VALUES (2), (5), (10), (100)) factors(factor) WHERE NOT is_flagged
"""

SLOWDOWN_DETECTION_RATES = f"""
WITH slowed AS MATERIALIZED ({_SLOWED_DOWN}), {scored("FROM slowed")}
SELECT protocol, factor, count(*) AS tested_count, count(*) FILTER (is_flagged) AS caught_count,
       count(*) FILTER (NOT is_flagged AND cluster_id <> own_cluster_id) AS absorbed_count,
       caught_count / tested_count AS caught_rate
FROM scored GROUP BY 1, 2
"""
