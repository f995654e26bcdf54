"""DuckDB reference queries for the ``training`` plans that do not fit a model."""

from haulwatch.plans.shared_sql import SCORABLE

PROTOCOL_VOCABULARY = f"""
SELECT protocol, row_number() OVER (ORDER BY protocol) - 1 AS idx, count(*) AS row_count
FROM transfer_log WHERE {SCORABLE} GROUP BY 1
"""

_MOMENTS = f"""used AS (
    SELECT transfer_id, protocol, file_size, transfer_time FROM transfer_log WHERE {SCORABLE}),
cells AS (
    SELECT used.*, 1 AS part, 'protocol=' || known.protocol AS feature,
           (used.protocol = known.protocol)::DOUBLE AS raw
    FROM used, (SELECT DISTINCT protocol FROM used) known
    UNION ALL SELECT *, 2, 'file_size', file_size FROM used
    UNION ALL SELECT *, 3, 'transfer_time', transfer_time FROM used),
moments AS (
    SELECT feature, count(*) AS row_count, avg(raw) AS mean, stddev_pop(raw) AS stdev
    FROM cells GROUP BY 1)"""

FEATURE_MOMENTS = f"WITH {_MOMENTS} SELECT * FROM moments"

SCALED_FEATURES = f"""
WITH {_MOMENTS}
SELECT transfer_id, protocol, file_size, transfer_time,
       list((raw - mean) / if(stdev > 0, stdev, 1) ORDER BY part, feature) AS features
FROM cells JOIN moments USING (feature) GROUP BY 1, 2, 3, 4
"""
