"""SQL fragments shared by the DuckDB reference queries.

The queries deliberately use naive implementations, with full sorted lists and dense vectors, so
they stay independent of the optimisations in the Spark code they validate.
"""

OUTBOUND = "direction = 'send'"
HAS_TIME_AND_SIZE = (
    f"{OUTBOUND} AND inserted_time IS NOT NULL AND file_size IS NOT NULL"
)
SCORABLE = f"{OUTBOUND} AND protocol IS NOT NULL AND file_size IS NOT NULL AND isfinite(transfer_time)"
SCORABLE_WITH_TIMESTAMP = f"{SCORABLE} AND inserted_time IS NOT NULL"

SECOND = "date_trunc('second', inserted_time)"
TIME_LABEL = "year(inserted_time) || strftime(inserted_time, '-%-m-%-d %-H:%-M:%-S')"
VOLUME_AGGREGATES = """sum(file_size)::BIGINT AS totaltransfer, min(file_size) AS mintransfer,
    max(file_size) AS maxtransfer"""

# Log and feed CTEs with naive UTC timestamps, independent of the connection's time zone.
LOG = """log AS (
    SELECT transfer_id, make_timestamp(epoch_us(inserted_time)) AS inserted_time, direction, protocol,
           file_size, transfer_time, api, remote_host
    FROM transfer_log)"""
FEED = """feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(inserted_time)) AS inserted_time,
                      make_timestamp(epoch_us(visible_time)) AS visible_time)
    FROM transfer_feed),
latest AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY change_id DESC) = 1)"""
CURSOR = """coalesce((SELECT make_timestamp(epoch_us(max(insertedtime))) FROM scan_cursor),
    (SELECT min(inserted_time) FROM log))"""


def ranked_percentile_sql(percent: int, value_col: str = "transfer_time") -> str:
    """Build an aggregate that selects the sorted value at 0-based index floor(n * percent / 100)."""
    return f"list_sort(list({value_col}))[count(*) * {percent} // 100 + 1]"


def interpolated_percentile_sql(percent: int | str, sorted_col: str = "ordered") -> str:
    """Build SQL to interpolate a sorted list at rank percent / 100 * (n + 1), clamped to [1, n]."""
    rank = f"least(greatest({percent}::DOUBLE / 100 * (len({sorted_col}) + 1), 1), len({sorted_col}))"
    lower = f"{sorted_col}[floor({rank})::BIGINT]"
    upper = f"{sorted_col}[ceil({rank})::BIGINT]"
    return f"({lower} + ({rank} - floor({rank})) * ({upper} - {lower}))"


PERCENTILES = ", ".join(
    f"{ranked_percentile_sql(percent)} AS percentile{percent}"
    for percent in (50, 90, 99)
)

THRESHOLDS = f"""training AS (
    SELECT cluster_id, list_sort(list(distance)) AS ordered FROM model_distances GROUP BY 1),
thresholds AS (
    SELECT cluster_id, len(ordered) AS training_rows, {interpolated_percentile_sql(99)} AS threshold FROM training)"""


def cluster_assignment_cte(source_query: str) -> str:
    """Build the ``assigned`` CTE: known-protocol rows with their feature vector, cluster and distance."""
    return f"""used AS ({source_query}),
vectors AS (
    SELECT u.protocol, file_size, transfer_time,
           list((CASE s.feature WHEN 'file_size' THEN file_size::DOUBLE
                                WHEN 'transfer_time' THEN transfer_time
                                WHEN 'protocol=' || u.protocol THEN 1 ELSE 0 END - s.mean)
                / CASE WHEN s.stdev > 0 THEN s.stdev ELSE 1 END ORDER BY s.idx) AS vector
    FROM (SELECT DISTINCT protocol, file_size, transfer_time FROM used) u, model_scaler s
    WHERE u.protocol IN (SELECT protocol FROM model_protocols)
    GROUP BY ALL),
candidates AS (
    SELECT v.*, c.cluster_id, c.center, list_distance(v.vector, c.center) AS distance,
           row_number() OVER (PARTITION BY protocol, file_size, transfer_time
                              ORDER BY distance, c.cluster_id) AS closeness
    FROM vectors v, model_centroids c),
assigned AS (
    SELECT * FROM used JOIN candidates USING (protocol, file_size, transfer_time)
    WHERE closeness = 1)"""


def scored(source_query: str) -> str:
    """Build the ``scored`` CTE, adding anomaly status to ``source_query`` (one row per transfer)."""
    return f"""{cluster_assignment_cte(source_query)},
{THRESHOLDS},
scored AS (
    SELECT used.*, cluster_id, distance, threshold,
           CASE WHEN cluster_id IS NULL THEN 'unknown_protocol'
                WHEN threshold IS NULL THEN 'no_threshold'
                WHEN distance > threshold AND distance > 0 THEN 'anomaly'
                ELSE 'normal' END AS status,
           status <> 'normal' AS is_flagged
    FROM used LEFT JOIN assigned USING (transfer_id) LEFT JOIN thresholds USING (cluster_id))"""


ASSIGNED_LOG = f"{LOG}, {cluster_assignment_cte(f'SELECT * FROM log WHERE {SCORABLE}')}"
SCORED_LOG = f"{LOG}, {scored(f'SELECT * FROM log WHERE {SCORABLE}')}"
SCORED_LOG_WITH_TIMESTAMP = (
    f"{LOG}, {scored(f'SELECT * FROM log WHERE {SCORABLE_WITH_TIMESTAMP}')}"
)


def volume_documents_sql(table_name: str) -> str:
    """Build a query that unions the per-second protocol and API volume views of ``table_name``."""
    return " UNION ALL ".join(
        f"""SELECT '{group_col}view' AS view_name, {SECOND} AS second_start, {group_col} AS group_value, {VOLUME_AGGREGATES}
            FROM {table_name} WHERE {HAS_TIME_AND_SIZE} AND {group_col} IS NOT NULL GROUP BY ALL"""
        for group_col in ("protocol", "api")
    )


_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_INTEGER = "[+-]?[0-9]+"
_TIME = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](\.[0-9]+)?"


def number(text_expr: str) -> str:
    """Build SQL to parse ``text_expr`` as a double, yielding null if it is malformed or non-finite."""
    is_numeric = (
        rf"regexp_full_match({text_expr}, '{_INTEGER}(\.[0-9]+)?([eE]{_INTEGER})?')"
    )
    value = f"try_cast({text_expr} AS DOUBLE)"
    return f"(CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END)"


PARSED_LINES = f"""split AS (
    SELECT *, regexp_full_match(line_text, '{_FIELD}(?:,{_FIELD}){{36}}') AS is_well_formed,
           [nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] AS f
    FROM export_lines),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '{_INTEGER}') THEN try_cast(f[1] AS BIGINT) END
               AS transfer_id,
           CASE WHEN regexp_full_match(f[37], '{_TIME}') AND f[37] NOT LIKE '0000%'
                THEN try_strptime(split_part(f[37], '.', 1), '%Y-%m-%d %H:%M:%S') END
               AS inserted_time,
           f[2] AS direction, f[9] AS protocol, f[27] AS api,
           CASE WHEN regexp_full_match(f[18], '{_INTEGER}') THEN try_cast(f[18] AS BIGINT) END
               AS file_size,
           {number("f[19]")} AS transfer_time,
           is_well_formed AND transfer_id IS NOT NULL
               AND (f[18] IS NULL OR file_size IS NOT NULL)
               AND (f[19] IS NULL OR transfer_time IS NOT NULL)
               AND (f[37] IS NULL OR inserted_time IS NOT NULL) AS is_good
    FROM split)"""
