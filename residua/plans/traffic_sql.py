"""DuckDB SQL equivalents of the request log queries."""

from residua.plans.inputs_sql import PROFILE_CTES, REQUESTS_CTES

EXTRACT_REQUESTS = f"""
WITH {REQUESTS_CTES}
SELECT DISTINCT request_id, company_id, created_at, parse_state, status, system, sources, base, extra, comparison,
    elapsed_ms
FROM requests
"""

REQUEST_LOG_AUDIT = f"""
WITH {REQUESTS_CTES}
SELECT loaded_at::DATE AS load_day,
    CASE WHEN doc IS NULL THEN 'unreadable'
         WHEN created_at IS NULL THEN 'no_time'
         WHEN created_at <= TIMESTAMP '2020-01-01' THEN 'too_old'
         WHEN system IS DISTINCT FROM 'production_data' THEN 'other_system'
         WHEN status IS DISTINCT FROM 'successful' THEN 'not_successful'
         WHEN sources IS NULL OR base IS NULL THEN 'no_model'
         ELSE 'modelled' END AS outcome,
    count(*) AS n_rows,
    count(DISTINCT request_id) AS n_requests,
    count(*) FILTER (created_at::DATE < loaded_at::DATE) AS n_late,
    count(*) FILTER (elapsed_ms IS NULL) AS n_no_latency
FROM requests GROUP BY ALL
"""

REQUEST_PROFILE = f"WITH {PROFILE_CTES} SELECT * FROM profile"

HOT_REQUEST_SHAPES = f"""
WITH {PROFILE_CTES}
SELECT *, rank() OVER (PARTITION BY sources ORDER BY avg_query_time_s DESC) AS latency_rank FROM hot_shapes
"""

INCREMENTAL_REQUEST_PROFILE = f"""
WITH {PROFILE_CTES}
SELECT sources, base, nested_lists,
    sum(elapsed_ms) / 1000 AS total_time_elapsed_s,
    count(*) AS total_queries,
    count(*) FILTER (slow) AS total_queries_over_20s,
    sum(elapsed_ms) / 1000 / count(*) AS avg_query_time_s,
    max(elapsed_ms) / 1000 AS max_query_time_s,
    min(elapsed_ms) / 1000 AS min_query_time_s,
    count(DISTINCT date_trunc('month', loaded_at)) AS n_loads,
    max(date_trunc('month', loaded_at))::DATE AS last_load
FROM shaped GROUP BY ALL
"""

REQUEST_FILTER_USAGE = f"""
WITH RECURSIVE {REQUESTS_CTES},
nodes AS (
    SELECT row_number() OVER () AS log_row, slow, doc -> '$.request.subrequests[0].scope.filters' AS node, 0 AS depth
    FROM kept
    UNION ALL
    SELECT log_row, slow, unnest(json_extract(node, '$.clauses[*]')), depth + 1
    FROM nodes WHERE (node ->> '$.type') = 'group')
SELECT node ->> '$.taxon' AS taxon, node ->> '$.operator' AS operator, count(*) AS n_clauses,
    count(DISTINCT log_row) AS n_requests, count(DISTINCT log_row) FILTER (slow) AS n_slow, max(depth) AS max_depth
FROM nodes WHERE (node ->> '$.type') = 'taxon_value' GROUP BY ALL
"""

DAILY_SOURCE_LATENCY = f"""
WITH {REQUESTS_CTES}
SELECT created_at::DATE AS day, data_source, count(*) AS n_requests,
    sum(elapsed_ms) / 1000 / count(*) AS avg_query_time_s
FROM sourced GROUP BY ALL
"""

IMPORT_DAILY_LATENCY = r"""
WITH split AS (
    SELECT file_id, line_no, [
        CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
        FOR c IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS cells
    FROM latency_lines WHERE line_no <> 1 AND line_text <> ''),
checked AS (
    SELECT *, try_strptime(cells[2], '%d/%m/%Y')::DATE AS parsed_day,
        CASE WHEN len(cells) <> 4 THEN 'cell_count'
             WHEN parsed_day IS NULL OR NOT regexp_full_match(cells[2], '\d\d/\d\d/\d{4}') THEN 'bad_day'
             WHEN cells[3] = '' THEN 'no_source'
             WHEN NOT regexp_full_match(cells[4], '\d+(\.\d+)?') THEN 'bad_mean' END AS problem
    FROM split)
SELECT file_id, line_no,
    CASE WHEN problem IS NULL THEN parsed_day END AS day,
    CASE WHEN problem IS NULL THEN cells[3] END AS data_source,
    CASE WHEN problem IS NULL THEN cells[4]::DOUBLE END AS avg_query_time_s,
    problem
FROM checked
"""

MERGE_LATENCY_HISTORY = f"""
WITH files AS (
    SELECT day, data_source, avg_query_time_s, file_id, count(*) OVER (PARTITION BY day, data_source) AS n
    FROM ({IMPORT_DAILY_LATENCY}) WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY day, data_source ORDER BY file_id DESC, line_no DESC) = 1),
series AS (SELECT * FROM ({DAILY_SOURCE_LATENCY}) WHERE avg_query_time_s IS NOT NULL)
SELECT day, data_source, coalesce(series.avg_query_time_s, files.avg_query_time_s) AS avg_query_time_s,
    CASE WHEN n_requests IS NULL THEN 'file' ELSE 'log' END AS origin,
    CASE WHEN n_requests IS NULL THEN file_id END AS file_id,
    coalesce(n, 0) AS n_file_values
FROM files FULL JOIN series USING (day, data_source)
"""

LATENCY_TREND = f"""
WITH {REQUESTS_CTES},
days AS (SELECT created_at::DATE AS day, data_source, count(*) AS n, sum(elapsed_ms) AS ms FROM sourced GROUP BY ALL)
SELECT d.day, d.data_source, d.ms / 1000 / d.n AS avg_query_time_s, coalesce(sum(b.n), 0)::BIGINT AS baseline_requests,
    sum(b.ms) / 1000 / sum(b.n) AS baseline_s, avg_query_time_s / nullif(baseline_s, 0) AS ratio
FROM days d LEFT JOIN days b ON b.data_source = d.data_source AND d.day - b.day BETWEEN 1 AND 7
GROUP BY d.day, d.data_source, d.ms, d.n
"""

STREAM_HOURLY_LATENCY = f"""
WITH {REQUESTS_CTES}
SELECT date_trunc('hour', created_at) AS hour_start, data_source, count(*) AS n_requests,
    count(*) FILTER (slow) AS n_slow, sum(elapsed_ms) / 1000 / count(*) AS avg_query_time_s,
    max(elapsed_ms) / 1000 AS max_query_time_s
FROM (SELECT DISTINCT request_id, created_at, loaded_at, data_source, elapsed_ms, slow FROM sourced)
WHERE loaded_at <= created_at + INTERVAL 24 HOURS GROUP BY ALL
"""
