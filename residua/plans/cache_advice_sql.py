"""DuckDB SQL reference implementations of the queries that compare demand with the cache catalog."""

from residua.plans.inputs_sql import (
    CATALOG_CTES,
    CONFIG_JSON_EXPR,
    DEMAND_CTES,
    SHAPE_EXPORTS_CTES,
    FIELD_CLASS_EXPRS,
    PROFILE_CTES,
    REQUESTS_CTES,
    TAXONOMY_CTES,
    json_list_sql,
    model_fields_sql,
    source_label_sql,
)

_SHAPE_MODEL = f"""
    {source_label_sql("sources")} AS data_source, {model_fields_sql("(base || flatten(nested_lists))")} AS fields
"""

RECOMMEND_CACHE_MODELS = f"""
WITH {PROFILE_CTES}, {CATALOG_CTES}
SELECT DISTINCT data_source, fields, {CONFIG_JSON_EXPR} FROM hot_models ANTI JOIN cached USING (data_source, fields)
"""

PUBLISH_VALID_RECOMMENDATIONS = f"""
WITH {PROFILE_CTES}, {SHAPE_EXPORTS_CTES}, {CATALOG_CTES}, {TAXONOMY_CTES},
candidates AS (
    SELECT data_source, fields, bool_or(is_hot) AS from_log, bool_or(NOT is_hot) AS from_export
    FROM (SELECT *, true AS is_hot FROM hot_models UNION SELECT data_source, fields, false FROM exported)
    ANTI JOIN cached USING (data_source, fields) GROUP BY ALL),
classified AS (SELECT candidates.*, {FIELD_CLASS_EXPRS}, {CONFIG_JSON_EXPR} FROM candidates, slugs)
SELECT data_source, fields, from_log, from_export, if(unknown_fields = [], 'published', 'held_back') AS outcome,
    unknown_fields, if(unknown_fields = [], config_json, NULL) AS config_json
FROM classified
"""

MERGE_CACHE_CATALOG = f"""
WITH {PROFILE_CTES}, {CATALOG_CTES},
merged AS (
    SELECT 'kept' AS origin, entry_pos, data_source, fields, cache_duration, refresh_interval FROM model_entries
    QUALIFY entry_pos = min(entry_pos) OVER (PARTITION BY data_source, fields)
    UNION ALL
    SELECT DISTINCT 'added', NULL, data_source, fields, NULL, NULL
    FROM hot_models ANTI JOIN cached USING (data_source, fields))
SELECT row_number() OVER (ORDER BY origin DESC, entry_pos, data_source, fields) AS model_id, * FROM merged
"""

MODEL_DEMAND = f"WITH {DEMAND_CTES} SELECT * FROM demand"

MISSED_HOT_MODELS = f"""
WITH {PROFILE_CTES}, {CATALOG_CTES},
spellings AS (
    SELECT {_SHAPE_MODEL}, total_queries AS n, total_queries_over_20s AS n_over
    FROM profile WHERE sources IS NOT NULL AND base IS NOT NULL)
SELECT data_source, fields, sum(n)::BIGINT AS n_requests, sum(n_over)::BIGINT AS n_slow, count(*) AS n_shapes,
    max(n) AS max_shape_requests, hit IS NOT NULL AS is_cached
FROM spellings ANTI JOIN hot_models USING (data_source, fields) LEFT JOIN cached USING (data_source, fields)
GROUP BY ALL HAVING n_requests > 50 AND n_slow > 5
"""

TOP_CACHE_CANDIDATES = f"""
WITH {DEMAND_CTES}, {TAXONOMY_CTES}
SELECT data_source,
    row_number() OVER (PARTITION BY data_source ORDER BY total_s DESC, n_requests DESC, fields)::INT AS candidate_rank,
    fields, n_requests, n_slow, total_s
FROM demand, slugs WHERE NOT is_cached AND list_has_all(known_slugs, fields) QUALIFY candidate_rank <= 10
"""

DAILY_CACHE_COVERAGE = f"""
WITH {REQUESTS_CTES}, {CATALOG_CTES}
SELECT created_at::DATE AS day, data_source, count(*) AS n_requests, count(hit) AS n_cached,
    count(*) FILTER (slow) AS n_slow, count(hit) FILTER (slow) AS n_slow_cached, count(hit) / count(*) AS cached_share,
    coalesce(sum(elapsed_ms) FILTER (hit IS NULL), 0) / 1000 AS uncached_s
FROM modelled LEFT JOIN cached USING (data_source, fields) GROUP BY ALL
"""

COVERING_CACHE_ENTRIES = f"""
WITH {DEMAND_CTES},
covers AS (
    SELECT m.data_source, m.fields, e.entry_pos, [f FOR f IN e.fields IF NOT list_contains(m.fields, f)] AS spare_fields
    FROM demand m JOIN entry_sets e ON e.data_source = m.data_source AND list_has_all(e.fields, m.fields)
    QUALIFY row_number() OVER (PARTITION BY m.data_source, m.fields ORDER BY len(e.fields), e.entry_pos) = 1)
SELECT data_source, fields, n_requests, entry_pos, spare_fields
FROM demand LEFT JOIN covers USING (data_source, fields) WHERE NOT is_cached
"""

MERGE_MODELS_BY_DIMENSIONS = f"""
WITH {DEMAND_CTES}, {TAXONOMY_CTES},
typed AS (SELECT demand.*, {FIELD_CLASS_EXPRS} FROM demand, slugs WHERE NOT is_cached)
SELECT data_source, dimensions, list_sort(list_distinct(flatten(list(metrics)))) AS metrics, count(*) AS n_models,
    sum(n_requests)::BIGINT AS n_requests, sum(n_slow)::BIGINT AS n_slow
FROM typed WHERE list_has_all(dimensions || metrics, fields)
GROUP BY data_source, dimensions HAVING sum(n_requests) > 50 AND sum(n_slow) > 5
"""

FIELD_USAGE = f"""
WITH {DEMAND_CTES}, {TAXONOMY_CTES},
uses AS (
    SELECT unnest(fields) AS slug, 1 AS n_models, n_requests, n_slow FROM demand
    UNION ALL
    SELECT slug, 0, 0, 0 FROM field_taxonomy WHERE slug IS NOT NULL),
totals AS (SELECT slug, sum(COLUMNS('^n_'))::BIGINT FROM uses GROUP BY slug)
SELECT slug,
    CASE WHEN list_contains(dimension_slugs, slug) THEN 'dimension'
         WHEN list_contains(metric_slugs, slug) THEN 'metric'
         WHEN list_contains(known_slugs, slug) THEN 'other'
         ELSE 'unknown' END AS field_class,
    n_models, n_requests, n_slow
FROM totals, slugs
"""

MONTHLY_HOT_MODEL_CHURN = f"""
WITH {REQUESTS_CTES},
months AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, data_source, fields, count(*) AS n,
        count(*) FILTER (slow) AS n_over, count(*) > 50 AND count(*) FILTER (slow) > 5 AS hot
    FROM modelled GROUP BY ALL),
after_hot AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, data_source, fields, true AS was_hot
    FROM months WHERE hot)
SELECT month_start, data_source, fields, coalesce(n, 0) AS n_requests, coalesce(n_over, 0) AS n_slow,
    CASE WHEN was_hot IS NULL THEN 'entered' WHEN hot THEN 'stayed' ELSE 'left' END AS movement
FROM months FULL JOIN after_hot USING (month_start, data_source, fields)
WHERE (hot OR was_hot) AND month_start <= (SELECT max(month_start) FROM months)
"""

CACHE_ENTRY_USAGE = f"""
WITH {REQUESTS_CTES}, {CATALOG_CTES},
usage AS (
    SELECT data_source, fields, count(*) AS n, count(*) FILTER (slow) AS n_over,
        count(DISTINCT company_id) AS companies, max(created_at) AS last_requested_at
    FROM modelled GROUP BY ALL)
SELECT entry_pos, coalesce(n, 0) AS n_requests, coalesce(n_over, 0) AS n_slow, coalesce(companies, 0) AS n_companies,
    last_requested_at
FROM entries LEFT JOIN usage USING (data_source, fields)
"""

LATER_SUBREQUEST_MODELS = f"""
WITH {REQUESTS_CTES}, {CATALOG_CTES},
later AS (
    SELECT log_row, unnest(json_extract(doc, '$.request.subrequests[*]')[2:]) AS subrequest
    FROM (SELECT row_number() OVER () AS log_row, doc FROM kept)),
lists AS (
    SELECT log_row, {json_list_sql("subrequest", "$.properties.data_sources")} AS sources,
        {json_list_sql("subrequest", "$.fields")} AS requested
    FROM later),
later_models AS (
    SELECT log_row, {source_label_sql("sources")} AS data_source, {model_fields_sql("requested")} AS fields
    FROM lists WHERE sources IS NOT NULL AND requested IS NOT NULL)
SELECT data_source, fields, count(*) AS n_subrequests, count(DISTINCT log_row) AS n_requests,
    hit IS NOT NULL AS is_cached
FROM later_models LEFT JOIN cached USING (data_source, fields) GROUP BY ALL
"""

MODEL_REUSE_GAPS = f"""
WITH {REQUESTS_CTES},
gaps AS (
    SELECT data_source, fields,
        (micros - lag(micros) OVER (PARTITION BY data_source, fields ORDER BY micros)) / 1e6 AS gap
    FROM (SELECT DISTINCT request_id, data_source, fields, epoch_us(created_at) AS micros FROM modelled)),
sorted AS (
    SELECT data_source, fields, count(*) AS n_gaps, list(gap ORDER BY gap) AS ascending
    FROM gaps WHERE gap IS NOT NULL GROUP BY ALL)
SELECT data_source, fields, n_gaps, ascending[(n_gaps + 1) // 2] AS median_gap_s,
    ascending[(9 * n_gaps + 9) // 10] AS p90_gap_s, ascending[n_gaps] AS max_gap_s
FROM sorted
"""

STREAM_CACHE_RECOMMENDATIONS = f"""
WITH {PROFILE_CTES}, {CATALOG_CTES},
hot_moments AS (
    SELECT DISTINCT sources, base, nested_lists, loaded_at FROM shaped
    WINDOW so_far AS (PARTITION BY sources, base, nested_lists ORDER BY loaded_at)
    QUALIFY count(*) OVER so_far > 50 AND sum(slow::INT) OVER so_far > 5),
moments AS (SELECT {_SHAPE_MODEL}, loaded_at FROM hot_moments WHERE sources IS NOT NULL AND base IS NOT NULL)
SELECT data_source, fields, min(loaded_at) AS hot_at
FROM moments ANTI JOIN cached USING (data_source, fields) GROUP BY ALL
"""

STREAM_SLOW_CACHE_MISSES = f"""
WITH {REQUESTS_CTES}, {CATALOG_CTES}
SELECT DISTINCT request_id, company_id, created_at, data_source, fields, elapsed_ms / 1000 AS elapsed_s
FROM modelled ANTI JOIN cached USING (data_source, fields) WHERE slow
"""
