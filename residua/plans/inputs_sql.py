"""Shared CTEs and expressions that prepare the inputs for the DuckDB queries."""


def model_fields_sql(fields: str) -> str:
    """Build a SQL expression that normalises the list ``fields`` into a model's field set."""
    return f"""list_sort(list_distinct(['date', 'account_id'] || [
        CASE WHEN contains(f, 'adgroup_tags:') THEN 'adgroup_id'
             WHEN contains(f, 'ad_tags:') THEN 'ad_id'
             WHEN contains(f, 'campaign_tags:') THEN 'campaign_id'
             ELSE f END
        FOR f IN {fields} IF f <> '']))"""


def source_label_sql(sources: str) -> str:
    """Build a SQL expression for the source label of the non-null list ``sources``."""
    return f"coalesce(array_to_string(list_sort([s FOR s IN {sources} IF s IS NOT NULL]), ', '), '')"


def json_list_sql(document: str, path: str) -> str:
    """Build a SQL expression that extracts the JSON array at ``path`` as strings, or null if there is no array."""
    return f"CASE WHEN json_type({document}, '{path}') = 'ARRAY' THEN json_extract_string({document}, '{path}[*]') END"


def list_tokens_sql(column: str) -> str:
    """Build a SQL expression that parses an exported list string into sorted tokens."""
    return rf"""list_sort([
        regexp_replace(t, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')
        FOR t IN string_split(translate({column}, '"[]', ''), ',')])"""


REQUESTS_CTES = rf"""
log_documents AS (
    SELECT *, CASE WHEN json_valid(info) THEN CASE WHEN json_type(info) = 'OBJECT' THEN info::JSON END END AS doc
    FROM request_log),
requests AS (
    SELECT request_id, company_id, created_at, loaded_at, doc,
        CASE WHEN info IS NULL THEN 'missing' WHEN doc IS NULL THEN 'malformed' ELSE 'ok' END AS parse_state,
        doc ->> '$.status' AS status,
        doc ->> '$.request.origin.system' AS system,
        {json_list_sql("doc", "$.request.subrequests[0].properties.data_sources")} AS sources,
        {json_list_sql("doc", "$.request.subrequests[0].fields")} AS base,
        {json_list_sql("doc", "$.data_request.fields")} AS extra,
        {json_list_sql("doc", "$.request.comparison.fields")} AS comparison,
        TRY_CAST(regexp_extract(doc ->> '$.metrics_internal.executor_time_elapsed', '^[-+]?[\d.]+([eE][-+]?\d+)?$')
            AS DOUBLE) AS elapsed_ms
    FROM log_documents),
kept AS (
    SELECT *, coalesce(elapsed_ms > 20000, false) AS slow FROM requests
    WHERE status = 'successful' AND system = 'production_data' AND created_at > TIMESTAMP '2020-01-01'),
sourced AS (SELECT *, {source_label_sql("sources")} AS data_source FROM kept WHERE sources IS NOT NULL),
modelled AS (
    SELECT *, {model_fields_sql("list_concat(base, extra, comparison)")} AS fields FROM sourced WHERE base IS NOT NULL)
"""

PROFILE_CTES = f"""{REQUESTS_CTES},
shaped AS (
    SELECT request_id, loaded_at, elapsed_ms, slow, sources, [f FOR f IN base IF f IS NOT NULL] AS base,
        CASE WHEN base IS NOT NULL
            THEN [l FOR l IN [extra, [f FOR f IN comparison IF f IS NOT NULL]] IF l IS NOT NULL] END AS nested_lists
    FROM kept),
profile AS (
    SELECT sources, base, nested_lists,
        sum(elapsed_ms) / 1000 AS total_time_elapsed_s,
        count(*) AS total_queries,
        count(*) FILTER (slow) AS total_queries_over_20s,
        sum(elapsed_ms) / 1000 / count(*) AS avg_query_time_s,
        max(elapsed_ms) / 1000 AS max_query_time_s,
        min(elapsed_ms) / 1000 AS min_query_time_s
    FROM shaped GROUP BY ALL),
hot_shapes AS (
    SELECT sources, base || flatten(nested_lists) AS all_fields, * EXCLUDE (sources, base, nested_lists)
    FROM profile WHERE total_queries > 50 AND total_queries_over_20s > 5),
hot_models AS (
    SELECT {source_label_sql("sources")} AS data_source, {model_fields_sql("all_fields")} AS fields
    FROM hot_shapes WHERE sources IS NOT NULL AND all_fields IS NOT NULL)
"""

CATALOG_CTES = """
entries AS (
    SELECT entry_pos, source_request._id AS model_id, cache_duration, refresh_interval,
        source_request.data_source AS data_source, list_sort(source_request.fields, 'ASC', 'NULLS LAST') AS fields
    FROM cache_catalog),
model_entries AS (SELECT * FROM entries WHERE data_source IS NOT NULL AND fields IS NOT NULL),
cached AS (SELECT DISTINCT data_source, fields, true AS hit FROM model_entries),
entry_sets AS (
    SELECT entry_pos, data_source, list_sort(list_distinct(fields)) AS fields
    FROM model_entries WHERE len(list_distinct(fields)) > 0)
"""

DEMAND_CTES = f"""{REQUESTS_CTES}, {CATALOG_CTES},
demand AS (
    SELECT data_source, fields, count(*) AS n_requests, count(*) FILTER (slow) AS n_slow,
        coalesce(sum(elapsed_ms), 0) / 1000 AS total_s, hit IS NOT NULL AS is_cached
    FROM modelled LEFT JOIN cached USING (data_source, fields) GROUP BY ALL)
"""

TAXONOMY_CTES = """
slugs AS (
    SELECT coalesce(list(slug) FILTER (field_type = 'dimension'), []) AS dimension_slugs,
        coalesce(list(slug) FILTER (field_type = 'metric'), []) AS metric_slugs,
        coalesce(list(slug), []) AS known_slugs
    FROM field_taxonomy WHERE slug IS NOT NULL)
"""

FIELD_CLASS_EXPRS = """
    [f FOR f IN fields IF list_contains(dimension_slugs, f)] AS dimensions,
    [f FOR f IN fields IF list_contains(metric_slugs, f) AND NOT list_contains(dimension_slugs, f)] AS metrics,
    [f FOR f IN fields IF NOT list_contains(known_slugs, f)] AS unknown_fields
"""

CONFIG_JSON_EXPR = "to_json({'source_request': {'data_source': data_source, 'fields': fields}})::VARCHAR AS config_json"

SHAPE_EXPORTS_CTES = f"""
tokens AS (
    SELECT row_id, {list_tokens_sql("data_source")} AS sources, {list_tokens_sql("all_fields")} AS field_tokens,
        data_source <> '' AND all_fields <> '' AS filled
    FROM shape_exports),
exported AS (
    SELECT row_id, {source_label_sql("sources")} AS data_source, {model_fields_sql("field_tokens")} AS fields
    FROM tokens WHERE filled)
"""

ACCOUNTS_CTES = """
accounts AS (
    SELECT company_id, account_id, CASE platform WHEN 'facebook_old' THEN 'facebook' ELSE platform END AS data_source,
        company_id::VARCHAR AS scope, loaded_at
    FROM ad_accounts),
rules AS (SELECT id AS rule_id, platform AS data_source, scope, attachments FROM account_rules),
attached AS (
    SELECT * FROM (SELECT rule_id, data_source, scope, unnest(attachments).account_id AS account_id FROM rules)
    WHERE account_id IS NOT NULL),
unattached AS (SELECT * FROM accounts ANTI JOIN attached USING (account_id) WHERE account_id IS NOT NULL),
missing AS (
    SELECT DISTINCT company_id, account_id, data_source, scope FROM unattached
    WHERE scope IN (SELECT scope FROM rules) AND data_source IN (SELECT data_source FROM rules)),
matches AS (
    SELECT rule_id, account_id, min(loaded_at) AS first_loaded_at
    FROM unattached JOIN rules USING (scope, data_source) GROUP BY ALL),
calls AS (
    SELECT account_id AS subject, 'link' AS kind, rule_id, account_id, '/api/' || rule_id || '/links' AS path,
        to_json({'account_id': account_id, 'state': 'A'})::VARCHAR AS payload, NULL::BIGINT AS n_links
    FROM matches
    UNION ALL
    SELECT bit_xor(('0x' || digest[1:15])::BIGINT) || ':' || bit_xor(('0x' || digest[16:30])::BIGINT),
        'run', rule_id, NULL, '/api/' || rule_id || '/run', NULL, count(*)
    FROM (SELECT rule_id, sha256(account_id) AS digest FROM matches) GROUP BY rule_id),
actions AS (
    SELECT sha256(to_json([kind, rule_id::VARCHAR, subject])::VARCHAR) AS action_id, * EXCLUDE (subject) FROM calls)
"""

LISTINGS_CTES = """
listing_pages AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS items
    FROM rule_responses WHERE http_status < 400),
listing_items AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place FROM listing_pages),
listed AS (
    SELECT response_id, listing_no, place, (item ->> '$.id')::BIGINT AS rule_id, item ->> '$.platform' AS platform,
        item ->> '$.scope' AS scope, fetched_at,
        [json_extract_string(a, '$.account_id') FOR a IN json_extract(item, '$.attachments[*]')] AS account_ids
    FROM listing_items WHERE json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')),
listed_links AS (
    SELECT listing_no, rule_id, platform, scope,
        unnest(CASE WHEN len(account_ids) > 0 THEN account_ids ELSE [NULL] END) AS account_id
    FROM listed)
"""

# Only the HTML entities that servers use for escaping are decoded here.
POLLS_CTES = r"""
visible AS (
    SELECT * EXCLUDE (html),
        regexp_replace(coalesce(html, ''), '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g') AS page
    FROM (SELECT DISTINCT * FROM page_snapshots)),
anchors AS (
    SELECT * EXCLUDE (page), [
        regexp_extract(a, '(?i)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', ['double', 'single', 'bare'])
        FOR a IN regexp_extract_all(page, '(?i)<a\s(?:"[^"]*"|''[^'']*''|[^>"''])*>')
        IF regexp_matches(a, '(?i)\shref\s*=') AND list_contains(string_split_regex(
            regexp_extract(a, '(?i)\sclass\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '[\s"'']'), 'look_for_me')] AS hrefs
    FROM visible),
polls AS (
    SELECT * EXCLUDE (hrefs), [
        replace(replace(replace(replace(replace(concat(h['double'], h['single'], h['bare']),
            '&#x27;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') FOR h IN hrefs] AS links
    FROM anchors),
compared AS (
    SELECT *, lag(poll_seq) OVER in_site AS previous_seq, lag(links) OVER in_site AS previous_links
    FROM polls WINDOW in_site AS (PARTITION BY site ORDER BY poll_seq)),
shown AS (SELECT *, unnest(links) AS href, generate_subscripts(links, 1)::INT AS link_no FROM compared)
"""

ARCHIVES_CTES = """
archives AS (
    SELECT site, [l FOR l IN string_split(translate(archive_text, '[]''', ''), ', ') IF l <> ''] AS links
    FROM link_archives)
"""
