"""DuckDB SQL equivalents of the individual cache recommendation steps."""

from residua.plans.cache_catalog_sql import CATALOG_ADDED_FIELDS, NUMBER_MODELS
from residua.plans.exports_sql import EXPORT_MODELS
from residua.plans.inputs_sql import (
    CATALOG_CTES,
    CONFIG_JSON_EXPR,
    SHAPE_EXPORTS_CTES,
    FIELD_CLASS_EXPRS,
    PROFILE_CTES,
    REQUESTS_CTES,
    TAXONOMY_CTES,
    model_fields_sql,
)

SCAN_REQUEST_LOG = "SELECT * FROM request_log"

FILTER_REQUESTS = f"WITH {REQUESTS_CTES} SELECT request_id, company_id, created_at, elapsed_ms FROM kept"

MERGE_FIELD_LISTS = (
    f"WITH {PROFILE_CTES} SELECT request_id, sources, base, nested_lists FROM shaped"
)

FLATTEN_FIELDS = f"WITH {PROFILE_CTES} SELECT sources, base || flatten(nested_lists) AS all_fields, request_id FROM shaped"

SOURCE_LABEL = f"WITH {REQUESTS_CTES} SELECT sources, data_source, count(*) AS n_requests FROM sourced GROUP BY ALL"

FILTER_HOT_SHAPES = f"WITH {PROFILE_CTES} SELECT * FROM profile WHERE total_queries > 50 AND total_queries_over_20s > 5"

SORT_PROFILE = f"""
WITH {PROFILE_CTES}
SELECT *, row_number() OVER (ORDER BY sources NULLS LAST, avg_query_time_s DESC, all_fields NULLS LAST, h) AS sort_pos
FROM hot_shapes h
"""

PROJECT_MODELS = f"WITH {PROFILE_CTES} SELECT * FROM hot_models"

PARSE_LIST_TEXT = f"WITH {SHAPE_EXPORTS_CTES} SELECT row_id, sources, field_tokens AS fields FROM tokens"

DROP_EMPTY_FIELDS = f"SELECT * REPLACE ([f FOR f IN fields IF f <> ''] AS fields) FROM ({PARSE_LIST_TEXT})"

REWRITE_TAG_FIELDS = f"""
SELECT * REPLACE ([
    coalesce([k || '_id' FOR k IN ['adgroup', 'ad', 'campaign'] IF contains(f, k || '_tags:')][1], f)
    FOR f IN fields] AS fields)
FROM ({DROP_EMPTY_FIELDS})
"""

ADD_REQUIRED_FIELDS = f"""SELECT * REPLACE ({model_fields_sql("fields")} AS fields) FROM ({PARSE_LIST_TEXT})"""

SORT_MODELS = f"{EXPORT_MODELS} ORDER BY sort_pos"

UNCACHED_MODELS = f"WITH {SHAPE_EXPORTS_CTES}, {CATALOG_CTES} SELECT * FROM exported ANTI JOIN cached USING (data_source, fields)"

CACHE_CONFIG = f"SELECT *, {CONFIG_JSON_EXPR} FROM ({UNCACHED_MODELS})"

WRITE_CACHE_CONFIG = f"SELECT * EXCLUDE (row_id) FROM ({CACHE_CONFIG})"

TAXONOMY_SLUGS = "SELECT DISTINCT slug FROM field_taxonomy WHERE field_type = 'dimension' AND slug IS NOT NULL"

CLASSIFY_FIELDS = f"""
WITH {SHAPE_EXPORTS_CTES}, {TAXONOMY_CTES},
counted AS (SELECT data_source, fields, count(*) AS n_rows FROM exported GROUP BY ALL)
SELECT counted.*, {FIELD_CLASS_EXPRS} FROM counted, slugs
"""

VALIDATE_MODELS = f"""
SELECT * EXCLUDE (dimensions, metrics), len(unknown_fields) = 0 AS is_valid FROM ({CLASSIFY_FIELDS})
"""

EXPAND_CATALOG = f"WITH {CATALOG_CTES} SELECT * FROM entries"

MODEL_KEY = f"WITH {CATALOG_CTES} SELECT entry_pos, struct_pack(data_source, fields) AS model_key FROM entries"

PREVIOUS_MODEL = f"""
WITH {CATALOG_CTES}
SELECT row_number() OVER w AS sort_pos, entry_pos, data_source, fields, lag(entry_pos) OVER w AS previous_pos,
    lag(data_source) OVER w AS previous_source, lag(fields) OVER w AS previous_fields
FROM entries WINDOW w AS (ORDER BY entry_pos)
"""

ADDED_FIELDS = f"""
SELECT entry_pos, fields, added_fields FROM ({CATALOG_ADDED_FIELDS}) JOIN ({EXPAND_CATALOG}) USING (entry_pos)
"""

WRITE_CACHE_CATALOG = NUMBER_MODELS
