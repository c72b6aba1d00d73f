"""DuckDB SQL equivalents of the queries over exported request profiles."""

from residua.plans.inputs_sql import (
    CATALOG_CTES,
    CONFIG_JSON_EXPR,
    SHAPE_EXPORTS_CTES,
    FIELD_CLASS_EXPRS,
    TAXONOMY_CTES,
)

EXPORT_MODELS = f"WITH {SHAPE_EXPORTS_CTES} SELECT *, row_number() OVER (ORDER BY data_source, row_id) AS sort_pos FROM exported"

RECOMMEND_FROM_EXPORT = f"""
WITH {SHAPE_EXPORTS_CTES}, {CATALOG_CTES}
SELECT DISTINCT data_source, fields, {CONFIG_JSON_EXPR} FROM exported ANTI JOIN cached USING (data_source, fields)
"""

CACHED_MODELS = f"WITH {SHAPE_EXPORTS_CTES}, {CATALOG_CTES} SELECT * FROM exported SEMI JOIN cached USING (data_source, fields)"

ANALYZE_MODELS = f"""
WITH {SHAPE_EXPORTS_CTES}, {TAXONOMY_CTES}
SELECT exported.*, {FIELD_CLASS_EXPRS}, list_has_all(known_slugs, fields) AS is_valid FROM exported, slugs
"""

_PAYLOAD = """
to_json({'subrequests': [{
    'scope': {'filters': {
        'type': 'group',
        'logical_operator': 'AND',
        'clauses': [{'type': 'taxon_value', 'operator': '=', 'value': 1, 'taxon': 'company_id'}]}},
    'properties': {'data_sources': [data_source]},
    'taxons': fields}]})::VARCHAR
"""

VALIDATION_REQUESTS = f"""
WITH {SHAPE_EXPORTS_CTES}
SELECT data_source, fields, count(*) AS n_rows, {_PAYLOAD} AS payload FROM exported GROUP BY ALL
"""

DISTINCT_DIMENSION_SETS = f"""
SELECT data_source, dimensions, count(*) AS n_rows, count(DISTINCT fields) AS n_models
FROM ({ANALYZE_MODELS}) GROUP BY ALL
"""

DISTINCT_SOURCES = f"""
WITH {SHAPE_EXPORTS_CTES}, {CATALOG_CTES}
SELECT data_source, count(*) AS n_rows, count(DISTINCT fields) AS n_models,
    count(DISTINCT fields) FILTER (hit) AS n_cached_models
FROM exported LEFT JOIN cached USING (data_source, fields) GROUP BY ALL
"""
