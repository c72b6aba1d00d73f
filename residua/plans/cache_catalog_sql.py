"""DuckDB SQL equivalents of the cache catalog audit queries."""

from residua.plans.inputs_sql import CATALOG_CTES, TAXONOMY_CTES

_ADDED_FIELDS = """
    list_sort(list_distinct([f FOR f IN coalesce(fields, []) IF NOT list_contains(coalesce(previous_fields, []), f)]))
"""

DUPLICATE_MODELS = f"""
WITH {CATALOG_CTES}
SELECT entry_pos, model_id, min(entry_pos) OVER (PARTITION BY data_source, fields) AS first_pos
FROM model_entries QUALIFY entry_pos > first_pos
"""

NUMBER_MODELS = f"""
WITH {CATALOG_CTES},
numbers AS (
    SELECT entry_pos, row_number() OVER (ORDER BY entry_pos) AS number
    FROM cache_catalog WHERE source_request IS NOT NULL)
SELECT entries.* REPLACE (number AS model_id) FROM entries LEFT JOIN numbers USING (entry_pos)
"""

CATALOG_ADDED_FIELDS = f"""
WITH {CATALOG_CTES},
lagged AS (
    SELECT entry_pos, fields, lag(entry_pos) OVER w AS previous_pos, lag(data_source) OVER w AS previous_source,
        lag(fields) OVER w AS previous_fields
    FROM entries WINDOW w AS (ORDER BY entry_pos))
SELECT * EXCLUDE (fields), {_ADDED_FIELDS} AS added_fields FROM lagged
"""

CATALOG_SORTED_NEIGHBOURS = f"""
WITH {CATALOG_CTES},
keyed AS (SELECT *, list_append(fields, data_source) AS key FROM model_entries WHERE list_count(fields) = len(fields)),
lagged AS (
    SELECT entry_pos, row_number() OVER w AS sort_pos, lag(entry_pos) OVER w AS previous_pos,
        coalesce(lag(key) OVER w = key, false) AS same_model, fields, lag(fields) OVER w AS previous_fields
    FROM keyed WINDOW w AS (ORDER BY key, entry_pos))
SELECT * EXCLUDE (fields, previous_fields), {_ADDED_FIELDS} AS added_fields FROM lagged
"""

VALIDATE_CACHE_CATALOG = f"""
WITH {CATALOG_CTES}, {TAXONOMY_CTES},
elements AS (SELECT entry_pos, unnest(fields) AS field FROM model_entries),
named AS (SELECT entry_pos, field, count(*) AS n FROM elements WHERE field <> '' GROUP BY ALL),
faults AS (
    SELECT entry_pos, 'repeated_field' AS problem, field FROM named WHERE n > 1
    UNION ALL
    SELECT entry_pos, 'tag_field', field FROM named WHERE regexp_matches(field, '(adgroup|ad|campaign)_tags:')
    UNION ALL
    SELECT entry_pos, 'unknown_field', field FROM named, slugs WHERE NOT list_contains(known_slugs, field)
    UNION ALL
    SELECT entry_pos, 'missing_required', unnest([f FOR f IN ['date', 'account_id'] IF NOT list_contains(fields, f)])
    FROM model_entries)
SELECT entry_pos, problem, list(field ORDER BY field) AS culprits FROM faults GROUP BY ALL
UNION ALL
SELECT DISTINCT entry_pos, 'blank_field', [] FROM elements WHERE coalesce(field, '') = ''
UNION ALL
SELECT entry_pos, 'no_model', [] FROM entries ANTI JOIN model_entries USING (entry_pos)
"""

CONFLICTING_CACHE_SETTINGS = f"""
WITH {CATALOG_CTES}
SELECT min(entry_pos) AS first_pos, data_source, fields, count(*) AS n_entries,
    count(DISTINCT [cache_duration, refresh_interval]) AS n_settings,
    list_sort(list_distinct(list(cache_duration))) AS durations,
    list_sort(list_distinct(list(refresh_interval))) AS refresh_intervals
FROM model_entries GROUP BY ALL HAVING n_settings > 1
"""

SUBSUMED_CACHE_ENTRIES = f"""
WITH {CATALOG_CTES}
SELECT a.entry_pos, b.entry_pos AS wider_pos, (len(b.fields) - len(a.fields))::INT AS n_extra_fields
FROM entry_sets a JOIN entry_sets b
    ON a.data_source = b.data_source AND len(a.fields) < len(b.fields) AND list_has_all(b.fields, a.fields)
QUALIFY row_number() OVER (PARTITION BY a.entry_pos ORDER BY len(b.fields), b.entry_pos) = 1
"""

SIMILAR_CACHE_MODELS = f"""
WITH {CATALOG_CTES},
sets AS (SELECT data_source, fields, min(entry_pos) AS pos FROM entry_sets GROUP BY ALL),
pairs AS (
    SELECT a.pos AS pos_a, b.pos AS pos_b, a.data_source, len(list_intersect(a.fields, b.fields)) AS n_common,
        len(a.fields) + len(b.fields) - n_common AS n_either
    FROM sets a JOIN sets b ON a.data_source = b.data_source AND a.pos < b.pos)
SELECT pos_a, pos_b, data_source, n_common / n_either AS similarity FROM pairs WHERE 5 * n_common >= 4 * n_either
"""

CACHE_MODEL_FAMILIES = f"""
WITH RECURSIVE {CATALOG_CTES},
sets AS (SELECT data_source, fields, min(entry_pos) AS pos FROM entry_sets GROUP BY ALL),
edits AS (
    SELECT a.pos AS here, b.pos AS there FROM sets a JOIN sets b
        ON a.data_source = b.data_source AND len(a.fields) + 1 = len(b.fields) AND list_has_all(b.fields, a.fields)),
edges AS (SELECT here, there FROM edits UNION ALL SELECT there, here FROM edits),
reach AS (SELECT pos AS origin, pos FROM sets UNION SELECT origin, there FROM reach JOIN edges ON here = pos),
members AS (
    SELECT entry_pos, fields, family_pos
    FROM entry_sets JOIN sets USING (data_source, fields)
    JOIN (SELECT pos, min(origin) AS family_pos FROM reach GROUP BY pos) USING (pos)),
families AS (
    SELECT family_pos, count(*) AS family_size, len(list_distinct(flatten(list(fields)))) AS n_family_fields
    FROM members GROUP BY family_pos)
SELECT entry_pos, families.* FROM members JOIN families USING (family_pos)
"""
