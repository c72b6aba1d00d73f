"""DuckDB SQL equivalents of the product link queries."""

from residua.plans.inputs_sql import ARCHIVES_CTES, POLLS_CTES

_NEW_LINKS_EXPR = (
    "[l FOR l IN links IF NOT list_contains(previous_links, l)] AS new_links"
)

_ACCEPTED_POLLS_CTES = f"""{POLLS_CTES},
accepted AS (
    SELECT * FROM polls
    QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY site ORDER BY stored_at, poll_seq)),
watched AS (
    SELECT *, lag(poll_seq) OVER in_site AS previous_seq, lag(links) OVER in_site AS previous_links
    FROM accepted WINDOW in_site AS (PARTITION BY site ORDER BY poll_seq))
"""


def alerts_sql(polls_cte: str) -> str:
    """Build the alerts query over ``polls_cte``, which must have ``links`` and ``previous_links`` columns."""
    escaped = """replace(replace(replace(replace(l, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')"""
    return f"""
        SELECT sha256(to_json(['alert', site, poll_seq::VARCHAR])::VARCHAR) AS action_id, site, poll_seq, new_links,
            'Eshop ALERT' AS subject,
            '<html><body><p>Links:<br>'
                || array_to_string(['<a href="' || {escaped} || '">' || {escaped} || '</a>' FOR l IN new_links], '<br>')
                || '</p></body></html>' AS html
        FROM (SELECT site, poll_seq, {_NEW_LINKS_EXPR} FROM {polls_cte}) WHERE len(new_links) > 0
    """


EXTRACT_LINKS = f"""
WITH {POLLS_CTES}
SELECT site, poll_seq, link_no, href, string_split(href, '/')[5] AS product_name FROM shown
"""

NEW_LINKS = f"""
WITH {POLLS_CTES}
SELECT site, poll_seq, link_no, href, previous_seq FROM shown WHERE NOT list_contains(previous_links, href)
"""

SEED_LINK_STATE = f"WITH {POLLS_CTES} SELECT site, poll_seq, fetched_at, links FROM compared WHERE previous_seq IS NULL"

IMPORT_LINK_ARCHIVES = (
    f"WITH {ARCHIVES_CTES} SELECT *, len(links) AS n_links FROM archives"
)

REFRESH_LINK_ARCHIVE = f"""
WITH {POLLS_CTES}, {ARCHIVES_CTES},
latest AS (SELECT * FROM polls QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY site))
SELECT site, poll_seq, coalesce(latest.links, archives.links) AS links,
    CASE WHEN latest.site IS NULL THEN 'kept' WHEN archives.site IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM latest FULL JOIN archives USING (site)
"""

LINK_ALERTS = f"""
WITH {POLLS_CTES}, {ARCHIVES_CTES},
from_archive AS (
    SELECT site, poll_seq, compared.links, coalesce(previous_links, archives.links) AS previous_links
    FROM compared LEFT JOIN archives USING (site))
{alerts_sql("from_archive")}
"""

COMPACT_POLL_HISTORY = f"""
WITH {POLLS_CTES},
numbered AS (
    SELECT *, count_if(links IS DISTINCT FROM previous_links) OVER (PARTITION BY site ORDER BY poll_seq) AS stretch
    FROM compared)
SELECT site, min(poll_seq) AS first_seq, max(poll_seq) AS last_seq, count(*) AS n_polls,
    min_by(fetched_at, poll_seq) AS first_fetched_at, max_by(fetched_at, poll_seq) AS last_fetched_at, links
FROM numbered GROUP BY site, stretch, links
"""

CLASSIFY_NEW_LINKS = f"""
WITH {POLLS_CTES},
sightings AS (
    SELECT *, lag(poll_seq) OVER (PARTITION BY site, href ORDER BY poll_seq) AS last_seen_seq
    FROM (SELECT DISTINCT site, poll_seq, previous_seq, href FROM shown))
SELECT site, poll_seq, href,
    CASE WHEN last_seen_seq IS NULL THEN 'first_seen'
         WHEN EXISTS (
             SELECT 1 FROM polls p
             WHERE p.site = s.site AND p.poll_seq > s.last_seen_seq AND p.poll_seq < s.poll_seq AND len(p.links) > 0)
             THEN 'returned'
         ELSE 'after_outage' END AS cause,
    last_seen_seq
FROM sightings s WHERE previous_seq IS NOT NULL AND last_seen_seq IS DISTINCT FROM previous_seq
"""

LINK_LIFETIMES = f"""
WITH {POLLS_CTES},
filled AS (
    SELECT *, row_number() OVER w AS turn, lead(fetched_at) OVER w AS next_fetched_at
    FROM polls WHERE len(links) > 0 WINDOW w AS (PARTITION BY site ORDER BY poll_seq)),
runs AS (
    SELECT *, turn - row_number() OVER (PARTITION BY site, href ORDER BY turn) AS run
    FROM (SELECT * EXCLUDE (links), unnest(list_distinct(links)) AS href FROM filled))
SELECT site, href, min(poll_seq) AS first_seq, max(poll_seq) AS last_seq, count(*) AS n_polls,
    arg_min(fetched_at, turn) AS first_seen_at, arg_max(fetched_at, turn) AS last_seen_at,
    arg_max_null(next_fetched_at, turn) AS gone_at
FROM runs GROUP BY site, href, run
"""

SITE_OUTAGES = f"""
WITH {POLLS_CTES},
turns AS (
    SELECT *, row_number() OVER w AS turn, lead(fetched_at) OVER w AS next_fetched_at
    FROM polls WINDOW w AS (PARTITION BY site ORDER BY poll_seq)),
runs AS (SELECT *, turn - row_number() OVER (PARTITION BY site ORDER BY turn) AS run FROM turns WHERE len(links) = 0)
SELECT site, min(poll_seq) AS first_seq, max(poll_seq) AS last_seq, count(*) AS n_polls,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_http_errors,
    arg_min(fetched_at, turn) AS started_at, arg_max_null(next_fetched_at, turn) AS recovered_at
FROM runs GROUP BY site, run
"""

SITE_DAILY_ACTIVITY = f"""
WITH {POLLS_CTES},
changes AS (
    SELECT site, fetched_at::DATE AS day, links,
        len([l FOR l IN list_distinct(links) IF NOT list_contains(previous_links, l)]) AS gained,
        len([l FOR l IN list_distinct(coalesce(previous_links, [])) IF NOT list_contains(links, l)]) AS lost
    FROM compared)
SELECT site, day, count(*) AS n_polls, sum(gained)::BIGINT AS n_added, sum(lost)::BIGINT AS n_removed,
    count(*) FILTER (gained > 0) AS n_alerts, len(list_distinct(flatten(list(links)))) AS n_distinct_links
FROM changes GROUP BY ALL
"""

PRODUCT_SPREAD = f"""
WITH {POLLS_CTES},
listings AS (
    SELECT string_split(href, '/')[5] AS product_name, site, min(fetched_at) AS listed_at FROM shown GROUP BY ALL)
SELECT product_name, count(*) AS n_sites, first(site ORDER BY listed_at, site) AS first_site,
    min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at
FROM listings WHERE product_name <> '' GROUP BY ALL
"""

STREAM_NEW_LINKS = f"""
WITH {_ACCEPTED_POLLS_CTES}
SELECT site, poll_seq, previous_seq, len(links) AS n_links, {_NEW_LINKS_EXPR} FROM watched
"""

STREAM_ALERTS = f"""
WITH {_ACCEPTED_POLLS_CTES}
SELECT action_id, site, poll_seq, len(new_links) AS n_new, subject, html FROM ({alerts_sql("watched")})
"""

STREAM_WATCH_FROM_ARCHIVE = f"""
WITH {_ACCEPTED_POLLS_CTES}, {ARCHIVES_CTES},
continued AS (
    SELECT site, poll_seq, w.links, coalesce(previous_links, a.links) AS previous_links
    FROM watched w LEFT JOIN archives a USING (site)),
states AS (SELECT site, poll_seq, links FROM accepted UNION ALL SELECT site, NULL, links FROM archives)
SELECT 'alert' AS kind, site, poll_seq, new_links AS links FROM ({alerts_sql("continued")})
UNION ALL
SELECT 'archive', * FROM states QUALIFY row_number() OVER (PARTITION BY site ORDER BY poll_seq DESC NULLS LAST) = 1
"""

STREAM_FIRST_SEEN_LINKS = f"""
WITH {POLLS_CTES}
SELECT site, href, poll_seq, fetched_at, rank() OVER (PARTITION BY site ORDER BY stored_at, poll_seq) = 1 AS is_baseline
FROM shown QUALIFY row_number() OVER (PARTITION BY site, href ORDER BY stored_at, poll_seq) = 1
"""
