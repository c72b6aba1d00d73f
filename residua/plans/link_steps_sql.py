"""DuckDB SQL equivalents of the individual link monitoring steps."""

from residua.plans.inputs_sql import ARCHIVES_CTES, POLLS_CTES
from residua.plans.links_sql import alerts_sql

SCAN_PAGE_SNAPSHOTS = "SELECT * FROM page_snapshots"

SCAN_LINK_ARCHIVE = (
    f"WITH {ARCHIVES_CTES} SELECT site, NULL::BIGINT AS poll_seq, links FROM archives"
)

URL_SEGMENT = f"WITH {POLLS_CTES} SELECT DISTINCT href, string_split(href, '/')[5] AS product_name FROM shown"

ALERT_DIGEST = f"WITH {POLLS_CTES} {alerts_sql('compared')}"

WRITE_LINK_ARCHIVE = f"""
WITH {POLLS_CTES}
SELECT site, poll_seq, fetched_at, links FROM polls QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY site)
"""
