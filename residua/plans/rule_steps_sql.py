"""DuckDB SQL equivalents of the individual rule assignment steps."""

from residua.plans.inputs_sql import ACCOUNTS_CTES, LISTINGS_CTES

_ACCOUNT_COLUMNS = "company_id, account_id, data_source"

SCAN_ACCOUNTS = "SELECT * FROM ad_accounts"

NORMALIZE_ACCOUNTS = (
    f"WITH {ACCOUNTS_CTES} SELECT {_ACCOUNT_COLUMNS}, scope FROM accounts"
)

ACCOUNTS_IN_SCOPE = f"WITH {ACCOUNTS_CTES} SELECT {_ACCOUNT_COLUMNS} FROM accounts SEMI JOIN rules USING (scope)"

ACCOUNTS_ON_RULED_PLATFORMS = f"WITH {ACCOUNTS_CTES} SELECT {_ACCOUNT_COLUMNS} FROM accounts SEMI JOIN rules USING (data_source)"

UNLINKED_ACCOUNTS = f"WITH {ACCOUNTS_CTES} SELECT {_ACCOUNT_COLUMNS} FROM unattached"

MATCH_ACCOUNTS_TO_RULES = (
    f"WITH {ACCOUNTS_CTES} SELECT rule_id, account_id FROM matches"
)

LINK_ACTIONS = f"WITH {ACCOUNTS_CTES} SELECT * FROM actions WHERE kind = 'link'"

RUN_ACTIONS = f"WITH {ACCOUNTS_CTES} SELECT * FROM actions WHERE kind = 'run'"

WRITE_OUTBOX = f"WITH {ACCOUNTS_CTES} SELECT *, (CASE kind WHEN 'link' THEN 1 ELSE 2 END)::BIGINT AS send_order FROM actions"

EXPLODE_ATTACHMENTS = """
SELECT id AS rule_id, platform, scope,
    unnest(CASE WHEN len(attachments) > 0 THEN [a.account_id FOR a IN attachments] ELSE [NULL] END) AS account_id
FROM account_rules
"""

DISTINCT_RULE_LINKS = f"SELECT DISTINCT * FROM ({EXPLODE_ATTACHMENTS})"

UNION_RULE_LINKS = f"WITH {LISTINGS_CTES} {EXPLODE_ATTACHMENTS} UNION ALL BY NAME SELECT * FROM listed_links"

DISTINCT_RULE_SCOPES = (
    "SELECT DISTINCT scope FROM account_rules WHERE scope IS NOT NULL"
)

SORT_RULES = """
SELECT id AS rule_id, platform, scope, row_number() OVER (ORDER BY platform DESC NULLS LAST, id) AS sort_pos
FROM account_rules
"""
