"""DuckDB SQL equivalents of the account and rule queries."""

from residua.plans.inputs_sql import ACCOUNTS_CTES, LISTINGS_CTES

_RULE_MATCH_CONDITION = "r.scope = a.scope AND r.data_source = a.data_source"

ASSIGN_ACCOUNTS = f"WITH {ACCOUNTS_CTES} SELECT * FROM actions"

MISSING_ACCOUNTS = f"""
WITH {ACCOUNTS_CTES}
SELECT company_id, account_id, data_source, (SELECT count(*) FROM rules r WHERE {_RULE_MATCH_CONDITION}) AS n_rules FROM missing a
"""

ASSIGNMENT_SUMMARY = f"""
WITH {ACCOUNTS_CTES},
totals AS (SELECT (SELECT count(*) FROM missing) AS n_missing, (SELECT count(*) FROM matches) AS n_matches)
SELECT *,
    CASE WHEN n_missing = 0 THEN 'nothing_missing'
         WHEN n_matches = 0 THEN 'nothing_matched'
         ELSE 'assign' END AS outcome
FROM totals
"""

APPLY_LINK_ACTIONS = f"""
WITH {ACCOUNTS_CTES}
SELECT rule_id, generate_subscripts(attachments, 1) AS slot_no, unnest(attachments, recursive := true), false AS is_new
FROM rules
UNION ALL
SELECT rule_id, coalesce(len(attachments), 0) + row_number() OVER (PARTITION BY rule_id ORDER BY account_id),
    account_id, 'A', true
FROM matches JOIN rules USING (rule_id)
"""

RESUME_RULE_CALLS = f"""
WITH {ACCOUNTS_CTES},
sent AS (
    SELECT *, coalesce(http_status < 400, false) AS ok, row_number() OVER (ORDER BY called_at, call_id) AS turn
    FROM (SELECT DISTINCT * FROM rule_calls) SEMI JOIN rules USING (rule_id)
    WHERE kind = 'run' OR (kind = 'link' AND account_id IS NOT NULL)),
owed_links AS (
    SELECT kind, rule_id, account_id, count(*) AS n_failed, max(called_at) AS last_failed_at
    FROM sent ANTI JOIN attached USING (account_id) WHERE kind = 'link' GROUP BY ALL HAVING NOT bool_or(ok)),
owed_runs AS (
    SELECT rule_id FROM owed_links
    UNION
    SELECT rule_id FROM sent l WHERE kind = 'link' AND ok AND NOT EXISTS (
        SELECT 1 FROM sent r WHERE r.rule_id = l.rule_id AND r.kind = 'run' AND r.ok AND r.turn > l.turn))
SELECT * FROM owed_links
UNION ALL
SELECT 'run', rule_id, NULL, count(call_id), max(called_at)
FROM owed_runs LEFT JOIN (SELECT * FROM sent WHERE kind = 'run' AND NOT ok) USING (rule_id) GROUP BY rule_id
"""

ACCOUNT_ASSIGNMENT_STATUS = f"""
WITH {ACCOUNTS_CTES}
SELECT DISTINCT company_id, account_id, data_source,
    CASE WHEN account_id IS NULL THEN 'no_account_id'
         WHEN EXISTS (SELECT 1 FROM attached r WHERE r.account_id = a.account_id AND {_RULE_MATCH_CONDITION}) THEN 'attached'
         WHEN EXISTS (SELECT 1 FROM attached r WHERE r.account_id = a.account_id) THEN 'attached_elsewhere'
         WHEN NOT EXISTS (SELECT 1 FROM rules r WHERE r.scope = a.scope) THEN 'company_without_rule'
         WHEN NOT EXISTS (SELECT 1 FROM rules r WHERE r.data_source = a.data_source) THEN 'platform_without_rule'
         WHEN NOT EXISTS (SELECT 1 FROM rules r WHERE {_RULE_MATCH_CONDITION}) THEN 'no_fitting_rule'
         ELSE 'to_assign' END AS status
FROM accounts a
"""

STALE_ATTACHMENTS = f"""
WITH {ACCOUNTS_CTES}
SELECT rule_id, account_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = r.account_id) THEN 'unknown_account'
         WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = r.account_id AND a.scope = r.scope)
             THEN 'other_company'
         ELSE 'other_platform' END AS reason,
    n_listed
FROM (SELECT *, count(*) AS n_listed FROM attached GROUP BY ALL) r
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = r.account_id AND {_RULE_MATCH_CONDITION})
"""

RULE_COVERAGE = f"""
WITH {ACCOUNTS_CTES}
SELECT company_id, a.data_source, count(DISTINCT a.account_id) AS n_accounts, count(DISTINCT r.rule_id) AS n_rules,
    count(DISTINCT t.account_id) AS n_covered, n_covered / n_accounts AS covered_share
FROM accounts a LEFT JOIN rules r ON {_RULE_MATCH_CONDITION}
LEFT JOIN attached t ON t.rule_id = r.rule_id AND t.account_id = a.account_id
WHERE company_id IS NOT NULL AND a.account_id IS NOT NULL AND a.data_source IS NOT NULL
GROUP BY company_id, a.data_source
"""

OVERLAPPING_RULES = f"""
WITH {ACCOUNTS_CTES},
members AS (SELECT *, count(*) OVER (PARTITION BY rule_id) AS n FROM (SELECT DISTINCT * FROM attached))
SELECT a.rule_id AS rule_a, r.rule_id AS rule_b, count(*) AS n_shared, a.n AS n_accounts_a, r.n AS n_accounts_b,
    coalesce({_RULE_MATCH_CONDITION}, false) AS same_target
FROM members a JOIN members r ON a.account_id = r.account_id AND a.rule_id < r.rule_id GROUP BY ALL
"""

COMPANY_ACCOUNT_GROUPS = """
WITH RECURSIVE owners AS (SELECT DISTINCT company_id, account_id FROM ad_accounts WHERE company_id IS NOT NULL),
edges AS (
    SELECT a.company_id, b.company_id AS partner, account_id
    FROM owners a JOIN owners b USING (account_id) WHERE a.company_id <> b.company_id),
reach AS (
    SELECT company_id AS origin, company_id FROM owners
    UNION
    SELECT origin, partner FROM reach JOIN edges USING (company_id) WHERE partner > origin),
grouped AS (SELECT company_id, min(origin) AS group_id FROM reach GROUP BY company_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(DISTINCT account_id) FROM edges e WHERE e.company_id = g.company_id) AS n_shared_accounts
FROM grouped g
"""

LOAD_RULE_LINKS = f"WITH {LISTINGS_CTES} SELECT DISTINCT * FROM listed_links"

DISTINCT_RULES = f"""
WITH {LISTINGS_CTES}
SELECT rule_id, platform, scope, min(listing_no) AS first_listing, max(listing_no) AS last_listing,
    count(DISTINCT account_id) AS n_accounts,
    row_number() OVER (ORDER BY platform DESC NULLS LAST, rule_id, scope NULLS LAST) AS sort_pos
FROM listed_links GROUP BY rule_id, platform, scope
"""

ATTACHMENT_HISTORY = f"""
WITH {LISTINGS_CTES},
appearances AS (
    SELECT *, row_number() OVER w AS turn, lead(listing_no) OVER w AS next_listing
    FROM (SELECT DISTINCT rule_id, listing_no FROM listed) WINDOW w AS (PARTITION BY rule_id ORDER BY listing_no)),
runs AS (
    SELECT *, turn - row_number() OVER (PARTITION BY rule_id, account_id ORDER BY listing_no) AS run
    FROM (SELECT DISTINCT rule_id, account_id, listing_no FROM listed_links WHERE account_id IS NOT NULL)
    JOIN appearances USING (rule_id, listing_no))
SELECT rule_id, account_id, min(listing_no) AS from_listing, max(listing_no) AS last_listing,
    arg_max_null(next_listing, listing_no) AS detached_listing
FROM runs GROUP BY rule_id, account_id, run
"""

STREAM_ACCOUNT_ASSIGNMENT = f"""
WITH {ACCOUNTS_CTES}
SELECT rule_id, account_id, '/api/' || rule_id || '/links' AS path, first_loaded_at FROM matches
"""

STREAM_RULE_TABLE = f"""
WITH {LISTINGS_CTES}
SELECT rule_id, listing_no, platform, scope, list_sort(list_distinct(account_ids)) AS account_ids FROM listed
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY listing_no DESC, response_id DESC, place DESC) = 1
"""

RECONCILE_LINK_CALLS = f"""
WITH {ACCOUNTS_CTES}, {LISTINGS_CTES},
accepted AS (
    SELECT rule_id, account_id, count(DISTINCT call_id) AS n_accepted, max(called_at) AS linked_at
    FROM rule_calls WHERE kind = 'link' AND account_id IS NOT NULL AND http_status < 400 GROUP BY ALL),
followed AS (
    SELECT a.*, count(l.rule_id) AS n_later,
        min(fetched_at) FILTER (list_contains(account_ids, account_id)) AS confirmed_at
    FROM accepted a LEFT JOIN listed l ON l.rule_id = a.rule_id AND fetched_at > linked_at GROUP BY ALL)
SELECT * EXCLUDE (n_later),
    CASE WHEN rule_id NOT IN (SELECT rule_id FROM rules) THEN 'rule_gone'
         WHEN EXISTS (FROM attached t WHERE t.rule_id = f.rule_id AND t.account_id = f.account_id) THEN 'attached'
         WHEN confirmed_at IS NOT NULL THEN 'detached'
         WHEN n_later > 0 THEN 'not_shown'
         ELSE 'unchecked' END AS status
FROM followed f
"""
