"""Explicit schemas for all input tables. Readers never use schema inference."""

REQUEST_LOG_SCHEMA = "request_id bigint, company_id bigint, created_at timestamp_ntz, loaded_at timestamp_ntz, info string"

TYPED_REQUESTS_SCHEMA = (
    "request_id bigint, company_id bigint, created_at timestamp_ntz, loaded_at timestamp_ntz, status string, "
    "system string, sources array<string>, base array<string>, extra array<string>, comparison array<string>, "
    "elapsed_ms double, day date"
)

SHAPE_EXPORTS_SCHEMA = "row_id bigint, data_source string, all_fields string"

CACHE_CATALOG_SCHEMA = (
    "entry_pos bigint, cache_duration bigint, refresh_interval bigint, "
    "source_request struct<_id bigint, data_source string, fields array<string>>"
)

CACHE_CONFIG_SCHEMA = "source_request struct<data_source string, fields array<string>>"

FIELD_TAXONOMY_SCHEMA = "slug string, field_type string"

LATENCY_LINES_SCHEMA = "file_id bigint, line_no int, line_text string"

AD_ACCOUNTS_SCHEMA = (
    "company_id bigint, account_id string, platform string, loaded_at timestamp_ntz"
)

ACCOUNT_RULES_SCHEMA = "id bigint, platform string, scope string, attachments array<struct<account_id string, state string>>"

RULE_RESPONSES_SCHEMA = "response_id bigint, listing_no int, fetched_at timestamp_ntz, http_status int, body string"

RULE_CALLS_SCHEMA = "call_id bigint, called_at timestamp_ntz, rule_id bigint, kind string, account_id string, http_status int"

PAGE_SNAPSHOTS_SCHEMA = "site string, poll_seq bigint, fetched_at timestamp_ntz, stored_at timestamp_ntz, http_status int, html string"

LINK_ARCHIVES_SCHEMA = "site string, archive_text string"

TABLE_SCHEMAS = {
    "request_log": REQUEST_LOG_SCHEMA,
    "shape_exports": SHAPE_EXPORTS_SCHEMA,
    "cache_catalog": CACHE_CATALOG_SCHEMA,
    "field_taxonomy": FIELD_TAXONOMY_SCHEMA,
    "latency_lines": LATENCY_LINES_SCHEMA,
    "ad_accounts": AD_ACCOUNTS_SCHEMA,
    "account_rules": ACCOUNT_RULES_SCHEMA,
    "rule_responses": RULE_RESPONSES_SCHEMA,
    "rule_calls": RULE_CALLS_SCHEMA,
    "page_snapshots": PAGE_SNAPSHOTS_SCHEMA,
    "link_archives": LINK_ARCHIVES_SCHEMA,
}
