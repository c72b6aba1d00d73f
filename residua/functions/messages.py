"""Payloads for external systems: cache records, validation requests, API calls and alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    transform,
)

from residua.functions.markup import escape_html
from residua.policy import ACTIVE_STATE


def _build_struct(**fields: Column | str | int) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def cache_record(data_source: Column, fields: Column) -> Column:
    """Build the JSON record that tells the caching tool to cache a model."""
    return to_json(
        _build_struct(
            source_request=_build_struct(data_source=data_source, fields=fields)
        )
    )


def validation_payload(
    data_source: Column, fields: Column, company_id: int = 1
) -> Column:
    """Build the JSON request that the platform uses to validate a model against one company."""
    company_filter = _build_struct(
        type="taxon_value", operator="=", value=company_id, taxon="company_id"
    )
    subrequest = _build_struct(
        scope=_build_struct(
            filters=_build_struct(
                type="group", logical_operator="AND", clauses=array(company_filter)
            )
        ),
        properties=_build_struct(data_sources=array(data_source)),
        taxons=fields,
    )
    return to_json(_build_struct(subrequests=array(subrequest)))


def rule_path(rule_id: Column, endpoint: str) -> Column:
    """Build the rule service API path for a rule's ``links`` or ``run`` endpoint."""
    return concat(lit("/api/"), rule_id.cast("string"), lit(f"/{endpoint}"))


def link_payload(account_id: Column) -> Column:
    """Build the JSON request body that attaches an account to a rule."""
    return to_json(_build_struct(account_id=account_id, state=ACTIVE_STATE))


def alert_html(links: Column) -> Column:
    """Render the HTML body of an alert, with one anchor per link."""

    def render_anchor(link: Column) -> Column:
        return format_string('<a href="%1$s">%1$s</a>', escape_html(link))

    anchors = array_join(transform(links, render_anchor), "<br>")
    return format_string("<html><body><p>Links:<br>%s</p></body></html>", anchors)


def action_id(*parts: Column) -> Column:
    """Hash ``parts`` into a deterministic idempotency key, used to detect duplicate actions."""
    return sha2(to_json(array(*(part.cast("string") for part in parts))), 256)


def set_digest(column: Column | str) -> Column:
    """Aggregate a set of distinct strings into an order-independent digest without collecting them."""
    hash_parts = (
        conv(substring(sha2(column, 256), start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    )
    return concat_ws(":", *map(bit_xor, hash_parts))
