"""Extract rules and their attachments from the rule service's stored listing responses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc_nulls_last,
    explode_outer,
    lit,
    max_by,
    posexplode_outer,
    schema_of_variant,
    struct,
    transform,
    when,
)

from residua.functions.fields import field_set
from residua.functions.values import http_succeeded, coalesce_to_empty_array
from residua.operators.documents import with_parsed_document
from residua.operators.joins import with_match_flag
from residua.operators.ordering import with_row_number

RULE_COLUMNS = ["rule_id", "platform", "scope"]

ATTACHMENT_HISTORY_SCHEMA = "rule_id bigint, account_id string, from_listing int, last_listing int, detached_listing int"

RULE_VERSIONS_SCHEMA = (
    "rule_id bigint, listing_no int, response_id bigint, place int, platform string, scope string, "
    "account_ids array<string>"
)

_LISTING_SCHEMA = """
    data array<struct<
        id variant, platform string, scope string, attachments array<struct<account_id string, state string>>>>
"""


def _with_integer_id(rule: Column) -> Column:
    return rule.withField(
        "id", when(schema_of_variant(rule.id) == "BIGINT", rule.id.cast("bigint"))
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse response bodies, adding ``rules`` for valid responses and a ``problem`` code for invalid ones."""
    problem = (
        when(col("http_status").isNull(), "no_reply")
        .when(~http_succeeded(col("http_status")), "http_error")
        .when(col("document").isNull(), "malformed_body")
        .when(col("document.data").isNull(), "no_data_list")
    )
    rules = when(problem.isNull(), transform("document.data", _with_integer_id))
    return (
        with_parsed_document(responses, "body", _LISTING_SCHEMA)
        .withColumns({"problem": problem, "rules": rules})
        .drop("document")
    )


def unusable_responses(pages: DataFrame) -> DataFrame:
    """Return the parsed responses that failed validation, with their raw bodies."""
    return pages.filter(col("problem").isNotNull()).drop("rules")


def clear_valid_response_bodies(pages: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid responses, keeping it on invalid ones for debugging."""
    return pages.withColumn("body", when(col("problem").isNotNull(), col("body")))


def explode_rules(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per rule with an integer ID; ``place`` is its index on the page."""
    return (
        pages.select("*", posexplode_outer("rules").alias("place", "rule"))
        .select("*", "rule.*")
        .dropna(subset="id")
        .drop("body", "problem", "rules", "rule")
    )


def explode_attachments(rules: DataFrame) -> DataFrame:
    """Explode attachments into rule-account links. A rule without any keeps one row with a null ``account_id``."""
    links = rules.withColumnRenamed("id", "rule_id").withColumn(
        "account_id", explode_outer("attachments.account_id")
    )
    return links.drop("attachments")


def union_rule_links(*links: DataFrame) -> DataFrame:
    """Union the links from multiple listings, keeping duplicates."""
    return reduce(DataFrame.unionByName, links)


def distinct_rule_links(links: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate rule-account links, optionally within each combination of ``group_cols``."""
    return links.select(*group_cols, *RULE_COLUMNS, "account_id").distinct()


def listed_links(pages: DataFrame) -> DataFrame:
    """Extract rule-account links from parsed pages, keeping duplicates from overlapping pages."""
    return explode_attachments(explode_rules(pages))


def distinct_rule_scopes(rules: DataFrame) -> DataFrame:
    """Return the distinct scopes (companies) that have a rule."""
    return rules.select("scope").dropna().distinct()


def distinct_rules(links: DataFrame) -> DataFrame:
    """Return the first listing, last listing and distinct account count per rule, platform and scope."""
    return links.groupBy(*RULE_COLUMNS).agg(
        F.min("listing_no").alias("first_listing"),
        F.max("listing_no").alias("last_listing"),
        count_distinct("account_id").alias("n_accounts"),
    )


def sort_rules(rules: DataFrame) -> DataFrame:
    """Add ``sort_pos``, a row number ordered by platform descending, then by rule ID and scope."""
    return with_row_number(
        rules,
        [desc_nulls_last("platform"), "rule_id", asc_nulls_last("scope")],
        "sort_pos",
    )


def merge_attachment_history(
    history: DataFrame, links: DataFrame, listing_no: int
) -> DataFrame:
    """Merge the next listing's links into the attachment history (SCD Type 2).

    An open period is extended if the listing contains its account, and closed if the listing contains
    the rule without that account. It stays open if the rule is missing, e.g. after a failed page request.
    """
    join_keys = ["rule_id", "account_id"]
    is_open = col("detached_listing").isNull()
    is_listed = col("shown")
    current_listing = lit(listing_no)
    attachments = (
        links.select(*join_keys).dropna().distinct().withColumn("shown", lit(True))
    )
    periods = history.filter(is_open).join(attachments, join_keys, "full")
    updated = with_match_flag(periods, links, ["rule_id"], "rule_listed").select(
        *join_keys,
        coalesce("from_listing", current_listing).alias("from_listing"),
        when(is_listed, current_listing)
        .otherwise(col("last_listing"))
        .alias("last_listing"),
        when(is_listed.isNull() & col("rule_listed"), current_listing).alias(
            "detached_listing"
        ),
    )
    return history.filter(~is_open).unionByName(updated)


def rule_versions(pages: DataFrame) -> DataFrame:
    """Return one row per occurrence of a rule in the parsed pages, with its sorted, distinct account IDs."""
    return explode_rules(pages).select(
        col("id").alias("rule_id"),
        "listing_no",
        "response_id",
        "place",
        "platform",
        "scope",
        field_set(coalesce_to_empty_array("attachments.account_id")).alias(
            "account_ids"
        ),
    )


def latest_rule_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each rule, determined by listing, then response, then position on the page."""
    version = struct(*versions.drop("rule_id").columns)
    latest = max_by(version, struct("listing_no", "response_id", "place"))
    return (
        versions.groupBy("rule_id")
        .agg(latest.alias("latest"))
        .select("rule_id", "latest.*")
    )
