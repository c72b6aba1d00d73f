"""Consistency audits for accounts and rules. All ``accounts`` inputs must be normalised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from residua.functions.values import http_succeeded
from residua.operators.assignment import (
    ACCOUNT_KEY,
    TARGET_KEY,
    attachments,
    distinct_accounts,
    rule_targets,
    with_platform_flag,
    with_rule_count,
)
from residua.operators.components import with_component
from residua.operators.joins import join_skewed, lacking, with_match_flag
from residua.scratch import materialize

# For accounts attached to more rules than this, pair generation is split across multiple tasks.
_RULES_PER_TILE = 128


def account_assignment_status(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a status for each distinct account explaining whether it needs to be assigned.

    A single shuffle deduplicates accounts and matches them to attachments for the same company and platform.
    """
    attachments_df = attachments(rules)
    audit_df = (
        accounts.select(*ACCOUNT_KEY, "scope", lit(True).alias("is_listed"))
        .union(
            attachments_df.select(
                lit(None), "account_id", "data_source", "scope", lit(False)
            )
        )
        .groupBy("account_id", *TARGET_KEY)
        .agg(F.max("company_id"), bool_or("is_listed"), ~bool_and("is_listed"))
        .toDF("account_id", *TARGET_KEY, "company_id", "is_listed", "on_like_rule")
        .filter("is_listed")
    )
    audit_df = with_match_flag(
        with_platform_flag(audit_df, rules),
        attachments_df,
        ["account_id"],
        "on_any_rule",
    )
    company_platforms = (
        rule_targets(rules)
        .groupBy("scope")
        .agg(collect_set("data_source").alias("ruled_platforms"))
    )
    audit_df = join_skewed(audit_df, company_platforms, ["scope"], "left")
    has_matching_rule = array_contains("ruled_platforms", col("data_source"))
    status = (
        when(col("account_id").isNull(), "no_account_id")
        .when(audit_df.on_like_rule & has_matching_rule, "attached")
        .when(audit_df.on_any_rule, "attached_elsewhere")
        .when(audit_df.ruled_platforms.isNull(), "company_without_rule")
        .when(~audit_df.platform_has_rule, "platform_without_rule")
        .when(~has_matching_rule, "no_fitting_rule")
        .otherwise("to_assign")
    )
    return audit_df.select(*ACCOUNT_KEY, status.alias("status"))


def stale_attachments(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return attachments whose account is unknown or belongs to another company or platform."""
    attachment_counts = (
        attachments(rules)
        .groupBy("rule_id", "account_id", *TARGET_KEY)
        .agg(count("*").alias("n_listed"))
    )
    stale_df = lacking(attachment_counts, accounts, ["account_id", *TARGET_KEY])
    stale_df = with_match_flag(
        stale_df, accounts, ["account_id", "scope"], "in_company"
    )
    stale_df = with_match_flag(stale_df, accounts, ["account_id"], "is_known")
    reason = when(stale_df.in_company, "other_platform").when(
        stale_df.is_known, "other_company"
    )
    return stale_df.select(
        "rule_id",
        "account_id",
        reason.otherwise("unknown_account").alias("reason"),
        "n_listed",
    )


def reconcile_link_calls(
    calls: DataFrame, listed_links: DataFrame, rules: DataFrame
) -> DataFrame:
    """Reconcile links accepted by the rule service against its later listings and the current rules.

    ``confirmed_at`` is the fetch time of the first listing page to contain the link after its last accepted call.
    """
    link_keys = ["rule_id", "account_id"]
    is_accepted = (
        (col("kind") == "link")
        & col("account_id").isNotNull()
        & http_succeeded(col("http_status"))
    )
    accepted_links = calls.filter(is_accepted).groupBy(*link_keys)
    accepted_links = accepted_links.agg(
        count_distinct("call_id").alias("n_accepted"),
        F.max("called_at").alias("linked_at"),
    )
    listings = materialize(listed_links.select(*link_keys, "fetched_at").distinct())
    confirmations = join_skewed(listings, accepted_links, link_keys).filter(
        col("fetched_at") > col("linked_at")
    )
    audit_df = accepted_links.join(
        confirmations.groupBy(*link_keys).agg(
            F.min("fetched_at").alias("confirmed_at")
        ),
        link_keys,
        "left",
    )
    audit_df = with_match_flag(audit_df, attachments(rules), link_keys, "is_attached")

    latest_listings = listings.groupBy("rule_id").agg(
        F.max("fetched_at").alias("last_listed_at")
    )
    current_rules = rules.select(
        col("id").alias("rule_id"), lit(True).alias("rule_exists")
    )
    audit_df = join_skewed(
        audit_df,
        current_rules.join(latest_listings, "rule_id", "left"),
        ["rule_id"],
        "left",
    )
    status = (
        when(col("rule_exists").isNull(), "rule_gone")
        .when(col("is_attached"), "attached")
        .when(col("confirmed_at").isNotNull(), "detached")
        .when(col("last_listed_at") > col("linked_at"), "not_shown")
        .otherwise("unchecked")
    )
    return audit_df.select(
        *link_keys, "n_accepted", "linked_at", "confirmed_at", status.alias("status")
    )


def rule_coverage(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the fraction of accounts attached to a matching rule, per company and platform."""
    valid_accounts = distinct_accounts(accounts.dropna(subset=ACCOUNT_KEY))
    coverage = (
        with_match_flag(
            valid_accounts,
            attachments(rules),
            ["account_id", *TARGET_KEY],
            "is_covered",
        )
        .groupBy("company_id", *TARGET_KEY)
        .agg(count("*").alias("n_accounts"), count_if("is_covered").alias("n_covered"))
    )
    covered_share = (col("n_covered") / col("n_accounts")).alias("covered_share")
    counts_df = with_rule_count(coverage, rules)
    return counts_df.select(
        "company_id", "data_source", "n_accounts", "n_rules", "n_covered", covered_share
    )


def _shared_account_counts(rule_accounts: DataFrame) -> DataFrame:
    """Count the shared accounts (``n_shared``) of each pair of overlapping rules.

    Only accounts attached to multiple rules enter the self-join, so it pairs only rules that overlap.
    To mitigate skew, each account's rules are hashed into tiles, and each tile pair is a separate join key.
    """
    n_tiles = ceil(count("*") / _RULES_PER_TILE).alias("n_tiles")
    shared_accounts = (
        rule_accounts.groupBy("account_id")
        .agg(count("*").alias("n_rules"), n_tiles)
        .filter(col("n_rules") > 1)
    )
    tiled_df = join_skewed(rule_accounts, shared_accounts, ["account_id"]).select(
        "account_id",
        "rule_id",
        pmod(xxhash64("rule_id"), col("n_tiles")),
        explode(sequence(lit(0), col("n_tiles") - 1)),
    )
    left_df = tiled_df.toDF("account_id", "rule_a", "tile_a", "tile_b")
    right_df = tiled_df.toDF("account_id", "rule_b", "tile_b", "tile_a")
    return (
        left_df.join(right_df.hint("merge"), ["account_id", "tile_a", "tile_b"])
        .filter(col("rule_a") < col("rule_b"))
        .groupBy("rule_a", "rule_b")
        .agg(count("*").alias("n_shared"))
    )


def overlapping_rules(rules: DataFrame) -> DataFrame:
    """Return pairs of rules that share accounts, flagging those with the same company and platform."""
    account_sets = rules.withColumn(
        "accounts", array_distinct(array_compact("attachments.account_id"))
    )
    rule_accounts = account_sets.select(
        col("id").alias("rule_id"), explode("accounts").alias("account_id")
    )
    pairs = _shared_account_counts(rule_accounts)
    for side in "ab":
        rule_details = account_sets.select(
            "id", "scope", "platform", size("accounts").cast("bigint")
        )
        column_names = [
            f"{name}_{side}" for name in ("rule", "scope", "platform", "n_accounts")
        ]
        pairs = join_skewed(pairs, rule_details.toDF(*column_names), [f"rule_{side}"])
    same_target = (
        (pairs.scope_a == pairs.scope_b) & (pairs.platform_a == pairs.platform_b)
    ).eqNullSafe(True)
    count_columns = ["n_shared", "n_accounts_a", "n_accounts_b"]
    return pairs.select(
        "rule_a", "rule_b", *count_columns, same_target.alias("same_target")
    )


def company_account_groups(accounts: DataFrame) -> DataFrame:
    """Group companies into connected components based on shared accounts.

    For each shared account, companies are linked only to the one with the minimum ID, which yields
    the same components as adding an edge between every pair.
    """
    owners = accounts.select("company_id", "account_id").dropna()
    shared_accounts = (
        owners.groupBy("account_id")
        .agg(
            F.min("company_id").alias("first_owner"),
            F.max("company_id").alias("last_owner"),
        )
        .filter(col("first_owner") < col("last_owner"))
    )
    edges = materialize(
        join_skewed(
            owners, shared_accounts.drop("last_owner"), ["account_id"]
        ).distinct()
    )
    companies = accounts.select("company_id").dropna().distinct()
    components = with_component(
        companies, "company_id", edges.select("company_id", "first_owner"), "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    shared_counts = edges.groupBy("company_id").agg(
        count("*").alias("n_shared_accounts")
    )
    return (
        join_skewed(
            components.join(shared_counts, "company_id", "left"),
            group_sizes,
            ["group_id"],
        )
        .fillna({"n_shared_accounts": 0})
        .select("company_id", "group_id", "group_size", "n_shared_accounts")
    )
