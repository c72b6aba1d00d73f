"""Find accounts that are not attached to any rule and match them to the applicable rules.

One company may own a large share of all accounts, so the joins here allow skewed partitions to be split,
and broadcasting is left to Spark's size estimates.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from residua.functions.messages import action_id, link_payload, rule_path, set_digest
from residua.functions.values import (
    http_succeeded,
    build_isin_sql,
    coalesce_to_empty_array,
)
from residua.operators.joins import (
    join_skewed,
    lacking,
    collect_if_small,
    matching,
    with_match_flag,
)
from residua.operators.listings import distinct_rule_scopes, explode_attachments
from residua.operators.ordering import with_row_number_within
from residua.policy import ACTIVE_STATE, PLATFORM_ALIASES
from residua.scratch import materialize

ACCOUNT_KEY = ["company_id", "account_id", "data_source"]

# Join key for matching accounts to rules.
TARGET_KEY = ["scope", "data_source"]

# The format of a company id cast to a string. A scope in any other format cannot match a company.
_INTEGER_PATTERN = re.compile("0|-?[1-9][0-9]{0,18}")


def normalize_accounts(
    accounts: DataFrame, aliases: Sequence[tuple[str, str]] = PLATFORM_ALIASES
) -> DataFrame:
    """Replace ``platform`` with its current name as ``data_source``, and add the company id as ``scope``."""
    platform = col("platform")
    data_source = coalesce(
        *(when(platform == old, new) for old, new in aliases), platform
    )
    normalized = accounts.withColumns(
        {"data_source": data_source, "scope": col("company_id").cast("string")}
    )
    return normalized.drop("platform")


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate normalised accounts by company, account id and platform."""
    return accounts.select(*ACCOUNT_KEY, "scope").distinct()


def rule_targets(rules: DataFrame) -> DataFrame:
    """Return each rule's id with the company and platform it applies to."""
    return rules.select(
        col("id").alias("rule_id"), "scope", col("platform").alias("data_source")
    )


def count_rules_per_target(rules: DataFrame) -> DataFrame:
    """Count the rules per company and platform as ``n_rules``."""
    return rule_targets(rules).groupBy(*TARGET_KEY).agg(count("*").alias("n_rules"))


def attachments(rules: DataFrame) -> DataFrame:
    """Return one row per attachment with a non-null account id, in any state, with its rule's target."""
    return (
        explode_attachments(rules)
        .withColumnRenamed("platform", "data_source")
        .dropna(subset="account_id")
    )


def accounts_in_scope(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter normalised accounts to companies that have a rule, using predicate pushdown if there are few."""
    if (scopes := collect_if_small(distinct_rule_scopes(rules))) is None:
        return matching(accounts, distinct_rule_scopes(rules), ["scope"])
    scope_ids = [
        int(scope) for (scope,) in scopes if _INTEGER_PATTERN.fullmatch(scope or "")
    ]
    company_ids = [
        f"{scope_id}L" for scope_id in sorted(scope_ids) if -(2**63) <= scope_id < 2**63
    ]
    return accounts.filter(
        f"company_id IN ({', '.join(company_ids)})" if company_ids else "false"
    )


def with_platform_flag(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``platform_has_rule`` using an IN list, or a join if there are too many platforms to collect."""
    platforms = rule_targets(rules).select("data_source").dropna().distinct()
    if (rows := collect_if_small(platforms)) is None:
        return with_match_flag(
            accounts, platforms, ["data_source"], "platform_has_rule"
        )
    return accounts.withColumn(
        "platform_has_rule",
        expr(build_isin_sql("data_source", [name for (name,) in rows])),
    )


def accounts_on_ruled_platforms(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter normalised accounts to platforms for which any company has a rule."""
    return (
        with_platform_flag(accounts, rules)
        .filter("platform_has_rule")
        .drop("platform_has_rule")
    )


def unlinked_accounts(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return accounts with a non-null id that are not attached to a rule of any company or platform."""
    return lacking(
        accounts.dropna(subset="account_id"), attachments(rules), ["account_id"]
    )


def missing_accounts(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct unattached accounts whose company and platform each have at least one rule."""
    unlinked = unlinked_accounts(accounts_on_ruled_platforms(accounts, rules), rules)
    return distinct_accounts(accounts_in_scope(unlinked, rules))


def with_rule_count(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``n_rules``, the number of rules that match each account."""
    joined = join_skewed(accounts, count_rules_per_target(rules), TARGET_KEY, "left")
    return joined.fillna({"n_rules": 0}).select(*accounts.columns, "n_rules")


def match_accounts_to_rules(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per normalised account and matching ``rule_id``."""
    return join_skewed(accounts, rule_targets(rules), TARGET_KEY)


def assignment_summary(missing: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row with the counts of missing accounts and rule matches, and the assignment ``outcome``."""
    totals = with_rule_count(missing, rules).agg(
        count("*").alias("n_missing"),
        coalesce(F.sum("n_rules"), lit(0)).alias("n_matches"),
    )
    outcome = when(totals.n_missing == 0, "nothing_missing").when(
        totals.n_matches == 0, "nothing_matched"
    )
    return totals.withColumn("outcome", outcome.otherwise("assign"))


def _action_columns(
    kind: str, endpoint: str, subject: Column, **details: Column
) -> list[Column]:
    rule_id = col("rule_id")
    types = {"account_id": "string", "payload": "string", "n_links": "bigint"}
    account_id, payload, n_links = (
        lit(details.get(name)).cast(types[name]).alias(name) for name in types
    )
    id_columns = action_id(lit(kind), rule_id, subject).alias("action_id"), lit(
        kind
    ).alias("kind")
    return [
        *id_columns,
        rule_id,
        account_id,
        rule_path(rule_id, endpoint).alias("path"),
        payload,
        n_links,
    ]


def build_link_actions(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the actions that attach each matched account to its rule."""
    account_id = col("account_id")
    columns = _action_columns(
        "link",
        "links",
        account_id,
        account_id=account_id,
        payload=link_payload(account_id),
    )
    return matches.select(*columns, *extra_columns)


def build_run_actions(matches: DataFrame) -> DataFrame:
    """Build one rerun action per rule from distinct matches. The action id depends on the set of new accounts."""
    per_rule = matches.groupBy("rule_id").agg(
        count("account_id").alias("n"), set_digest("account_id").alias("digest")
    )
    return per_rule.select(
        *_action_columns("run", "run", col("digest"), n_links=col("n"))
    )


def build_rule_actions(matches: DataFrame) -> DataFrame:
    """Build the link and run actions for distinct matches."""
    return build_link_actions(matches).unionByName(build_run_actions(matches))


def find_new_matches(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct pairs of a rule and a matching unattached account."""
    unlinked = unlinked_accounts(distinct_accounts(accounts), rules)
    return match_accounts_to_rules(unlinked, rules).select("rule_id", "account_id")


def apply_link_actions(rules: DataFrame, matches: DataFrame) -> DataFrame:
    """Append matched accounts to each rule's ``attachments`` in sorted order, skipping those already present."""
    ids_by_rule = matches.groupBy(col("rule_id").alias("id")).agg(
        collect_list("account_id").alias("gained")
    )
    new_ids = sort_array(
        array_except(
            coalesce_to_empty_array("gained"),
            coalesce_to_empty_array("attachments.account_id"),
        )
    )
    appended = transform(
        new_ids,
        lambda new_id: struct(
            new_id.alias("account_id"), lit(ACTIVE_STATE).alias("state")
        ),
    )
    updated = when(
        col("gained").isNotNull(),
        concat(coalesce_to_empty_array("attachments"), appended),
    )
    return (
        rules.join(ids_by_rule, "id", "left")
        .withColumn("attachments", coalesce(updated, "attachments"))
        .drop("gained")
    )


def attachment_positions(rules: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per attachment after appending the ``find_new_matches`` results, which are flagged ``is_new``.

    Row numbers are assigned using range partitions, so one rule's accounts are spread over many tasks.
    """
    existing = rules.select(
        col("id").alias("rule_id"),
        posexplode("attachments").alias("index", "attachment"),
    )
    existing = existing.select(
        "rule_id", "index", "attachment.*", lit(False).alias("is_new")
    )
    appended = matches.select(
        "rule_id", lit(None), "account_id", lit(ACTIVE_STATE), lit(True)
    )
    numbered = with_row_number_within(
        existing.union(appended),
        "rule_id",
        ["is_new", "index", "account_id"],
        "slot_no",
    )
    return numbered.select("rule_id", "slot_no", "account_id", "state", "is_new")


def find_pending_rule_calls(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the link and run calls left pending by interrupted assignment runs, with their failure counts.

    A link is pending if every attempt failed and its account is still unattached. A run is pending if
    the rule has a pending link, or if no successful run followed its last successful link.

    Run rows also have ``n_links``, the rule's pending link count, and ``occasion``, which distinguishes runs
    of the same rule: a digest of the accounts awaiting the run. If some of those are already linked, the digest
    is followed by the id of the last successful run, since an account can be linked more than once.
    """
    is_link = col("kind") == "link"
    is_run = col("kind") == "run"
    succeeded = http_succeeded(col("http_status"))
    attempts = (
        calls.filter(is_run | (is_link & col("account_id").isNotNull()))
        .distinct()
        .groupBy(
            "kind", "rule_id", when(is_link, col("account_id")).alias("account_id")
        )
        .agg(
            count_if(~succeeded).alias("n_failed"),
            F.max(when(~succeeded, col("called_at"))).alias("last_failed_at"),
            F.max(when(succeeded, struct("called_at", "call_id"))).alias(
                "last_success"
            ),
        )
    )
    attempts = with_match_flag(
        attempts, attachments(rules), ["account_id"], "is_attached"
    )
    attempts = materialize(matching(attempts, rule_targets(rules), ["rule_id"]))

    last_runs = attempts.filter(is_run).select(
        "rule_id", struct("n_failed", "last_failed_at", "last_success")
    )
    links = join_skewed(
        attempts.filter(is_link), last_runs.toDF("rule_id", "run"), ["rule_id"], "left"
    )
    last_link_success = col("last_success")
    last_run_success = col("run.last_success")
    is_pending = last_link_success.isNull() & ~col("is_attached")
    needs_run = coalesce(
        last_link_success > last_run_success, last_link_success.isNotNull()
    )
    runs = (
        links.filter(is_pending | needs_run)
        .groupBy("rule_id")
        .agg(
            lit("run").alias("kind"),
            coalesce(F.max("run.n_failed"), lit(0)).alias("n_failed"),
            F.max("run.last_failed_at").alias("last_failed_at"),
            count_if(is_pending).alias("n_links"),
            concat_ws(
                ":",
                set_digest("account_id"),
                F.max(when(needs_run, last_run_success.call_id)),
            ).alias("occasion"),
        )
    )
    links = attempts.filter(is_link & is_pending).select(
        "kind", "rule_id", "account_id", "n_failed", "last_failed_at"
    )
    return links.unionByName(runs, allowMissingColumns=True)


def build_pending_actions(pending_calls: DataFrame) -> DataFrame:
    """Convert the output of ``find_pending_rule_calls`` to actions with the schema of ``build_rule_actions``."""
    links, runs = (
        pending_calls.filter(col("kind") == kind) for kind in ("link", "run")
    )
    run_columns = _action_columns("run", "run", col("occasion"), n_links=col("n_links"))
    return build_link_actions(links).unionByName(runs.select(*run_columns))
