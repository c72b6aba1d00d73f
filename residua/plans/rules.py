"""Queries over accounts, rule attachments and rule listings."""

from pyspark.sql import DataFrame, SparkSession

from residua.jobs import rules as jobs
from residua.operators import assignment, listings, rule_audits
from residua.plans.inputs import InputTables, table
from residua.scratch import new_scratch_path
from residua.sources import readers
from residua.streaming import rules as streams


def assign_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API calls that link unattached accounts to matching rules and rerun those rules."""
    return jobs.assign_accounts(
        spark,
        table(data_dir, "ad_accounts"),
        table(data_dir, "account_rules"),
        new_scratch_path(spark),
    )


def missing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unattached accounts whose company and platform each have at least one rule."""
    inputs = InputTables(spark, data_dir)
    missing_df = assignment.missing_accounts(inputs.accounts(), inputs.rules())
    return assignment.with_rule_count(missing_df, inputs.rules()).drop("scope")


def assignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of whether there are accounts to assign."""
    inputs = InputTables(spark, data_dir)
    missing_df = assignment.missing_accounts(inputs.accounts(), inputs.rules())
    return assignment.assignment_summary(missing_df, inputs.rules())


def apply_link_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule attachments with the new links merged in."""
    return jobs.apply_link_actions(
        spark,
        table(data_dir, "ad_accounts"),
        table(data_dir, "account_rules"),
        new_scratch_path(spark),
    )


def resume_rule_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending API calls from interrupted assignment runs."""
    return jobs.resume_rule_calls(
        spark,
        table(data_dir, "rule_calls"),
        table(data_dir, "account_rules"),
        new_scratch_path(spark),
    )


def reconcile_link_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each link accepted by the rule service is still present."""
    inputs = InputTables(spark, data_dir)
    calls = readers.scan_rule_calls(spark, table(data_dir, "rule_calls"))
    listed_links = listings.listed_links(listings.parse_responses(inputs.responses()))
    return rule_audits.reconcile_link_calls(calls, listed_links, inputs.rules())


def account_assignment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each account is or is not eligible for assignment."""
    inputs = InputTables(spark, data_dir)
    return rule_audits.account_assignment_status(inputs.accounts(), inputs.rules())


def stale_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attachments whose account is unknown or does not match the rule."""
    inputs = InputTables(spark, data_dir)
    return rule_audits.stale_attachments(inputs.accounts(), inputs.rules())


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of accounts attached to a matching rule, per company and platform."""
    inputs = InputTables(spark, data_dir)
    return rule_audits.rule_coverage(inputs.accounts(), inputs.rules())


def overlapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of rules that share attached accounts."""
    return rule_audits.overlapping_rules(InputTables(spark, data_dir).rules())


def company_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components based on shared accounts."""
    return rule_audits.company_account_groups(InputTables(spark, data_dir).accounts())


def load_rule_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all stored listings into rule-account rows."""
    return jobs.load_rule_links(
        spark, table(data_dir, "rule_responses"), new_scratch_path(spark)
    )


def distinct_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rules in the stored listings, ranked by platform descending."""
    return jobs.distinct_rules(
        spark, table(data_dir, "rule_responses"), new_scratch_path(spark)
    )


def attachment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each account was attached to each rule."""
    return jobs.attachment_history(
        spark, table(data_dir, "rule_responses"), new_scratch_path(spark)
    )


def stream_account_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming account assignment and return the emitted links."""
    return streams.stream_account_assignment(
        spark,
        table(data_dir, "ad_accounts"),
        table(data_dir, "account_rules"),
        new_scratch_path(spark),
    )


def stream_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing pages and return the latest version of each rule."""
    return streams.stream_rule_table(
        spark, table(data_dir, "rule_responses"), new_scratch_path(spark)
    )
