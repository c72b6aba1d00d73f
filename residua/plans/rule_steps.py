"""Individual rule assignment steps, each exposed as a query over full tables.

They show which filter excludes an account and which API calls the remaining accounts generate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from residua.operators import assignment, listings
from residua.operators.assignment import ACCOUNT_KEY
from residua.plans.inputs import InputTables, table
from residua.scratch import new_scratch_path
from residua.sources import outbox, readers


def scan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts table with its declared schema."""
    return readers.scan_accounts(spark, table(data_dir, "ad_accounts"))


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each account's platform name and derive its rule scope from the company."""
    return InputTables(spark, data_dir).accounts().select(*ACCOUNT_KEY, "scope")


def accounts_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account rows whose company has at least one rule."""
    inputs = InputTables(spark, data_dir)
    return assignment.accounts_in_scope(inputs.accounts(), inputs.rules()).select(
        *ACCOUNT_KEY
    )


def accounts_on_ruled_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account rows whose platform has at least one rule."""
    inputs = InputTables(spark, data_dir)
    return assignment.accounts_on_ruled_platforms(
        inputs.accounts(), inputs.rules()
    ).select(*ACCOUNT_KEY)


def unlinked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account rows whose ID is not attached to any rule."""
    inputs = InputTables(spark, data_dir)
    return assignment.unlinked_accounts(inputs.accounts(), inputs.rules()).select(
        *ACCOUNT_KEY
    )


def match_accounts_to_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unattached accounts to rules and return the distinct rule-account pairs."""
    inputs = InputTables(spark, data_dir)
    return assignment.find_new_matches(inputs.accounts(), inputs.rules())


def link_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a link action for each matched rule-account pair."""
    return assignment.build_link_actions(match_accounts_to_rules(spark, data_dir))


def run_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a run action for each rule with newly matched accounts."""
    return assignment.build_run_actions(match_accounts_to_rules(spark, data_dir))


def write_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write link and run actions to a new outbox and read them back with their ``send_order``."""
    path = new_scratch_path(spark)
    outbox.write_rule_outbox(
        assignment.build_rule_actions(match_accounts_to_rules(spark, data_dir)), path
    )
    return outbox.read_rule_outbox(spark, path)


def explode_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the current rules into one row per attachment, keeping one row for each rule with none."""
    return listings.explode_attachments(InputTables(spark, data_dir).rules())


def distinct_rule_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated rule-account links for the current rules."""
    return listings.distinct_rule_links(explode_attachments(spark, data_dir))


def union_rule_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union links from all stored listings with the current links, which have a null ``listing_no``."""
    current_links = explode_attachments(spark, data_dir).withColumn(
        "listing_no", lit(None).cast("int")
    )
    listed_links = listings.listed_links(
        listings.parse_responses(InputTables(spark, data_dir).responses())
    )
    return listings.union_rule_links(
        current_links, listed_links.select(current_links.columns)
    )


def distinct_rule_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company scopes that have at least one rule."""
    return listings.distinct_rule_scopes(InputTables(spark, data_dir).rules())


def sort_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the current rules, ordered by platform descending."""
    rules = (
        InputTables(spark, data_dir)
        .rules()
        .select(col("id").alias("rule_id"), "platform", "scope")
    )
    return listings.sort_rules(rules)
