"""Streaming jobs that assign accounts to rules and build a rule table from listing responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from residua.operators import assignment, listings
from residua.policy import PLATFORM_ALIASES, PlatformAliases
from residua.sources import readers, schemas
from residua.sources.outbox import RULE_OUTBOX
from residua.sources.tables import read_or_empty
from residua.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    append_batch,
    deduplicate_stream,
    read_parquet_stream,
    run_stream,
)


def stream_account_assignment(
    spark: SparkSession,
    accounts_path: str,
    rules_path: str,
    output_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    platform_aliases: PlatformAliases = PLATFORM_ALIASES,
) -> DataFrame:
    """Append deduplicated link actions for incoming accounts to ``rule_outbox``, then the batch's run actions.

    An account is matched when it first arrives, against the rules snapshot from stream startup.
    The batch assignment job backfills accounts whose rule was created later. Returns the link actions.
    """
    rules = readers.scan_rules(spark, rules_path)
    path = f"{output_dir}/rule_outbox"
    keys = ["account_id", *assignment.TARGET_KEY]
    raw_accounts = read_parquet_stream(
        spark, accounts_path, schemas.AD_ACCOUNTS_SCHEMA, pace
    )
    accounts = assignment.normalize_accounts(raw_accounts, platform_aliases)
    new_accounts = deduplicate_stream(
        accounts.dropna(subset=keys), keys, F.min("loaded_at").alias("first_loaded_at")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        matches = assignment.match_accounts_to_rules(
            assignment.unlinked_accounts(batch, rules), rules
        )
        action_groups = (
            assignment.build_link_actions(matches, "first_loaded_at"),
            assignment.build_run_actions(matches),
        )
        for send_order, actions in enumerate(action_groups, start=2 * batch_id + 1):
            ordered_actions = actions.withColumn(
                "send_order", lit(send_order).cast("bigint")
            )
            append_batch(ordered_actions, path, batch_id, ["action_id"])

    run_stream(new_accounts, process_batch, output_dir, pace)
    outbox = read_or_empty(spark, path, f"{RULE_OUTBOX}, first_loaded_at timestamp_ntz")
    return outbox.filter(col("kind") == "link").select(
        "rule_id", "account_id", "path", "first_loaded_at"
    )


def stream_rule_table(
    spark: SparkSession,
    responses_path: str,
    output_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append the latest version of each arriving rule to ``rule_table``, and bad pages to ``rejected_responses``.

    Spark's state store holds each rule's latest version, so a batch writes one row for each rule on its pages and
    reads no earlier batch. ``listings.latest_rule_versions`` reduces the table to the present rules. Returns those.
    """
    path = f"{output_dir}/rule_table"
    responses = read_parquet_stream(
        spark,
        responses_path,
        schemas.RULE_RESPONSES_SCHEMA,
        pace,
        spread_by=["response_id"],
    )
    pages = listings.parse_responses(responses)
    rejected = listings.unusable_responses(pages)
    latest_rules = listings.latest_rule_versions(listings.rule_versions(pages))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_rule = col("rule_id").isNotNull()
        invalid_pages = batch.filter(~is_rule).select(rejected.columns)
        append_batch(
            invalid_pages, f"{output_dir}/rejected_responses", batch_id, ["response_id"]
        )
        append_batch(
            batch.filter(is_rule).select(latest_rules.columns),
            path,
            batch_id,
            ["rule_id"],
        )

    # Invalid pages bypass the aggregation, so their bodies stay out of the state store.
    run_stream(
        latest_rules.unionByName(rejected, allowMissingColumns=True),
        process_batch,
        output_dir,
        pace,
    )
    versions = read_or_empty(spark, path, listings.RULE_VERSIONS_SCHEMA).drop(
        "batch_id"
    )
    return listings.latest_rule_versions(versions).drop("response_id", "place")
