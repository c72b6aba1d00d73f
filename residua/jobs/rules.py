"""Jobs that assign accounts to rules and track the rule service's listings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from residua.operators import assignment, listings
from residua.policy import PLATFORM_ALIASES, PlatformAliases
from residua.scratch import materialize
from residua.sources import readers, writers
from residua.sources.outbox import write_rule_outbox
from residua.sources.tables import SnapshotTable, read_or_empty

_LOG = logging.getLogger(__name__)


def assign_accounts(
    spark: SparkSession,
    accounts_path: str,
    rules_path: str,
    output_dir: str,
    platform_aliases: PlatformAliases = PLATFORM_ALIASES,
) -> DataFrame:
    """Queue calls that link unattached accounts to their company's rules and rerun those rules.

    The calls are appended to ``outbox``; no service is contacted. ``summary`` reports the outcome:
    no missing accounts, no matches, or accounts assigned. Returns this run's calls.
    """
    rules = readers.scan_rules(spark, rules_path)
    accounts = assignment.normalize_accounts(
        readers.scan_accounts(spark, accounts_path), platform_aliases
    )
    missing = materialize(assignment.missing_accounts(accounts, rules))
    actions = assignment.build_rule_actions(
        assignment.match_accounts_to_rules(missing, rules)
    )
    write_rule_outbox(actions, f"{output_dir}/outbox")
    writers.write_report(
        assignment.assignment_summary(missing, rules), f"{output_dir}/summary"
    )
    return actions


def apply_link_actions(
    spark: SparkSession,
    accounts_path: str,
    rules_path: str,
    output_dir: str,
    platform_aliases: PlatformAliases = PLATFORM_ALIASES,
) -> DataFrame:
    """Merge the new links into the rules, so that the next assignment run is a no-op.

    All rules are published as the next version of ``rules``, and that directory can be used as the
    ``rules_path`` of downstream jobs. Returns the attachments, with the new ones flagged.
    """
    rules = readers.scan_rules(spark, rules_path)
    accounts = assignment.normalize_accounts(
        readers.scan_accounts(spark, accounts_path), platform_aliases
    )
    matches = materialize(assignment.find_new_matches(accounts, rules))
    SnapshotTable(spark, f"{output_dir}/rules").publish(
        assignment.apply_link_actions(rules, matches)
    )
    return assignment.attachment_positions(rules, matches)


def resume_rule_calls(
    spark: SparkSession, calls_path: str, rules_path: str, output_dir: str
) -> DataFrame:
    """Append each pending call from interrupted assignment runs to ``retry_outbox`` once.

    A rule that later needs another run is queued again.
    """
    calls = readers.scan_rule_calls(spark, calls_path)
    rules = readers.scan_rules(spark, rules_path)
    pending_calls = materialize(assignment.find_pending_rule_calls(calls, rules))
    write_rule_outbox(
        assignment.build_pending_actions(pending_calls), f"{output_dir}/retry_outbox"
    )
    return pending_calls.drop("n_links", "occasion")


def load_rule_links(
    spark: SparkSession, responses_path: str, output_dir: str
) -> DataFrame:
    """Unwrap stored listing pages into ``rule_links``, and set bad pages aside in ``unusable_responses``.

    Both tables are partitioned by listing, and loading a listing again replaces only its rows.
    """
    responses = readers.scan_rule_responses(spark, responses_path)
    pages = materialize(
        listings.clear_valid_response_bodies(listings.parse_responses(responses))
    )
    loaded_partitions = pages.select("listing_no")
    writers.replace_partitions(
        listings.unusable_responses(pages),
        f"{output_dir}/unusable_responses",
        loaded_partitions,
    )
    links = listings.distinct_rule_links(listings.listed_links(pages), "listing_no")
    return writers.replace_partitions(
        links, f"{output_dir}/rule_links", loaded_partitions
    )


def distinct_rules(
    spark: SparkSession, responses_path: str, output_dir: str
) -> DataFrame:
    """Return the distinct rules in the stored listings and write their companies to ``rule_scopes``."""
    links = listings.listed_links(
        listings.parse_responses(readers.scan_rule_responses(spark, responses_path))
    )
    rules = listings.sort_rules(listings.distinct_rules(links))
    writers.write_table(
        listings.distinct_rule_scopes(rules), f"{output_dir}/rule_scopes"
    )
    return rules


def _report_late_pages(merged_listing_pages: DataFrame, output_dir: str) -> None:
    merged_ids = read_or_empty(
        merged_listing_pages.sparkSession,
        f"{output_dir}/merged_responses",
        "response_id bigint",
    )
    late_pages = writers.write_table(
        merged_listing_pages.join(merged_ids, "response_id", "left_anti"),
        f"{output_dir}/late_responses",
    )
    if n_late := late_pages.count():
        _LOG.warning(
            "%d pages came after their listing was merged; see %s/late_responses.",
            n_late,
            output_dir,
        )


def attachment_history(
    spark: SparkSession, responses_path: str, output_dir: str
) -> DataFrame:
    """Merge each new listing, oldest first, into the ``attachment_history`` table.

    A listing is merged only once, so it should be complete when loaded. Late-arriving pages are reported
    in ``late_responses``. A listing that is older than the last merged one is rejected, because the
    subsequent periods have already been written.
    """
    table = SnapshotTable(spark, f"{output_dir}/attachment_history")
    merged_listings = sorted(map(int, table.loads()))
    all_responses = readers.scan_rule_responses(spark, responses_path)
    is_merged = col("listing_no").isin(merged_listings)
    if merged_listings:
        _report_late_pages(all_responses.filter(is_merged).drop("body"), output_dir)
    new_responses = all_responses.filter(~is_merged)
    page_ids = new_responses.select("response_id", "listing_no")
    writers.replace_partitions(
        page_ids, f"{output_dir}/merged_responses", page_ids.select("listing_no")
    )
    links = listings.listed_links(listings.parse_responses(new_responses))
    links = materialize(
        links.select("rule_id", "account_id", "listing_no"), partition_by=["listing_no"]
    )
    history = table.read(listings.ATTACHMENT_HISTORY_SCHEMA)
    for (listing_no,) in sorted(links.select("listing_no").distinct().collect()):
        if merged_listings and listing_no < merged_listings[-1]:
            raise ValueError(
                f"Listing {listing_no} is older than listing {merged_listings[-1]}, which is already merged."
            )
        updated = listings.merge_attachment_history(
            history, links.filter(links.listing_no == listing_no), listing_no
        )
        history = table.publish_with_load(updated, str(listing_no))
    return history
