"""Outbox tables where jobs record outgoing actions for a separate sender to deliver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from residua import files
from residua.operators.assignment import build_run_actions
from residua.operators.joins import lacking
from residua.scratch import materialize
from residua.sources.tables import append_new, create_append_writer, read_or_empty

RULE_OUTBOX = (
    "action_id string, kind string, rule_id bigint, account_id string, path string, payload string, "
    "n_links bigint, send_order bigint"
)


def read_rule_outbox(spark: SparkSession, path: str) -> DataFrame:
    """Read the API calls recorded for the rule service. They must be sent in ascending ``send_order``."""
    return read_or_empty(spark, path, RULE_OUTBOX)


def write_outbox(actions: DataFrame, path: str) -> DataFrame:
    """Append actions whose ``action_id`` is not already present and return the full outbox."""
    return append_new(actions, path, ["action_id"])


def _append_step(actions: DataFrame, path: str, send_order: int) -> None:
    create_append_writer(
        actions.withColumn("send_order", lit(send_order).cast("bigint"))
    ).parquet(path)


def _recover_pending_runs(spark: SparkSession, path: str) -> int:
    """Append missing run actions for an interrupted job's links and return the latest run step's ``send_order``."""
    outbox = read_rule_outbox(spark, path)
    last_send_order = outbox.agg(F.max("send_order")).first()[0] or 0
    run_send_order = last_send_order + last_send_order % 2
    link_actions, run_actions = (
        outbox.filter(col("send_order") == order)
        for order in (run_send_order - 1, run_send_order)
    )
    _append_step(
        build_run_actions(lacking(link_actions, run_actions, ["rule_id"])),
        path,
        run_send_order,
    )
    return run_send_order


def write_rule_outbox(actions: DataFrame, path: str) -> None:
    """Append actions not already in the outbox: links at an odd ``send_order``, then runs at the next even one.

    Run actions missed by an earlier job are recovered from the outbox itself, so none are lost even
    if their links have since been delivered. Every row has a unique ``action_id``.
    """
    spark, last_send_order = actions.sparkSession, 0
    if files.exists(spark, path):
        last_send_order = _recover_pending_runs(spark, path)
        actions = materialize(
            actions.join(read_rule_outbox(spark, path), "action_id", "left_anti")
        )
    for send_order, kind in enumerate(("link", "run"), start=last_send_order + 1):
        _append_step(actions.filter(col("kind") == kind), path, send_order)
