"""Run-length encode each site's polls as stretches: maximal runs of consecutive polls with equal link lists.

A stretch has ``site``, ``first_seq``, ``last_seq``, ``n_polls``, ``first_fetched_at``, ``last_fetched_at`` and
``links``. Link order and duplicates are significant, and gaps in ``poll_seq`` do not end a stretch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from residua.operators.joins import join_skewed, lacking
from residua.operators.link_watch import POLL
from residua.operators.ordering import with_previous, with_running_aggregate
from residua.scratch import materialize

STRETCH_KEY = ["site", "first_seq"]


def first_polls(stretches: DataFrame) -> DataFrame:
    """Return the first poll of each stretch. Only these polls can contain new links."""
    return stretches.select("site", col("first_seq").alias("poll_seq"), "links")


def last_polls(stretches: DataFrame) -> DataFrame:
    """Return the last poll of each stretch."""
    return stretches.select("site", col("last_seq").alias("poll_seq"), "links")


def _to_single_poll_stretches(polls: DataFrame) -> DataFrame:
    return polls.select(
        "site",
        *(col("poll_seq").alias(name) for name in ("first_seq", "last_seq")),
        lit(1).cast("bigint").alias("n_polls"),
        *(
            col("fetched_at").alias(name)
            for name in ("first_fetched_at", "last_fetched_at")
        ),
        "links",
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs with equal links. Only the first run of a stretch keeps its links for the aggregation."""
    changed_links = when(~col("links").eqNullSafe(col("previous.links")), col("links"))
    runs_with_previous = with_previous(
        materialize(runs), ["site"], "first_seq", ["links"]
    )
    marked_runs = materialize(
        runs_with_previous.withColumn("links", changed_links).drop("previous")
    )
    start_seq = when(col("links").isNotNull(), col("first_seq"))
    return (
        with_running_aggregate(
            marked_runs, ["site"], col("first_seq"), F.max, start_seq, "earlier_start"
        )
        .groupBy("site", coalesce(start_seq, "earlier_start").alias("first_seq"))
        .agg(
            F.max("last_seq").alias("last_seq"),
            F.sum("n_polls").alias("n_polls"),
            min_by("first_fetched_at", "last_seq").alias("first_fetched_at"),
            max_by("last_fetched_at", "last_seq").alias("last_fetched_at"),
            F.max("links").alias("links"),
        )
    )


def _polls_within_stretches(polls: DataFrame, stretches: DataFrame) -> DataFrame:
    """Filter distinct ``polls`` to those within a stretch, with their ``fetched_at`` and the stretch's ``first_seq``."""
    span = struct("first_seq", "last_seq").alias("span")
    starts = stretches.select("site", col("first_seq").alias("poll_seq"), span)
    polls_and_starts = materialize(
        polls.select(*POLL, "fetched_at", lit(True).alias("is_poll")).join(
            starts, POLL, "full"
        )
    )
    latest_span = coalesce("span", "earlier_span")
    return (
        with_running_aggregate(
            polls_and_starts,
            ["site"],
            col("poll_seq"),
            F.max,
            col("span"),
            "earlier_span",
        )
        .filter(col("is_poll") & (col("poll_seq") <= latest_span.last_seq))
        .select(*POLL, "fetched_at", latest_span.first_seq.alias("first_seq"))
    )


def add_polls(
    stretches: DataFrame, processed_polls: DataFrame, new_polls: DataFrame
) -> DataFrame:
    """Incrementally merge distinct ``new_polls``, which may arrive out of order, into the stretches.

    ``processed_polls`` lists the polls already in the stretches, without their links. A stretch that spans
    a late-arriving poll is expanded back into individual polls, so the result matches a full recompute.
    """
    runs = _to_single_poll_stretches(new_polls)
    if not stretches.isEmpty():
        affected = materialize(
            _polls_within_stretches(new_polls, stretches)
            .select(STRETCH_KEY)
            .distinct()
            .join(stretches, STRETCH_KEY)
        )
        expanded = _polls_within_stretches(
            processed_polls.join(
                affected.select("site").distinct(), "site", "left_semi"
            ),
            affected,
        )
        expanded = _to_single_poll_stretches(
            join_skewed(expanded, affected, STRETCH_KEY)
        )
        runs = runs.union(expanded).unionByName(
            lacking(stretches, affected, STRETCH_KEY)
        )
    return _merge_adjacent_runs(runs)
