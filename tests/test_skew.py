"""Test skew handling: a hot key with a third of all rows must be distributed across multiple tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from residua.operators import assignment, joins, ordering, reuse, rule_audits, stretches
from tests.support import entry, create_df, collect_sorted_rows

# Thresholds scaled down to the size of the test data.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

N_ROWS = 300_000


@pytest.fixture
def rows(spark, with_settings):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    with with_settings(SMALL_CLUSTER_CONF):
        yield spark.range(0, N_ROWS, 1, 8).withColumn("key", key)


def has_skew_split(df) -> bool:
    """Return whether AQE splits a skewed partition when the query runs.

    Spark measures skew in compressed bytes, so the joined rows must include non-key columns.
    """
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df) -> float:
    """Return the largest per-partition count of non-null values in the last column, as a fraction of ``N_ROWS``.

    The last column must be nullable, or Spark counts the rows without computing it.
    """
    partition_sizes_df = df.groupBy(spark_partition_id()).agg(
        count(df.columns[-1]).alias("size")
    )
    return partition_sizes_df.agg(F.max("size")).first()[0] / N_ROWS


@pytest.mark.parametrize("join", [joins.matching, joins.lacking])
def test_skewed_join_is_split_between_aggregations_on_join_key(rows, join):
    assert has_skew_split(
        join(rows, rows.filter("id < 100"), ["key"]).groupBy("key").sum("id")
    )


def test_account_matching_splits_skewed_company(spark, rows):
    accounts_df = rows.selectExpr(
        "key AS company_id", "string(id) AS account_id", "string(key % 2) AS platform"
    )
    rules_df = create_df(
        spark, [(1, "0", "0", [("3", "A")]), (2, "1", "1", None)], "account_rules"
    )
    assert has_skew_split(
        assignment.find_new_matches(
            assignment.normalize_accounts(accounts_df), rules_df
        )
    )


@pytest.mark.parametrize("stride", [1, 60_000_000], ids=["dense", "sparse"])
def test_ordering_distributes_hot_key_across_tasks(rows, stride):
    rows = rows.withColumn("id", col("id") * stride)
    assert largest_task_share(ordering.with_previous(rows, ["key"], "id")) < 0.1
    assert (
        largest_task_share(
            ordering.with_running_aggregate(
                rows, ["key"], col("id"), F.sum, lit(1), "earlier"
            )
        )
        < 0.1
    )


def test_counting_distributes_hot_key_across_tasks(rows):
    assert (
        largest_task_share(
            ordering.with_previous_and_count(rows, ["key"], "id").select("previous")
        )
        < 0.1
    )


def test_attachment_numbering_distributes_hot_rule_across_tasks(spark, rows):
    matches_df = rows.selectExpr("key AS rule_id", "string(id) AS account_id")
    rules_df = create_df(
        spark,
        [(key, "ads", "1", [("old", "A")]) for key in range(5000)],
        "account_rules",
    )
    slots_df = assignment.attachment_positions(rules_df, matches_df)
    assert (
        largest_task_share(slots_df.selectExpr("nullif(slot_no, 0) AS slot_no")) < 0.1
    )
    hot_rule_slots = collect_sorted_rows(
        slots_df.filter("rule_id = 0 AND is_new"), "slot_no", "account_id"
    )
    assert hot_rule_slots == list(
        enumerate(
            sorted(str(n) for n in range(N_ROWS) if n % 3 == 0 or n % 5000 == 0),
            start=2,
        )
    )


def test_gap_ranking_distributes_hot_model_across_tasks(rows):
    times_df = rows.selectExpr("key AS model_key", "id * id AS time")
    times_df = ordering.with_row_number(times_df, times_df.columns, "place")
    assert (
        largest_task_share(
            reuse._ranked_gaps(times_df).selectExpr("nullif(shorter, 0) AS shorter")
        )
        < 0.1
    )


def test_cache_tuning_distributes_hot_model_across_tasks(
    spark, rows, with_settings, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_KEY_ROWS", 5000, raising=False)
    sample_df = rows.filter("id % 10 = 1")
    requests_df = sample_df.selectExpr(
        "id AS request_id",
        "timestamp_ntz'2020-02-01' AS created_at",
        "array(string(key)) AS sources",
        *(f"array('date') AS {name}" for name in ("base", "extra", "comparison")),
        "nullif(double(id % 1000), -1) AS elapsed_ms",
    )
    entries = [
        entry(key, ["account_id", "date"], source=str(key)) for key in range(100)
    ]
    monkeypatch.setattr(
        reuse, "placed_requests", lambda keyed_df, *columns: keyed_df.select(*columns)
    )
    # Requests for the same model compress so well that Spark does not detect the skew.
    with with_settings(
        {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m"}
    ):
        _, selected_df = reuse.prepare_tuning_inputs(
            requests_df, create_df(spark, entries, "cache_catalog")
        )
        assert 10 * largest_task_share(selected_df) < 0.2
    assert selected_df.count() == sample_df.filter("key < 100").count()


@pytest.mark.parametrize("max_key_rows", [0, 2, 9])
def test_semi_join_result_is_independent_of_hot_key_threshold(
    spark, monkeypatch, max_key_rows
):
    monkeypatch.setattr(joins, "MAX_KEY_ROWS", max_key_rows)
    keys = ["busy", "busy stranger", None] * 3 + ["quiet", "quiet stranger"] * 2
    right_df = create_df(
        spark, [("busy",), ("quiet",), ("idle",), (None,)] * 2, "key string"
    )
    matched_df = joins.semi_join_skewed(
        create_df(spark, [(1, key) for key in keys], "value int, key string"),
        right_df,
        ["key"],
    )
    assert collect_sorted_rows(matched_df) == [(1, "busy")] * 3 + [(1, "quiet")] * 2


def test_hot_site_polls_are_compacted_across_blocks(rows):
    polls_df = rows.filter("id < 30000").selectExpr(
        "key site", "id poll_seq", "id fetched_at", "array(id div 20000) links"
    )
    compacted_df = stretches.add_polls(
        polls_df.limit(0), polls_df.limit(0), polls_df
    ).filter("site = 0")
    assert collect_sorted_rows(compacted_df, "first_seq", "last_seq", "n_polls") == [
        (0, 19998, 6669),
        (20000, 29997, 3335),
    ]


def test_account_shared_by_many_rules_yields_each_rule_pair_once(spark):
    rules = [
        (rule_id, "ads", "1", [("everywhere", "A"), (f"pair{rule_id // 2}", "A")])
        for rule_id in range(300)
    ]
    overlaps_df = rule_audits.overlapping_rules(
        create_df(spark, rules, "account_rules")
    )
    expected = [
        (a, b, 1 + (a // 2 == b // 2)) for a in range(300) for b in range(a + 1, 300)
    ]
    assert collect_sorted_rows(overlaps_df, "rule_a", "rule_b", "n_shared") == expected
