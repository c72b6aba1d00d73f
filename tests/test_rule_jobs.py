"""Tests for rule job outputs, crash recovery and idempotency."""

import json

import pytest

from residua.jobs import rules as jobs
from residua.sources import outbox, readers
from tests.support import (
    START_TIME,
    SimulatedCrash,
    read_output_lines,
    prepare_job_paths,
    collect_sorted_rows,
    stop,
)

RULES = [
    (1, "facebook", "7", [("old", "P"), None]),
    (2, "facebook", "7", None),
    (3, "search", "8", [("elsewhere", "A")]),
    (4, None, "7", []),
    (5, "facebook_old", "7", []),
]


def account(account_id, platform="facebook", company_id=7):
    return company_id, account_id, platform, START_TIME


def read_outbox_calls(spark, path):
    return collect_sorted_rows(
        outbox.read_rule_outbox(spark, path),
        "send_order",
        "kind",
        "rule_id",
        "account_id",
        "n_links",
    )


def outcome(tmp_path):
    return json.loads(read_output_lines(tmp_path / "out/summary")[0])["outcome"]


def test_only_unattached_accounts_are_linked_to_matching_rules(spark, tmp_path):
    accounts = [
        account("new", "facebook_old"),
        account("new"),
        account("old"),
        account("elsewhere"),
        account(None),
    ]
    accounts += [
        account("no_platform", None),
        account("no_company", company_id=None),
        account("other", "Facebook"),
    ]
    actions_df = jobs.assign_accounts(
        spark, *prepare_job_paths(tmp_path, ad_accounts=accounts, account_rules=RULES)
    )
    payload = '{"account_id":"new","state":"A"}'
    assert collect_sorted_rows(actions_df.drop("action_id")) == [
        ("link", 1, "new", "/api/1/links", payload, None),
        ("link", 2, "new", "/api/2/links", payload, None),
        ("run", 1, None, "/api/1/run", None, 1),
        ("run", 2, None, "/api/2/run", None, 1),
    ]
    assert (
        len(set(collect_sorted_rows(actions_df, "action_id"))) == 4
        and outcome(tmp_path) == "assign"
    )


def test_missing_account_without_matching_rule_is_reported(spark, tmp_path):
    jobs.assign_accounts(
        spark,
        *prepare_job_paths(
            tmp_path, ad_accounts=[account("a", "search")], account_rules=RULES
        ),
    )
    assert (
        outcome(tmp_path) == "nothing_matched"
        and read_outbox_calls(spark, f"{tmp_path}/out/outbox") == []
    )


def assign_and_crash_before_runs(spark, job_args, monkeypatch):
    original_append = outbox._append_step
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            outbox,
            "_append_step",
            lambda *args: original_append(*args) if args[-1] == 1 else stop(),
        )
        jobs.assign_accounts(spark, *job_args)


def test_outbox_is_consistent_after_crash_rerun_and_new_accounts(
    spark, tmp_path, monkeypatch
):
    job_args = prepare_job_paths(
        tmp_path, ad_accounts=[account("a"), account("b")], account_rules=RULES[:1]
    )
    assign_and_crash_before_runs(spark, job_args, monkeypatch)
    for _ in range(2):
        jobs.assign_accounts(spark, *job_args)
    jobs.assign_accounts(
        spark,
        *prepare_job_paths(
            tmp_path, ad_accounts=[account("b"), account("c")], account_rules=RULES[:1]
        ),
    )
    assert [
        call[1:] for call in read_outbox_calls(spark, f"{tmp_path}/out/outbox")
    ] == [
        ("link", 1, "a", None),
        ("link", 1, "b", None),
        ("run", 1, None, 2),
        ("link", 1, "c", None),
        ("run", 1, None, 2),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    outbox.read_rule_outbox(spark, f"{tmp_path}/out/outbox"),
                    "action_id",
                )
            )
        )
        == 5
    )


def test_run_call_is_recovered_when_links_are_delivered_before_restart(
    spark, tmp_path, monkeypatch
):
    assign_and_crash_before_runs(
        spark,
        prepare_job_paths(
            tmp_path, ad_accounts=[account("a")], account_rules=RULES[:1]
        ),
        monkeypatch,
    )
    updated_rules = [(1, "facebook", "7", [("a", "A")])]
    assert jobs.assign_accounts(
        spark,
        *prepare_job_paths(
            tmp_path, ad_accounts=[account("a")], account_rules=updated_rules
        ),
    ).isEmpty()
    assert read_outbox_calls(spark, f"{tmp_path}/out/outbox") == [
        (1, "link", 1, "a", None),
        (2, "run", 1, None, 1),
    ]


def test_platform_aliases_are_configurable(spark, tmp_path):
    accounts = [account("a", "fb"), account("b", "facebook_old")]
    job_args = prepare_job_paths(
        tmp_path, ad_accounts=accounts, account_rules=RULES[1:]
    )
    links_df = jobs.assign_accounts(
        spark, *job_args, platform_aliases=(("fb", "facebook"),)
    ).filter("kind = 'link'")
    assert collect_sorted_rows(links_df, "rule_id", "account_id") == [
        (2, "a"),
        (5, "b"),
    ]


def test_apply_link_actions_is_idempotent(spark, tmp_path):
    accounts_path, rules_path, output_dir = prepare_job_paths(
        tmp_path, ad_accounts=[account("b"), account("a")], account_rules=RULES
    )
    slots = collect_sorted_rows(
        jobs.apply_link_actions(spark, accounts_path, rules_path, output_dir)
        .filter("rule_id = 1")
        .drop("rule_id")
    )
    assert slots == [
        (1, "old", "P", False),
        (2, None, None, False),
        (3, "a", "A", True),
        (4, "b", "A", True),
    ]
    updated_rules = collect_sorted_rows(
        readers.scan_rules(spark, f"{output_dir}/rules")
    )
    assert updated_rules[1:] == [
        (2, "facebook", "7", [("a", "A"), ("b", "A")]),
        *RULES[2:],
    ]

    assert (
        jobs.apply_link_actions(spark, accounts_path, f"{output_dir}/rules", output_dir)
        .filter("is_new")
        .isEmpty()
    )
    assert (
        collect_sorted_rows(readers.scan_rules(spark, f"{output_dir}/rules"))
        == updated_rules
    )
    assert jobs.assign_accounts(
        spark, accounts_path, f"{output_dir}/rules", output_dir
    ).isEmpty()
    assert outcome(tmp_path) == "nothing_missing"


def test_pending_calls_are_written_to_outbox_once(spark, tmp_path):
    attempts = [
        (1, "link", "x", 500),
        (1, "link", "x", None),
        (1, "link", "old", 500),
        (1, "run", None, 200),
    ]
    attempts += [(2, "run", None, 200), (2, "link", "y", 201), (2, "run", None, 503)]
    attempts += [
        (3, "link", "z", 409),
        (3, "link", "z", 200),
        (3, "run", None, 200),
        (99, "link", "q", 500),
    ]
    calls = [(i, START_TIME, *attempt) for i, attempt in enumerate(attempts)]
    job_args = prepare_job_paths(tmp_path, rule_calls=calls * 2, account_rules=RULES)
    for _ in range(2):
        pending_df = jobs.resume_rule_calls(spark, *job_args)
    assert collect_sorted_rows(pending_df) == [
        ("link", 1, "x", 2, START_TIME),
        ("run", 1, None, 0, None),
        ("run", 2, None, 1, START_TIME),
    ]
    assert read_outbox_calls(spark, f"{tmp_path}/out/retry_outbox") == [
        (1, "link", 1, "x", None),
        (2, "run", 1, None, 1),
        (2, "run", 2, None, 0),
    ]


@pytest.mark.parametrize(
    "second_account", ["b", "a"], ids=["another account", "the same account again"]
)
def test_second_pending_run_is_enqueued_once(spark, tmp_path, second_account):
    attempts = [("link", "a"), ("run", None), ("link", second_account)]
    calls = [(i, START_TIME, 2, *attempt, 200) for i, attempt in enumerate(attempts)]
    for n_calls in (1, 3, 3, 1):
        jobs.resume_rule_calls(
            spark,
            *prepare_job_paths(
                tmp_path, rule_calls=calls[:n_calls], account_rules=RULES
            ),
        )
    assert read_outbox_calls(spark, f"{tmp_path}/out/retry_outbox") == [
        (2, "run", 2, None, 0),
        (4, "run", 2, None, 0),
    ]


def test_pending_run_is_not_duplicated_when_link_retry_succeeds(spark, tmp_path):
    calls = [
        (i, START_TIME, 2, "link", "a", status) for i, status in enumerate([500, 200])
    ]
    for n_calls in (1, 2):
        jobs.resume_rule_calls(
            spark,
            *prepare_job_paths(
                tmp_path, rule_calls=calls[:n_calls], account_rules=RULES
            ),
        )
    assert read_outbox_calls(spark, f"{tmp_path}/out/retry_outbox") == [
        (1, "link", 2, "a", None),
        (2, "run", 2, None, 1),
    ]


def make_response_row(listing_no, *account_ids, status=200):
    rule = {
        "id": 1,
        "platform": "ads",
        "scope": 7,
        "attachments": [{"account_id": account_id} for account_id in account_ids],
    }
    body = json.dumps({"data": [rule, {"id": "2"}, {"id": 2.5}, 3]})
    return listing_no * 1000 + status, listing_no, START_TIME, status, body


def test_reloading_a_listing_overwrites_only_its_rows(spark, tmp_path):
    pages = [
        make_response_row(1, "a"),
        make_response_row(2, "a"),
        make_response_row(2, "x", status=503),
        make_response_row(3, "c"),
    ]
    jobs.load_rule_links(spark, *prepare_job_paths(tmp_path, rule_responses=pages))
    quarantine_path = f"{tmp_path}/out/unusable_responses"
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path), "listing_no", "problem"
    ) == [(2, "http_error")]
    pages = [make_response_row(2, "b", "b"), make_response_row(3, "c", status=500)]
    links_df = jobs.load_rule_links(
        spark, *prepare_job_paths(tmp_path, rule_responses=pages)
    )
    assert collect_sorted_rows(links_df) == [
        (1, 1, "ads", "7", "a"),
        (2, 1, "ads", "7", "b"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path), "listing_no", "problem"
    ) == [(3, "http_error")]


def test_rule_scopes_are_written_to_separate_output(spark, tmp_path):
    jobs.distinct_rules(
        spark,
        *prepare_job_paths(
            tmp_path, rule_responses=[make_response_row(1), make_response_row(2)]
        ),
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/rule_scopes")) == [
        ("7",)
    ]


def test_attachment_history_is_updated_incrementally(spark, tmp_path):
    pages = [
        make_response_row(1, "a"),
        make_response_row(2, status=500),
        make_response_row(3, "a"),
        make_response_row(4),
        make_response_row(5, "a"),
    ]
    for batch in (pages[:3], pages, pages):
        history_df = jobs.attachment_history(
            spark, *prepare_job_paths(tmp_path, rule_responses=batch)
        )
    assert collect_sorted_rows(history_df) == [(1, "a", 1, 3, 4), (1, "a", 5, 5, None)]
    with pytest.raises(ValueError, match="older than listing 5"):
        jobs.attachment_history(
            spark, *prepare_job_paths(tmp_path, rule_responses=[make_response_row(2)])
        )


def test_late_page_of_merged_listing_is_reported(spark, tmp_path):
    pages = [
        make_response_row(1, "a"),
        make_response_row(1, "b", status=201),
        make_response_row(2, "a"),
    ]
    for batch in (pages[:1], pages):
        jobs.attachment_history(
            spark, *prepare_job_paths(tmp_path, rule_responses=batch)
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/late_responses"), "response_id"
    ) == [(1201,)]


def test_invalid_page_element_does_not_change_parsed_numeric_scope(spark, tmp_path):
    rule = (
        '{"id": 1, "scope": 12345678.0, "attachments": [{"account_id": 123456789012}]}'
    )
    pages = [
        (1, 1, START_TIME, 200, f'{{"data": [{rule}]}}'),
        (2, 2, START_TIME, 200, f'{{"data": [{rule}, 3]}}'),
    ]
    links_df = jobs.load_rule_links(
        spark, *prepare_job_paths(tmp_path, rule_responses=pages)
    )
    assert (
        collect_sorted_rows(links_df, "scope", "account_id")
        == [("12345678.0", "123456789012")] * 2
    )
