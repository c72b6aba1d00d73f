"""Test the command-line interface."""

import json

import pytest

from residua import cli
from tests.support import (
    QUERIES,
    entry,
    info,
    read_output_lines,
    make_log_rows,
    prepare_job_paths,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize("job", cli.COMMANDS, ids=lambda job: job.__name__)
def test_help_includes_docstring_summary(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__, "--help"])
    assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_incremental_request_profile_requires_complete_until(capsys):
    with pytest.raises(SystemExit):
        cli.main("incremental_request_profile --log-path log --output-dir out".split())
    assert "required: --complete-until" in capsys.readouterr().err


def test_list_prints_all_query_names(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_options_override_policy_defaults(spark, tmp_path):
    documents = [
        info(fields=["label:x", "ad_tags:y"], elapsed=600, system="staging")
    ] * 2
    log_path, catalog_path, output_dir = prepare_job_paths(
        tmp_path, request_log=make_log_rows(documents), cache_catalog=[]
    )
    cli.main(
        f"""recommend_cache_models --log-path {log_path} --catalog-path {catalog_path} --output-dir {output_dir}
        --system staging --since 2020-02-01 --slow-ms 500 --min-requests 1 --min-slow 1
        --tag-fields label:=item_id --required-fields day""".split()
    )
    (record,) = read_output_lines(tmp_path / "out/recommendations")
    assert json.loads(record)["source_request"]["fields"] == [
        "ad_tags:y",
        "day",
        "item_id",
    ]


def test_query_saves_result_as_parquet(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        cache_catalog=[entry(1, ["a", "b"]), entry(4, ["b", "a"], model_id=3)],
    )
    cli.main(
        f"query --name duplicate_models --data-dir {data_dir} --save-result {tmp_path}/result".split()
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [(4, 3, 1)]
