"""Tests for reading and writing external file formats. The corrupt files are synthetic."""

import csv
import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from residua.operators import latency
from residua.sources import readers, writers
from tests.support import assert_tables_equal, entry, create_df, collect_sorted_rows


def write_text_file(path, text: str) -> str:
    path.write_text(text)
    return str(path)


@pytest.mark.parametrize("header", ["ALL_FIELDS", "ALL_FIELDSS"])
def test_reads_profile_csv_with_multiline_cells_and_extra_columns(
    spark, tmp_path, header
):
    cells = [('[\n  "ads"\n]', '[\n  "a",\n  ["7\\" screen"]\n]'), (None, "[]")]
    with open(tmp_path / "profile.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                ("", header, "TOTAL", "DATA_SOURCE"),
                *((0, fields, 9, source) for source, fields in cells),
            ]
        )
    assert [
        row[1:]
        for row in collect_sorted_rows(readers.scan_shape_exports(spark, str(tmp_path)))
    ] == cells


def test_reads_profile_files_with_different_schemas(spark, tmp_path):
    write_text_file(tmp_path / "a.csv", "DATA_SOURCE,ALL_FIELDS\ns1,f1\n")
    write_text_file(
        tmp_path / "b c.csv", "TOTAL,ALL_FIELDSS,DATA_SOURCE,MORE\n1,f2,s2,x\n"
    )
    assert collect_sorted_rows(readers.scan_shape_exports(spark, str(tmp_path))) == [
        (1, "s1", "f1"),
        (2, "s2", "f2"),
    ]


def test_resolves_profile_columns_in_wide_csv(spark, tmp_path):
    write_text_file(tmp_path / "a.csv", "DATA_SOURCE,ALL_FIELDS\ns1,f1\n")
    write_text_file(
        tmp_path / "b.csv",
        f'"two\nlines",DATA_SOURCE{"," * 70}ALL_FIELDS\n0,s2{"," * 70}f2\n',
    )
    assert collect_sorted_rows(readers.scan_shape_exports(spark, str(tmp_path))) == [
        (1, "s1", "f1"),
        (2, "s2", "f2"),
    ]


def test_rejects_profile_csv_without_fields_column(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError), match="ALL_FIELDS"):
        readers.scan_shape_exports(
            spark, write_text_file(tmp_path / "profile.csv", "DATA_SOURCE,OTHER\na,b\n")
        ).collect()


def make_cache_record(source: str) -> dict:
    return {
        "cache_duration": 60,
        "other": 1,
        "source_request": {"_id": 5, "data_source": source, "fields": ["b", "a"]},
    }


def as_array(records: list[dict]) -> str:
    return json.dumps(records, indent=2)


def as_lines(records: list[dict]) -> str:
    return "\n".join(map(json.dumps, records))


@pytest.mark.parametrize("render", [as_array, as_lines])
def test_catalog_preserves_record_order_across_files(spark, tmp_path, render):
    sources = [f"source{index}" for index in range(30, 0, -1)]
    write_text_file(
        tmp_path / "1.json",
        render([make_cache_record(source) for source in sources[:5]]),
    )
    write_text_file(
        tmp_path / "2.json",
        render([make_cache_record(source) for source in sources[5:]]),
    )
    expected = [
        (position, 60, None, (5, source, ["b", "a"]))
        for position, source in enumerate(sources)
    ]
    assert (
        collect_sorted_rows(readers.scan_cache_catalog(spark, str(tmp_path)))
        == expected
    )


def test_reads_catalog_files_with_mixed_json_formats(spark, tmp_path):
    records = [make_cache_record(f"source{index}") for index in range(15)]
    write_text_file(tmp_path / "1.json", as_array(records[:5]))
    write_text_file(tmp_path / "2.json", as_lines(records[5:9]))
    write_text_file(tmp_path / "3.json", as_lines([records[9:12], records[12:]]))
    catalog_rows = collect_sorted_rows(
        readers.scan_cache_catalog(spark, str(tmp_path)),
        "entry_pos",
        "source_request.data_source",
    )
    assert catalog_rows == [(index, f"source{index}") for index in range(15)]


@pytest.mark.parametrize(
    "trailer",
    [as_array([make_cache_record("b")]), ',"more":[]', "}]} x"],
    ids=["array", "member", "end"],
)
def test_rejects_trailing_text_after_catalog_array(spark, tmp_path, trailer):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED_RECORD|Other text follows"
    ):
        readers.scan_cache_catalog(
            spark,
            write_text_file(
                tmp_path / "c.json", as_array([make_cache_record("a")]) + trailer
            ),
        )


def test_rejects_truncated_catalog(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        readers.scan_cache_catalog(
            spark,
            write_text_file(
                tmp_path / "c.json", json.dumps([make_cache_record("a")] * 2)[:-9]
            ),
        ).collect()


def test_spark_catalog_table_is_conformed_to_declared_schema(spark):
    schema = "note string, source_request struct<fields array<string>, data_source string, _id int>, entry_pos int"
    df = create_df(spark, [("x", (["a"], "ads", 1), 4)], schema)
    df.selectExpr(
        "*", "3600 AS cache_duration", "900 AS refresh_interval"
    ).createOrReplaceTempView("entries")
    assert collect_sorted_rows(readers.scan_cache_catalog(spark, "table:entries")) == [
        entry(4, ["a"])
    ]


def test_catalog_round_trip(spark, tmp_path):
    rows = [
        entry(3, ["b", None, 'q"é']),
        entry(9, None, None, None),
        (12, None, None, None),
        entry(40, []),
    ]
    catalog_df = create_df(spark, rows, "cache_catalog")
    writers.write_cache_catalog(catalog_df, str(tmp_path / "catalog"))
    assert_tables_equal(
        readers.scan_cache_catalog(spark, str(tmp_path / "catalog")), catalog_df
    )


@pytest.mark.parametrize("indents", [(None, None), (2, 2), (None, 2)])
def test_deduplicates_rules_across_overlapping_pages(spark, tmp_path, indents):
    rule = {
        "id": 1,
        "platform": "ads",
        "scope": 7,
        "attachments": [{"account_id": 12, "state": "A"}],
    }
    write_text_file(
        tmp_path / "1.json",
        json.dumps({"data": [rule, {"id": None}]}, indent=indents[0]),
    )
    write_text_file(
        tmp_path / "2.json", json.dumps({"data": [rule, {"id": 2}]}, indent=indents[1])
    )
    assert collect_sorted_rows(readers.scan_rules(spark, str(tmp_path))) == [
        (1, "ads", "7", [("12", "A")]),
        (2, None, None, None),
    ]


def test_rejects_rule_listing_without_data_array(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError), match="no_data_list"):
        readers.scan_rules(
            spark, write_text_file(tmp_path / "rules.json", '{"error": "busy"}')
        )


def test_daily_latency_round_trips_through_both_readers(spark, tmp_path):
    rows = [
        (date(2020, 3, 1), 'a, "b"', 1.25),
        (date(2020, 1, 3), " ads", 0.00001),
        (date(2020, 1, 3), "z", 1 / 3),
    ]
    latency_df = create_df(
        spark, rows, "day date, data_source string, avg_query_time_s double"
    )
    writers.write_daily_latency_csv(latency_df, str(tmp_path))
    lines = next(tmp_path.glob("*.csv")).read_text().splitlines()
    assert lines[:2] == [
        ",DAY,DATA_SOURCE,AVG_QUERY_TIME_S",
        "0,03/01/2020, ads,0.00001",
    ]
    assert_tables_equal(readers.scan_daily_latency(spark, str(tmp_path)), latency_df)
    parsed_df = latency.parse_latency_lines(
        readers.scan_latency_lines(spark, str(tmp_path))
    )
    assert_tables_equal(parsed_df.select(latency_df.columns), latency_df)


def test_invalid_latency_lines_report_first_validation_error(spark):
    expected_errors = {
        '1,29/02/2020,"a, b","1.5"': None,
        ",01/01/2019,a,7": None,
        '1,01/01/2019,"a, b"': "cell_count",
        "1,01/01/2019,a,1,5": "cell_count",
        '1,01/01/2019,"a,1.5': "cell_count",
        "1,29/02/2019,,x": "bad_day",
        "1,1/01/2019,a,1": "bad_day",
        "1,01/01/2019 ,a,1": "bad_day",
        '1,01/01/2019,"",x': "no_source",
        "1,01/01/2019,a,1.": "bad_mean",
        "1,01/01/2019,a,-1": "bad_mean",
        "1,01/01/2019,a,1\r": "bad_mean",
    }
    lines = [
        (1, line_number, text)
        for line_number, text in enumerate(["header", "", *expected_errors], start=1)
    ]
    parsed_df = latency.parse_latency_lines(create_df(spark, lines, "latency_lines"))
    assert (
        dict(collect_sorted_rows(parsed_df, "line_text", "problem")) == expected_errors
    )


def test_legacy_archive_site_is_derived_from_filename(spark, tmp_path):
    write_text_file(tmp_path / "shop.example.txt", "['https://shop.example/a']")
    write_text_file(tmp_path / "a b+c.txt", "[]")
    assert collect_sorted_rows(readers.scan_link_archive(spark, str(tmp_path))) == [
        ("a b+c", "[]"),
        ("shop.example", "['https://shop.example/a']"),
    ]
