"""Helpers for building small tables and comparing results."""

import importlib
import json
import math
import os
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from residua.plans.registry import get_named_queries
from residua.sources.schemas import TABLE_SCHEMAS

QUERIES = get_named_queries()

START_TIME = datetime(2020, 2, 3)


def get_query_sql(name: str) -> str | None:
    """Return the DuckDB SQL for a named query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def add_stream_file(source_dir: Path, table: pa.Table) -> str:
    """Add a Parquet file to a streaming source directory, giving it the latest modification time."""
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(table, source_dir / f"{file_index:04d}.parquet")
    os.utime(
        source_dir / f"{file_index:04d}.parquet", (1_600_000_000 + file_index,) * 2
    )
    return str(source_dir)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error in sums."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual, *sort_columns),
        collect_sorted_rows(expected, *sort_columns),
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def info(
    sources=("ads",),
    fields=("spend",),
    elapsed=1000,
    extra=None,
    comparison=None,
    filters=None,
    **overrides,
) -> str:
    """Build the ``info`` JSON payload, by default for a successful production request."""
    subrequest = {
        "properties": {"data_sources": sources},
        "fields": fields,
        "scope": {"filters": filters},
    }
    request = {
        "origin": {"system": overrides.pop("system", "production_data")},
        "subrequests": [subrequest, *overrides.pop("later", ())],
        "comparison": {"fields": comparison},
    }
    document = {
        "status": "successful",
        "request": request,
        "data_request": {"fields": extra},
    }
    return json.dumps(
        {
            **document,
            "metrics_internal": {"executor_time_elapsed": elapsed},
            **overrides,
        }
    )


def make_log_rows(
    documents: list[str | None], interval: timedelta = timedelta(minutes=1)
) -> list[tuple]:
    """Build one request log row per JSON document, with timestamps ``interval`` apart."""
    return [
        (i, 7, START_TIME + i * interval, START_TIME + i * interval, text)
        for i, text in enumerate(documents)
    ]


def entry(
    position: int,
    fields: list | None,
    source: str | None = "ads",
    model_id: int | None = 1,
    duration=3600,
):
    """Build a cache catalog row."""
    return position, duration, 900, (model_id, source, fields)


def page(*links: str) -> str:
    """Build an HTML page containing the given product links."""
    return "<html><body>" + "".join(
        f'<a class="look_for_me" href="{link}">item</a>' for link in links
    )


def make_poll_row(
    site: str,
    seq: int,
    *links: str,
    stored: int | None = None,
    status: int | None = 200,
) -> tuple:
    """Build a page snapshot row, fetched ``seq`` minutes and stored ``stored`` minutes after ``START_TIME``."""
    stored_at = START_TIME + timedelta(minutes=seq if stored is None else stored)
    return (
        site,
        seq,
        START_TIME + timedelta(minutes=seq),
        stored_at,
        status,
        page(*links),
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    raise SimulatedCrash("stopped for the test")


def discard(path: str) -> None:
    """Delete a directory; an example ``on_superseded`` callback."""
    shutil.rmtree(path.removeprefix("file:"))


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all text part files, in filename order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def prepare_job_paths(tmp_path: Path, **rows_by_table: list[tuple]) -> tuple[str, ...]:
    """Write the tables to a new directory and return their paths, followed by the test's output directory."""
    input_dir = write_tables(
        tmp_path / f"input{len(list(tmp_path.iterdir()))}", **rows_by_table
    )
    return *(f"{input_dir}/{name}.parquet" for name in rows_by_table), str(
        tmp_path / "out"
    )
