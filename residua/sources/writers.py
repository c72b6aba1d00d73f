"""Writers that export results for users and downstream tools. Each overwrites its previous output."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, expr, to_json

from residua import files
from residua.operators.ordering import with_row_number
from residua.operators.profile import MEASURES, sort_profile

_LOG = logging.getLogger(__name__)

_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a scan of it."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partitions: DataFrame) -> DataFrame:
    """Overwrite the given partitions of a table with ``df``, and return a scan of the whole table.

    ``partitions`` is a single-column DataFrame of partition values. Those with no rows in ``df`` are truncated.
    """
    spark, (partition_col,) = df.sparkSession, partitions.columns
    if files.exists(spark, path):
        for (value,) in partitions.subtract(df.select(partition_col)).toLocalIterator():
            df.drop(partition_col).limit(0).write.parquet(
                f"{path}/{partition_col}={value}", mode="overwrite"
            )
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_col
    )
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def write_profile_csv(shapes: DataFrame, path: str) -> None:
    """Export request shapes by source, slowest first, with the source and field lists serialized as JSON."""
    export = sort_profile(shapes).select(
        to_json("sources").alias("DATA_SOURCE"),
        to_json("all_fields").alias("ALL_FIELDS"),
        *(col(measure).alias(measure.upper()) for measure in MEASURES),
    )
    export.write.options(**_CSV_WRITE_OPTIONS).csv(path, mode="overwrite")


def write_daily_latency_csv(series: DataFrame, path: str) -> None:
    """Export daily latency with an unnamed index column, day-first dates and no scientific notation."""
    export = (
        with_row_number(series, ["day", "data_source"], "number")
        .sortWithinPartitions("number")
        .select(
            (col("number") - 1).alias(""),
            date_format("day", "dd/MM/yyyy").alias("DAY"),
            col("data_source").alias("DATA_SOURCE"),
            expr("format_number(avg_query_time_s, '0.0###############')").alias(
                "AVG_QUERY_TIME_S"
            ),
        )
    )
    export.write.options(emptyValue="", **_CSV_WRITE_OPTIONS).csv(
        path, mode="overwrite"
    )


def write_cache_config(recommendations: DataFrame, path: str) -> None:
    """Write one JSON cache record per line."""
    recommendations.select("config_json").write.mode("overwrite").text(path)


def write_validation_requests(requests: DataFrame, path: str) -> None:
    """Write one JSON validator request per line."""
    requests.select("payload").write.mode("overwrite").text(path)


def write_cache_catalog(catalog: DataFrame, path: str) -> None:
    """Write a catalog as JSON Lines with its nested schema. ``entry_pos`` preserves the order across files."""
    catalog.sortWithinPartitions("entry_pos").write.json(
        path, mode="overwrite", ignoreNullFields=False
    )


def write_report(summary: DataFrame, path: str) -> None:
    """Write a one-row summary as JSON and log it."""
    summary.write.json(path, mode="overwrite", ignoreNullFields=False)
    if _LOG.isEnabledFor(logging.INFO):
        _LOG.info("%s: %s", path, summary.sparkSession.read.text(path).first().value)
