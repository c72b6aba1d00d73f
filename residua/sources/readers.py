"""Readers for each input dataset.

Every input can be a Parquet path, or ``table:NAME`` for a table in Spark's catalog. Inputs that
other tools export as CSV, JSON or plain text can also be read in those formats; the reader detects
the format from the file names and returns the same columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    flatten,
    format_string,
    from_json,
    get_json_object,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from residua import files
from residua.operators.documents import parse_json_records
from residua.operators.joins import join_skewed, lacking, matching
from residua.operators.listings import explode_rules, parse_responses
from residua.operators.ordering import with_row_number
from residua.scratch import materialize
from residua.sources import schemas
from residua.sources.tables import SnapshotTable

CATALOG_PREFIX = "table:"

# Accepted header names for the source and field columns of a profile export.
SOURCE_HEADERS = ("DATA_SOURCE",)
FIELD_HEADERS = ("ALL_FIELDS", "ALL_FIELDSS")


def _is_catalog_path(path: str) -> bool:
    return path.startswith(CATALOG_PREFIX)


def _is_table(spark: SparkSession, path: str) -> bool:
    if _is_catalog_path(path) or path.rstrip("/").endswith(".parquet"):
        return True
    first_file = files.find_first_data_file(spark, path)
    return first_file is None or first_file.endswith(".parquet")


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _is_catalog_path(path):
        target_schema = StructType.fromDDL(schema)
        return (
            spark.table(path.removeprefix(CATALOG_PREFIX))
            .select(target_schema.names)
            .to(target_schema)
        )
    return spark.read.schema(schema).parquet(path)


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.text(path, wholetext=True)
    return text_df.select(
        "_metadata.file_path", "_metadata.file_name", col("value").alias("text")
    )


def _read_json_texts(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path``, position (``place``) and raw ``text`` of each JSON value, including malformed text.

    A file whose first line is a complete value is read as JSON Lines. Any other file is read as a single value.
    """
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("serial")
    )
    lines = spark.read.text(path).filter(col("value").rlike(r"\S"))
    lines = lines.select(
        "_metadata.file_path", position.alias("place"), col("value").alias("text")
    )
    first_lines = lines.groupBy("file_path").agg(
        min_by("text", "place").alias("opening")
    )
    multiline_files = materialize(
        first_lines.filter(get_json_object("opening", "$").isNull()).select("file_path")
    )
    whole_text = array_join(
        sort_array(collect_list(struct("place", "text"))).text, "\n"
    )
    whole_files = (
        matching(lines, multiline_files, ["file_path"])
        .groupBy("file_path")
        .agg(F.min("place"), whole_text)
    )
    return lacking(lines, multiline_files, ["file_path"]).union(whole_files)


def _resolve_latest_version_path(spark: SparkSession, path: str) -> str:
    latest = None if _is_catalog_path(path) else SnapshotTable(spark, path).latest()
    return latest.path if latest else path


def count_splits(spark: SparkSession, path: str, schema: str) -> int:
    """Return the number of input splits in a table, as a proxy for its size."""
    return _read_table(spark, path, schema).rdd.getNumPartitions()


def repartition_small_input(
    df: DataFrame, keys: Sequence[str], static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition an input with very few splits across all cores to parallelize expensive parsing.

    Text compresses so well that a file of a few megabytes can occupy one core for a long time.
    A large input has many splits and is not shuffled. For a stream, the split count comes from
    ``static_df``, a batch read of the existing files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_splits = (df if static_df is None else static_df).rdd.getNumPartitions()
    return df.repartition(parallelism, *keys) if 0 < 2 * n_splits <= parallelism else df


def scan_request_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw request log."""
    return repartition_small_input(
        _read_table(spark, path, schemas.REQUEST_LOG_SCHEMA), ["request_id"]
    )


def is_typed_requests_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a table written by ``extract_requests`` rather than a raw log."""
    return not _is_catalog_path(path) and bool(files.glob(spark, f"{path}/part=typed"))


def scan_typed_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the successfully parsed rows of the typed requests table, which is partitioned by ``day``."""
    return _read_table(spark, f"{path}/part=typed", schemas.TYPED_REQUESTS_SCHEMA)


def _read_csv_records(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read CSV records as ``cells`` arrays. A column named ``raw`` captures the text of records with extra fields."""
    schema = ", ".join(f"{name} string" for name in columns)
    records = spark.read.csv(
        path, schema=schema, multiLine=True, escape='"', columnNameOfCorruptRecord="raw"
    )
    record_id = monotonically_increasing_id()
    return records.select(
        "_metadata.file_path", record_id.alias("serial"), array(*columns).alias("cells")
    )


def scan_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the source and field list columns of request profiles exported as CSV.

    Values may span lines. The two columns are resolved from each file's header, and all
    others are ignored. ``row_id`` is ordered by file name and position within the file.
    """
    n_commas = min_by(regexp_count(col("cells")[1], lit(",")), "serial").alias(
        "n_commas"
    )
    header_commas = (
        _read_csv_records(spark, path, ["cell", "raw"])
        .groupBy("file_path")
        .agg(n_commas)
    )
    n_columns = (header_commas.agg(F.max("n_commas")).first()[0] or 0) + 1
    records = materialize(
        _read_csv_records(spark, path, [f"cell_{index}" for index in range(n_columns)])
    )
    header_ids = records.groupBy("file_path").agg(F.min("serial").alias("serial"))
    headers = records.join(header_ids, ["file_path", "serial"]).toDF(
        "file_path", "header_serial", "header"
    )

    def get_cell_by_header(names: tuple[str, ...]) -> Column:
        position = array_position(
            transform("header", lambda name: name.isin(*names)), True
        )
        missing_column_error = raise_error(
            format_string(f"%s has no column {' or '.join(names)}", "file_path")
        )
        return when(position > 0, element_at("cells", position.cast("int"))).otherwise(
            missing_column_error
        )

    data_rows = (
        join_skewed(records, headers, ["file_path"])
        .filter(col("serial") > col("header_serial"))
        .select(
            "file_path",
            "serial",
            get_cell_by_header(SOURCE_HEADERS),
            get_cell_by_header(FIELD_HEADERS),
        )
        .toDF("file_path", "serial", "data_source", "all_fields")
    )
    return with_row_number(data_rows, ["file_path", "serial"], "row_id").select(
        "row_id", "data_source", "all_fields"
    )


def scan_shape_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported request profile from Parquet or CSV."""
    if _is_table(spark, path):
        return repartition_small_input(
            _read_table(spark, path, schemas.SHAPE_EXPORTS_SCHEMA), ["row_id"]
        )
    return scan_profile_csv(spark, path)


def scan_cache_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the cache catalog from Parquet, JSON Lines or the caching tool's JSON arrays.

    Files in both JSON formats may be mixed. Entries keep their ``entry_pos`` if all have one, and are
    otherwise numbered from 0 by file name and position within the file. Malformed JSON fails
    the read, since a partial catalog would make cached models look uncached. An array is parsed by a
    single task, so a large catalog should use one of the other two formats.
    """
    path = _resolve_latest_version_path(spark, path)
    if _is_table(spark, path):
        return _read_table(spark, path, schemas.CACHE_CATALOG_SCHEMA)
    parse_error = raise_error(
        format_string("Other text follows a JSON value in %s", "file_path")
    )
    entries = posexplode(
        coalesce(
            parse_json_records(col("text"), schemas.CACHE_CATALOG_SCHEMA), parse_error
        )
    )
    parsed = materialize(
        _read_json_texts(spark, path).select(
            "file_path", "place", entries.alias("index", "entry")
        )
    )
    if parsed.filter(col("entry.entry_pos").isNull()).isEmpty():
        return parsed.select("entry.*")
    return with_row_number(parsed, ["file_path", "place", "index"], "number").select(
        (col("number") - 1).alias("entry_pos"),
        "entry.cache_duration",
        "entry.refresh_interval",
        "entry.source_request",
    )


def scan_cache_config(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of cache records, returning each record's model and its raw text as ``config_json``."""
    record = from_json("value", schemas.CACHE_CONFIG_SCHEMA)
    records = spark.read.text(path).select(
        record.source_request.alias("model"), col("value").alias("config_json")
    )
    return records.select("model.*", "config_json")


def scan_field_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Read the table of known fields."""
    return _read_table(spark, path, schemas.FIELD_TAXONOMY_SCHEMA)


def scan_daily_latency(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV exports of daily latency; a malformed line fails the read."""
    schema = "row_index bigint, day date, data_source string, avg_query_time_s double"
    series = spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        dateFormat="dd/MM/yyyy",
        mode="FAILFAST",
    )
    return series.drop("row_index")


def scan_latency_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read daily latency exports as raw lines, from Parquet or directly from the CSV files.

    File name order determines which export is more recent.
    """
    if _is_table(spark, path):
        return repartition_small_input(
            _read_table(spark, path, schemas.LATENCY_LINES_SCHEMA),
            ["file_id", "line_no"],
        )
    numbered = with_row_number(_read_whole_files(spark, path), ["file_path"], "file_id")
    lines = numbered.select(
        "file_id", posexplode(split("text", r"\r?\n")).alias("index", "line_text")
    )
    return lines.select("file_id", (col("index") + 1).alias("line_no"), "line_text")


def scan_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read the advertising accounts."""
    return _read_table(spark, path, schemas.AD_ACCOUNTS_SCHEMA)


def scan_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot of the rules from Parquet or from JSON listings with a ``data`` list.

    A listing is a whole file or one line of a file. Rules on overlapping pages are deduplicated
    and their attachments merged. An invalid listing fails the read, since its accounts
    would look unattached.
    """
    path = _resolve_latest_version_path(spark, path)
    if _is_table(spark, path):
        return _read_table(spark, path, schemas.ACCOUNT_RULES_SCHEMA)
    responses = _read_json_texts(spark, path).selectExpr(
        "file_path", "200 AS http_status", "text AS body"
    )
    pages = parse_responses(responses)
    listing_error = raise_error(
        format_string("Unusable rule listing (%s) in %s", "problem", "file_path")
    )
    validated = pages.select(
        when(col("problem").isNull(), col("rules"))
        .otherwise(listing_error)
        .alias("rules")
    )
    attachments = when(
        count("attachments") > 0, flatten(sort_array(collect_set("attachments")))
    )
    return materialize(
        explode_rules(validated)
        .groupBy("id", "platform", "scope")
        .agg(attachments.alias("attachments"))
    )


def scan_rule_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored response pages of previous rule listings."""
    return repartition_small_input(
        _read_table(spark, path, schemas.RULE_RESPONSES_SCHEMA), ["response_id"]
    )


def scan_rule_calls(spark: SparkSession, path: str) -> DataFrame:
    """Read the calls that previous assignment runs sent to the rule service."""
    return _read_table(spark, path, schemas.RULE_CALLS_SCHEMA)


def scan_page_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshots of polled pages."""
    return repartition_small_input(
        _read_table(spark, path, schemas.PAGE_SNAPSHOTS_SCHEMA), ["site", "poll_seq"]
    )


def scan_link_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the legacy watcher's serialized link lists from Parquet or from files named ``SITE.txt``."""
    if _is_table(spark, path):
        return _read_table(spark, path, schemas.LINK_ARCHIVES_SCHEMA)
    file_name = url_decode(replace("file_name", lit("+"), lit("%2B")))
    site = regexp_replace(file_name, r"\.txt\z", "")
    return _read_whole_files(spark, path).select(
        site.alias("site"), col("text").alias("archive_text")
    )
