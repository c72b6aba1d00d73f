"""Daily latency time series, trends and legacy export ingestion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    try_divide,
    unix_date,
    when,
)

SERIES_KEY = ["day", "data_source"]

LATENCY_HISTORY_SCHEMA = "day date, data_source string, avg_query_time_s double, origin string, file_id bigint, n_file_values bigint"

_CSV_CELL_PATTERN = r'((?:"(?:[^"]++|"")*+"?+)?+[^,]*+)'
_CSV_LINE_PATTERN = r"\A" + ",".join([_CSV_CELL_PATTERN] * 4) + r"\z"


def _daily_totals(source_requests: DataFrame) -> DataFrame:
    return source_requests.groupBy(
        col("created_at").cast("date").alias("day"), "data_source"
    ).agg(count("*").alias("n_requests"), F.sum("elapsed_ms").alias("total_ms"))


def mean_seconds(total_ms: Column, n_requests: Column) -> Column:
    """Compute mean latency in seconds. The denominator includes requests with null latency."""
    return try_divide(total_ms / 1000, n_requests)


def daily_source_latency(source_requests: DataFrame) -> DataFrame:
    """Compute the request count and mean latency per day and source."""
    mean_latency = mean_seconds(col("total_ms"), col("n_requests"))
    return _daily_totals(source_requests).select(
        *SERIES_KEY, "n_requests", mean_latency.alias("avg_query_time_s")
    )


def latency_trend(source_requests: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each source's daily mean latency with a rolling baseline over the preceding calendar days."""
    baseline_window = (
        Window.partitionBy("data_source")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_requests = coalesce(F.sum("n_requests").over(baseline_window), lit(0))
    trend = _daily_totals(source_requests).select(
        *SERIES_KEY,
        mean_seconds(col("total_ms"), col("n_requests")).alias("avg_query_time_s"),
        baseline_requests.alias("baseline_requests"),
        mean_seconds(F.sum("total_ms").over(baseline_window), baseline_requests).alias(
            "baseline_s"
        ),
    )
    return trend.withColumn("ratio", try_divide("avg_query_time_s", "baseline_s"))


def _extract_csv_cell(line: Column, position: int) -> Column:
    cell = regexp_extract(line, _CSV_LINE_PATTERN, position)
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def parse_latency_lines(lines: DataFrame) -> DataFrame:
    """Parse legacy export data lines into typed columns. Invalid lines get a ``problem`` code and null values."""
    line = col("line_text")
    cells = lines.filter((col("line_no") != 1) & (line != "")).withColumns(
        {
            "day_text": _extract_csv_cell(line, 2),
            "source_text": _extract_csv_cell(line, 3),
            "mean_text": _extract_csv_cell(line, 4),
        }
    )
    date_regex = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})\z"
    day = when(
        cells.day_text.rlike(date_regex),
        regexp_replace("day_text", date_regex, "$3-$2-$1").try_cast("date"),
    )
    error_code = (
        when(~line.rlike(_CSV_LINE_PATTERN), "cell_count")
        .when(day.isNull(), "bad_day")
        .when(cells.source_text == "", "no_source")
        .when(~cells.mean_text.rlike(r"\A\d+(\.\d+)?\z"), "bad_mean")
    )
    values = {
        "day": day,
        "data_source": cells.source_text,
        "avg_query_time_s": cells.mean_text.try_cast("double"),
    }
    return cells.withColumn("problem", error_code).select(
        "file_id",
        "line_no",
        *(
            when(col("problem").isNull(), value).alias(name)
            for name, value in values.items()
        ),
        "problem",
        "line_text",
    )


def history_from_files(parsed_lines: DataFrame) -> DataFrame:
    """Build history rows from the last valid line of the latest export for each day and source."""
    return (
        parsed_lines.filter(col("problem").isNull())
        .groupBy(*SERIES_KEY)
        .agg(
            max_by("avg_query_time_s", struct("file_id", "line_no")).alias(
                "avg_query_time_s"
            ),
            lit("file").alias("origin"),
            F.max("file_id").alias("file_id"),
            count("*").alias("n_file_values"),
        )
    )


def history_from_log(series: DataFrame) -> DataFrame:
    """Convert the daily series to history rows, dropping null means."""
    return series.dropna(subset="avg_query_time_s").select(
        *SERIES_KEY,
        "avg_query_time_s",
        lit("log").alias("origin"),
        lit(None).cast("bigint").alias("file_id"),
        lit(0).cast("bigint").alias("n_file_values"),
    )


def upsert_latency_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert into the history, preferring log rows over file rows, then later files, then incoming rows.

    File-based updates are expected to cover all exports to date, so their counts replace the stored ones.
    """
    precedence = struct(col("origin") == "log", "file_id", "is_new")
    return (
        history.withColumn("is_new", lit(False))
        .unionByName(updates.withColumn("is_new", lit(True)))
        .groupBy(*SERIES_KEY)
        .agg(
            max_by(struct("avg_query_time_s", "origin", "file_id"), precedence).alias(
                "winner"
            ),
            F.max("n_file_values").alias("n_file_values"),
        )
        .select(*SERIES_KEY, "winner.*", "n_file_values")
    )
