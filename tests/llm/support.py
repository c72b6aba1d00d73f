"""Helpers for the corpus tests."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "key",
        "KEY_",
        "fields",
        "size",
        "copy",
        "copies",
        "queue",
        "first",
        "lone",
        "marks",
        "id",
        "rank",
        "place",
    ),
    *(
        "score",
        "label",
        "features",
        "spans",
        "kept",
        "n_words",
        "fingerprint",
        "piece",
        "order",
        "offset",
        "a.b",
    ),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(query: str, data_dir: str, *tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(query).to_arrow_table()
