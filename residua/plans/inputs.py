"""Input tables for the named queries, stored as ``NAME.parquet`` in a single directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from residua.jobs.request_log import kept_requests
from residua.operators.assignment import normalize_accounts
from residua.operators.demand import uncached_demand
from residua.operators.link_watch import distinct_polls
from residua.operators.models import export_models
from residua.operators.requests import modelled_requests, sourced_requests
from residua.sources import readers


def table(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class InputTables:
    """Readers for the tables in a data directory and the derived DataFrames shared across queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def _read(
        self, reader: Callable[[SparkSession, str], DataFrame], name: str
    ) -> DataFrame:
        return reader(self._spark, table(self._data_dir, name))

    def log(self) -> DataFrame:
        """Read the raw request log."""
        return self._read(readers.scan_request_log, "request_log")

    def requests(self) -> DataFrame:
        """Return successful production requests, parsed into typed columns."""
        return self._read(kept_requests, "request_log")

    def sourced_requests(self) -> DataFrame:
        """Return the filtered requests that have a source label."""
        return sourced_requests(self.requests())

    def modelled_requests(self) -> DataFrame:
        """Return the filtered requests that map to a model."""
        return modelled_requests(self.requests())

    def uncached_demand(self) -> DataFrame:
        """Aggregate request traffic for each model missing from the catalog."""
        return uncached_demand(self.modelled_requests(), self.catalog())

    def exports(self) -> DataFrame:
        """Read the exported profile rows."""
        return self._read(readers.scan_shape_exports, "shape_exports")

    def exported_models(self) -> DataFrame:
        """Return the model for each exported row."""
        return export_models(self.exports())

    def catalog(self) -> DataFrame:
        """Read the nested cache catalog."""
        return self._read(readers.scan_cache_catalog, "cache_catalog")

    def taxonomy(self) -> DataFrame:
        """Read the taxonomy of known fields."""
        return self._read(readers.scan_field_taxonomy, "field_taxonomy")

    def accounts(self) -> DataFrame:
        """Read and normalise the ad accounts."""
        return normalize_accounts(self._read(readers.scan_accounts, "ad_accounts"))

    def rules(self) -> DataFrame:
        """Read the current account rules with their nested schema."""
        return self._read(readers.scan_rules, "account_rules")

    def responses(self) -> DataFrame:
        """Read the stored response pages from previous rule listings."""
        return self._read(readers.scan_rule_responses, "rule_responses")

    def snapshots(self) -> DataFrame:
        """Read the snapshots of polled pages."""
        return self._read(readers.scan_page_snapshots, "page_snapshots")

    def polls(self) -> DataFrame:
        """Return deduplicated polls with their extracted links."""
        return distinct_polls(self.snapshots())
