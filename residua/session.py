"""SparkSession setup and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that can only be applied at session startup.
LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that the cluster configuration can override.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use RocksDB because streaming state (one entry per request, link or account) outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Values in ``settings`` override all other configuration."""
    settings = {**LAUNCH_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("residua").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    defaults = dict(DEFAULT_SETTINGS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if key not in settings and not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
