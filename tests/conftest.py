"""Shared fixtures for the Spark session and the test data directories."""

import json
import os
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pytest

from residua import build_session

EXCLUDED_EVENTS = [
    *(
        f"SparkListener{event}"
        for event in (
            "JobStart",
            "StageSubmitted",
            "StageCompleted",
            "TaskStart",
            "TaskEnd",
        )
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def event_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_dir):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "2",
        "spark.driver.memory": "8g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def plans_of(spark, event_dir):
    """Yield a function that reads physical plans from Spark's event log, optionally filtered by job description."""
    plans = defaultdict(list)
    with next(event_dir.glob("local-*")).open() as event_log:

        def read_plans(description: str | None = None) -> list[str]:
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            for line in event_log.readlines():
                if "SparkListenerSQLExecutionStart" in line[:99]:
                    event = json.loads(line)
                    plans[event["description"]].append(event["physicalPlanDescription"])
            return (
                plans[description]
                if description
                else [plan for job_plans in plans.values() for plan in job_plans]
            )

        yield read_plans


@pytest.fixture(scope="session")
def with_settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(settings):
        original_conf = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf
