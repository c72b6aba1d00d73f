"""Test that executors need only the third-party dependencies, not this package."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline

DRIVER_SCRIPT = """
import importlib.util, inspect, sys
from concurrent.futures import ThreadPoolExecutor

repository, data_dir, shared = sys.argv[1:]
sys.path.insert(0, repository)
import corpus_pipeline
from residua import build_session
from residua.llm import queries
from residua.llm.chat_audit import chat_digests

def long_chat(spark, data_dir):
    return chat_digests(spark.range(600).selectExpr("1 conv_id", "id turn", "'user' role", "'hello' text"))

spark = build_session("local[4]", {"spark.checkpoint.dir": shared, "spark.driver.memory": "3g"})
print("importable", spark.sparkContext.range(1).map(lambda _: bool(importlib.util.find_spec("residua"))).first())
public = [each for name, each in inspect.getmembers(queries, inspect.isfunction) if not name.startswith("_")]
jobs = [each for each in public if list(inspect.signature(each).parameters) == ["spark", "data_dir"]]
with ThreadPoolExecutor(4) as pool:
    results = pool.map(lambda job: job(spark, data_dir).collect(), [corpus_pipeline.run, long_chat, *jobs])
    print("ran", sum(map(bool, results)))
"""


def test_every_query_runs_on_workers_that_cannot_import_the_package(
    data_root, tmp_path
):
    args = (
        Path(corpus_pipeline.__file__).parent,
        data_root / "sf0.001",
        tmp_path / "shared",
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", DRIVER_SCRIPT, *args]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=1800
    )
    assert "ran 14" in result.stdout, result.stderr[-3000:]
    if "importable True" in result.stdout:
        pytest.skip("The package is installed, so the workers could import it.")
