"""Synthetic document fixtures shared by the corpus tests."""

import os
from random import Random

import pytest

from residua.llm import filler
from tests.llm.support import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return typical rows plus nulls in every column, blank, long and non-ASCII texts, and duplicate texts and IDs."""
    rng = Random(1)
    texts = [filler.generate_sentences(rng, 8, 40) for _ in range(40)]
    texts += [
        "",
        " \t\r\n",
        "one",
        "Ünï cödé 😀 no\xa0break\x1cend",
        filler.generate_sentences(rng, 4000, 4000),
    ]
    texts += [
        texts[0],
        texts[1].replace(" ", "\n "),
        f"{texts[2]} tail",
        "again " * 300,
    ]
    rows = [
        (index, text, "en", f"source{index % 4}", len(text))
        for index, text in enumerate(texts)
    ]
    return rows + [
        rows[3],
        (4, "another text under the same id", "en", "source0", 30),
        (-5, texts[6], None, None, None),
        (None, texts[7], "en", "source1", 0),
        (2**40, None, "en", None, None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    spark.createDataFrame(odd_rows, DOCUMENTS_SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
