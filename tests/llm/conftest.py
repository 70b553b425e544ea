import os
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import connect
from tests.llm.building import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> str:
    """Path to the smallest sample corpus, with edge-case texts appended as both documents and benchmark items."""
    folder = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
        ],
        "benchmark": [
            {"item_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS, 1)
            if text != "a"
        ],
        "labels": [{"doc_id": -1}, {"doc_id": 10**9, "quality": 1}],
    }
    for name, rows in edge_cases.items():
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture
def corpus_duck(corpus_dir):
    with connect(corpus_dir) as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        yield connection
