import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="session")
def sample_texts(larger_data) -> dict[int, str]:
    table = pq.read_table(f"{larger_data}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(larger_data) -> dict[int, int]:
    table = pq.read_table(f"{larger_data}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))
