import os

import pytest

from chainledger.llm import frames


@pytest.fixture
def frame(spark):
    """Builds a small DataFrame from rows and a schema, over several partitions."""
    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    """Batches of a few rows, so that small tables cross their borders."""
    monkeypatch.setattr(frames, "BATCH_ROWS", 3)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
