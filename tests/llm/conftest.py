import os

import pytest

from orderflow.workspace import session_conf


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since the operators run many small stages with one task per partition."""
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
