import random

import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Rows of (doc_id, text) spread over several partitions, with columns whose names clash."""
    def make(rows, schema="doc_id long, text string"):
        df = spark.createDataFrame(rows, schema)
        return df.selectExpr("*", "1 as id", "'x' as label", "2 as n", "'y' as norm").repartition(4)
    return make


@pytest.fixture()
def prose():
    """Made-up text: words drawn from a small vocabulary by a fixed seed."""
    rng = random.Random(3)
    return lambda n, vocabulary=5000: " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
