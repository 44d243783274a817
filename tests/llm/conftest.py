from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """A session whose Python workers can import the library."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])
    return spark
