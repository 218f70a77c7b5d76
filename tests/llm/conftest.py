import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventferry.sources.dataset import Dataset


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Dataset:
    """Return a dataset of 1,000 labeled documents, large enough for training."""
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))
