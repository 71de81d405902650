import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.model.classifier import train_on_reviews
from starsift.sources.models import ModelStore
from starsift.sources.tables import open_texts
from tests import awkward

# The tests run thousands of tiny jobs, so Spark is tuned for startup time rather than throughput.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a fractional-hour UTC offset to expose any dependence on local time.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the sample dataset of 6,000 reviews."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in awkward.TABLES}
    )


@pytest.fixture(scope="session")
def model(spark, data_dir):
    """The default model, trained on the sample dataset's training split."""
    return train_on_reviews(open_texts(spark, data_dir))


@pytest.fixture(scope="session")
def model_path(spark, model, tmp_path_factory) -> str:
    """Path to a model store containing ``model`` as version 1. Tests must not write to it."""
    path = str(tmp_path_factory.mktemp("model"))
    ModelStore(spark, path).save(model)
    return path
