import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from eventferry.session import build_session
from tests import samples
from tests.support import settings

# On inputs this small, the optimizing JIT compiler costs more than it saves.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def captured_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["captured", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the smallest captured dataset and the edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def plan_runs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[tuple, Future]:
    """Run the plans of a module's selected tests concurrently; on small tables they mostly idle."""

    def run_plan(plan: Callable, dataset_dir: str) -> pa.Table:
        return plan(spark, dataset_dir).toArrow()

    futures = {}
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        for test in request.session.items:
            if test.module is request.module and "plan_result" in test.fixturenames:
                plan, dataset = (
                    test.callspec.params["plan"],
                    test.callspec.params["data_dir"],
                )
                dataset_dir = request.getfixturevalue(f"{dataset}_dir")
                futures[plan, dataset_dir] = pool.submit(run_plan, plan, dataset_dir)
    assert spark.streams.active == []
    return futures


@pytest.fixture
def plan_result(
    plan_runs: dict[tuple, Future], plan: Callable, data_dir: str
) -> pa.Table:
    """Return the result of running the test's ``plan`` on its ``data_dir``."""
    return plan_runs[plan, data_dir].result()


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def many_chunks(spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
    """Disable coalescing of small shuffle partitions so that keys span multiple chunks."""
    monkeypatch.setattr("eventferry.operators.parallelism.MIN_TASK_BYTES", 1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
