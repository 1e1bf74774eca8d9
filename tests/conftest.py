import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from rentlens.queries.index import all_queries
from rentlens.session import get_or_create_session
from tests.market import write_edge_case_market

JVM_OPTIONS = "-XX:+UseParallelGC -XX:MetaspaceSize=512m -Xms2g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A session that simulates large inputs: auto-broadcast is disabled and cities are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.rentlens.taskRows", "100")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 1
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> Path:
    """A directory containing the smallest sample dataset with edge-case rows added."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_market(sample_dir / "sf0.001", folder)
    return folder


class QueryResults:
    """Caches query results. Queries run concurrently because small jobs leave most cores idle."""

    def __init__(self, spark, folder: Path, pool: ThreadPoolExecutor):
        self.spark = spark
        self.folder = str(folder)
        self.pool = pool
        self.started: dict[str, Future] = {}

    def start(self, *names: str) -> None:
        for name in names:
            if name not in self.started:
                self.started[name] = self.pool.submit(self._run, name)

    def __getitem__(self, name: str) -> pa.Table:
        """Return a query's result, running it synchronously if it has not started yet."""
        if name not in self.started or self.started[name].cancel():
            future = Future()
            future.set_result(self._run(name))
            self.started[name] = future
        return self.started[name].result()

    def _run(self, name: str) -> pa.Table:
        return all_queries()[name](self.spark, self.folder).toArrow()


@pytest.fixture(scope="session")
def pool(spark):
    executor = ThreadPoolExecutor(max_workers=4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def odd_results(spark, odd_dir, pool) -> QueryResults:
    return QueryResults(spark, odd_dir, pool)


@pytest.fixture(scope="session")
def sample_results(spark, sample_dir, pool) -> QueryResults:
    """Query results on sf0.01, whose cities have enough data to train models."""
    return QueryResults(spark, sample_dir / "sf0.01", pool)


@pytest.fixture(scope="session", autouse=True)
def start_marked_queries(request):
    """Prefetch the queries named in the selected tests' markers while earlier tests run."""
    for item in request.session.items:
        for fixture_name in ("odd_results", "sample_results"):
            for marker in item.iter_markers(fixture_name):
                request.getfixturevalue(fixture_name).start(*marker.args)
