import threading

import pytest

from tests.shops import make_edge_case_shop, make_minimal_shop
from tests.support import write_shop
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        # Otherwise hundreds of tiny state stores would each preallocate megabytes of disk.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # Disable the C2 JIT compiler: test queries are too short to amortize its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def miniature(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("miniature"), **make_minimal_shop())


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **make_edge_case_shop())


@pytest.fixture
def losing_shuffle_output(spark):
    scheduler = spark._jsc.sc().dagScheduler()
    host = spark.conf.get("spark.driver.host")
    stop_event = threading.Event()

    def simulate_worker_losses() -> None:
        for _ in range(20):
            if not stop_event.wait(0.3):
                scheduler.workerRemoved("worker", host, "simulated loss")

    thread = threading.Thread(target=simulate_worker_losses)
    thread.start()
    yield
    stop_event.set()
    thread.join()
