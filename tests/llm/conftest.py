import pytest

from tests.llm.samples import write_corpus
from tests.support import configured


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture
def as_if_large(spark):
    """Force multiple Arrow batches, multiple partitions and shuffle joins on small inputs."""
    settings = {
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
    }
    with configured(spark, settings):
        yield
