import pytest

from tests.support.odd_data import write_fuzz_dataset
from tests.support.plans import record_write_plans
from tests.support.sessions import (
    CLUSTER_LIKE_CONFIG,
    local_session,
    session_with_config,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that simulates cluster-scale shuffling and partitioning on small data."""
    return session_with_config(spark, CLUSTER_LIKE_CONFIG)


@pytest.fixture(scope="session")
def written_plans():
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield record_write_plans(monkeypatch)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small fuzzed input tables containing invalid records, ties and duplicates."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_fuzz_dataset(data_dir)
    return str(data_dir)
