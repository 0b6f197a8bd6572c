import pytest

from tests.support.sessions import session_with_config


@pytest.fixture(scope="session")
def small_batches(spark):
    """Return a session that splits even small inputs into multiple Arrow batches."""
    config = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.shuffle.partitions": "3",
    }
    return session_with_config(spark, config)
