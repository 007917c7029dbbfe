import pytest

from riskloom.session import session_setting
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small test data spans multiple shuffle partitions, like large data."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield
