import pytest

from inkstream.llm.frames import BROADCAST_BYTES_SETTING
from tests.support import plain
from tests.support.session import setting


@pytest.fixture(scope="session")
def documents(data_dir):
    return plain.table(data_dir, "documents")


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins so every lookup uses the code path for large tables."""
    with setting(spark, BROADCAST_BYTES_SETTING, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield
