"""Spark session and test data fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pyarrow.parquet as pq
import pytest

from inkstream.sources.lines import TRIGGER_BYTES_SETTING
from tests.support.session import local_session, setting


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def small_blocks(spark):
    """Force ordered operators to split even small groups into many blocks."""
    with setting(spark, "spark.inkstream.minBlockRows", "8"):
        yield


@pytest.fixture
def by_feed(spark, data_dir, tmp_path):
    """Yield a data directory with message lines partitioned by feed into three files, streamed one per trigger."""
    lines = pq.read_table(f"{data_dir}/message_lines.parquet")
    tables_dir = tmp_path / "tables"
    (tables_dir / "message_lines.parquet").mkdir(parents=True)
    for partition_id in range(3):
        partition = lines.filter(lines["feed_id"].to_numpy() % 3 == partition_id)
        pq.write_table(
            partition, tables_dir / f"message_lines.parquet/{partition_id}.parquet"
        )
    for name in ("glyph_classes", "model_weights"):
        (tables_dir / f"{name}.parquet").symlink_to(
            os.path.abspath(f"{data_dir}/{name}.parquet")
        )
    with setting(spark, TRIGGER_BYTES_SETTING, "1"):
        yield str(tables_dir)
