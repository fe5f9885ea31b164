import pytest

from panelcast.folders import Location
from panelcast.limits import MAX_BROADCAST_BYTES, MAX_INLINE_LABELS, MAX_UNSPLIT_ROWS
from panelcast.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        # Tests run many short queries, so fast JVM warm-up matters more than fully optimised code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.log.level": "ERROR",
    }
    session = build_session("panelcast tests", conf)
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Lower every size threshold so that small tables exercise the large-table code paths."""
    limits = {
        MAX_UNSPLIT_ROWS.setting: 8,
        MAX_BROADCAST_BYTES.setting: 0,
        MAX_INLINE_LABELS.setting: 0,
    }
    with settings(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())
