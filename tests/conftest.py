from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shelfrank.paths import SharedPath
from tests import odd_shop
from tests.support import Stopped, data_folder, write_table

# Jobs on tiny tables finish too quickly to benefit from the JVM's optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries failed tasks once and uses a non-UTC zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def stop(monkeypatch):
    """Inject a failure after a given number of commits, either immediately or just before the next commit marker."""

    @contextmanager
    def inject_failure(after_markers: int, before_next: bool = True):
        original_mark = SharedPath.mark
        written_markers = []

        def failing_mark(path: SharedPath) -> None:
            if len(written_markers) < after_markers:
                original_mark(path)
                written_markers.append(path)
                if before_next or len(written_markers) < after_markers:
                    return
            raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(SharedPath, "mark", failing_mark)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def shop() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_shop() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, records in odd_shop.make_tables().items():
        write_table(data_dir, name, records)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in odd_shop.make_tables():
        write_table(data_dir, name, [])
    return str(data_dir)
