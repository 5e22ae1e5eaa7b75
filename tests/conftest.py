import os
import threading
from contextlib import contextmanager
from pathlib import Path

import pytest

from closebook import Snapshot, Warehouse, build_session
from closebook.filesystem import Location
from closebook.schema import DECLARED_TABLES
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_scalable
from tests.support.rows import write_snapshot

EXECUTOR_LOSS_INTERVAL_SECONDS = 1.5


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST, far from UTC, exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable broadcast joins and AQE partition coalescing so small tables are shuffled like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward") / "with space [1] 50%",
        **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="module")
def scalable_plans(spark):
    """Fail any write or collect whose plan has a Cartesian product or moves all rows to a single partition."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_collect = df_class.collect
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: original_write(assert_scalable(df)))
        )
        patch.setattr(
            df_class, "collect", lambda df: original_collect(assert_scalable(df))
        )
        yield


@pytest.fixture
def snapshot_of(spark, tmp_path_factory):
    """Return a factory that builds a snapshot from row lists keyed by table name. Omitted tables are empty."""
    return lambda **tables: Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("snapshot"), **tables)
    )


@pytest.fixture
def warehouse_of(snapshot_of, tmp_path_factory):
    """Return a factory that builds a warehouse from row lists keyed by table name."""

    def build_warehouse(**tables):
        root = tmp_path_factory.mktemp("warehouse") / "with space {1}"
        return Warehouse.adopt(
            snapshot_of(**tables), str(root), [DECLARED_TABLES[name] for name in tables]
        )

    return build_warehouse


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that allows ``after`` commits, then injects and expects a failure before the next."""

    @contextmanager
    def inject_commit_failure(after=0):
        original_commit = Location.create_text
        allowed_commits = iter(range(after))

        def commit_or_fail(location, text):
            if next(allowed_commits, None) is None:
                raise OSError("stopped by the test")
            return original_commit(location, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "create_text", commit_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture
def losing_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss():
        while not stop_event.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_thread = threading.Thread(target=simulate_executor_loss)
    fault_thread.start()
    yield
    stop_event.set()
    fault_thread.join()
