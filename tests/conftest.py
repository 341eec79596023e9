import os
from contextlib import contextmanager

import pytest

from studytrail.session import build_session, session_settings
from studytrail.sources.versioned import CommitLog
from tests.awkward_tables import EdgeCaseTables, write_tables
from tests.landed_files import write_catalog


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "studytrail tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Fail any plan that needs a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_dir(request):
    """Return the data directory selected by the test's indirect parameter."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given rows, with all other tables empty."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path / "given", **tables)
    )


@pytest.fixture
def catalog(tmp_path):
    return write_catalog(tmp_path)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects and expects a failure just before a table's commit."""

    @contextmanager
    def inject_failure(table):
        original_commit = CommitLog.commit

        def commit_or_fail(self, pending):
            if self.path.endswith(f"/{table}"):
                raise RuntimeError("stopped by the test")
            original_commit(self, pending)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(CommitLog, "commit", commit_or_fail)
            yield

    return inject_failure


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and auto-broadcast joins to simulate large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
