import os
from contextlib import contextmanager
from itertools import count

import pytest

from haulwatch.session import create_session
from haulwatch.sources.tables import DataFolder
from haulwatch.sources.versions import Version
from tests.awkward_tables import write_edge_case_tables
from tests.plans import without_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone. Adelaide has a half-hour UTC offset
        # and a DST transition in the middle of the sample data.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = create_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """Return the smallest generated dataset."""
    return DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample(spark):
    return DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Create small edge-case tables with many ties, nulls, boundary values and unusual strings."""
    return DataFolder(spark, write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def awkward_model(awkward):
    return awkward.model()


@pytest.fixture
def folder(tmp_path):
    """Return a temporary output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def stopping_at_commit(monkeypatch):
    """Return a context manager that simulates a crash just before the n-th commit."""

    @contextmanager
    def simulate_crash(fail_at: int = 1):
        original_commit = Version.commit
        call_counter = count(1)

        def commit_or_raise(version, **metadata):
            if next(call_counter) >= fail_at:
                raise ConnectionError("made-up crash")
            original_commit(version, **metadata)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(Version, "commit", commit_or_raise)
            yield

    return simulate_crash


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    with without_settings(spark, "spark.sql.autoBroadcastJoinThreshold"):
        yield
