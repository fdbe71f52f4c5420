import os
from pathlib import Path

import pytest

from gridhaul.runtime import ROWS_PER_TASK_KEY, session_builder
from tests.exports import Export
from tests.generated import generate_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        # This time zone has a DST transition within the log's date range, which must not affect results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override the session config for one test."""
    overridden_keys = []

    def set_conf(overrides):
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def rows_per_task(settings):
    """Lower the rows-per-task limit, so that small inputs exercise the large-input code paths."""
    return lambda max_rows: settings({ROWS_PER_TASK_KEY: max_rows})


def _load_export(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds {name}",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Export(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small():
    return _load_export("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return _load_export("sf0.01")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory):
    return Export.write(tmp_path_factory.mktemp("tangled"), **generate_network(seed=3))


@pytest.fixture(scope="session")
def blank(tmp_path_factory):
    return Export.write(tmp_path_factory.mktemp("blank"))


@pytest.fixture(params=["medium", "tangled"])
def export(request):
    """Parametrize over a realistic export and a small one with many conflicts and edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def write_export(tmp_path_factory):
    return lambda **tables: Export.write(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
