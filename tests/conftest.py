import os

import pytest

from labelloom.session import build_session
from tests.building import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "*", {"spark.sql.shuffle.partitions": "3", "spark.default.parallelism": "3"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables at a scale factor large enough for training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the generated tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Create a data directory of small tables with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a data directory in which only the class and model head tables have rows."""
    tables = make_edge_case_tables()
    reference_tables = {
        name: tables[name]
        for name in ("trainable_classes", "class_descriptions", "model_heads")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **reference_tables)
