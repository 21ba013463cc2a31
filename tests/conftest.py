import os
import tempfile

import pytest

from tenantlens.session import build_session
from tenantlens.sources.tables import SCHEMAS, SourceTables


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tenantlens-tests-")
    session = build_session("local[*]", app_name="tenantlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark):
    """Builds a SourceTables catalog from row lists; tables not given are empty."""
    def build(**rows):
        frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
        return SourceTables(spark, frames)
    return build
