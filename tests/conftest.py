import os
import tempfile

import pytest

from tidemart.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Tests run on one machine; a deployment names a shared folder instead.
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="tidemart-ckpt-")
    session = build_session("tidemart-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
