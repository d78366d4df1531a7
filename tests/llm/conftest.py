import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def spark():
    from curveworks.session import build_session, ship_package

    session = build_session("local[4]", app_name="curveworks-tests", **{
        "spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="curveworks-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
