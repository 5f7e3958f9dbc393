import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scrubjay-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("scrubjay-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def as_multiset(rows):
    from collections import Counter

    return Counter(tuple(normalise(v) for v in r) for r in rows)


def plan_text(df) -> str:
    """The physical plan as printed by ``explain``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
