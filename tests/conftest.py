import os

import duckdb
import pytest

from creditrisk.session import build_session

TABLES = (
    "loan_book",
    "loan_extract_lines",
    "applications",
    "bundle_features",
    "bundle_clip_limits",
    "bundle_categories",
    "bundle_trees",
)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="creditrisk-tests")
    yield session


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


def duck_for(table_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_equal(spark_rows, duck_rows, tol=1e-6):
    """Compare two row lists ignoring order, with a relative tolerance on floats."""

    def norm(v):
        if isinstance(v, float):
            return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
