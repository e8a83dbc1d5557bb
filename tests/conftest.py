import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")
TABLES = ("review_store", "review_export", "listing_reviews", "export_lines", "load_people")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("firmlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


def duck_for(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(SF)


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(ODD)


def _cell(v):
    # pandas shows a missing value as None, NaN or NA depending on the column
    # type and the library that built the frame; all of them read as missing here.
    if v is None or v is pd.NA:
        return ("null",)
    if isinstance(v, float):
        return ("null",) if math.isnan(v) else ("f", v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return ("list", tuple(_cell(x) for x in v))
    return ("v", v)


def _key(row):
    # Numbers are rounded only for ordering; comparison below uses a tolerance.
    return tuple(("n", round(_number(c), 6)) if _number(c) is not None else c for c in row)


def rows_of(pdf):
    rows = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: repr(_key(r)))


def _number(c):
    if c[0] == "f" or (c[0] == "v" and isinstance(c[1], int) and not isinstance(c[1], bool)):
        return float(c[1])
    return None


def same_cell(a, b):
    x, y = _number(a), _number(b)
    if x is not None and y is not None:
        # An integer column holding nulls arrives as floats from one side only.
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got_pdf, exp_pdf):
    """Equal as multisets of rows; floats compared with a relative tolerance."""
    assert list(got_pdf.columns) == list(exp_pdf.columns)
    got, exp = rows_of(got_pdf), rows_of(exp_pdf)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert all(same_cell(a, b) for a, b in zip(g, e)), (g, e)
