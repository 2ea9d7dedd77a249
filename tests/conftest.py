import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dirs():
    root = data_root()
    return {sf: os.path.join(root, sf) for sf in ("sf0.001", "sf0.01", "sf0.1")}


@pytest.fixture(scope="session")
def small_dir(data_dirs):
    return data_dirs["sf0.001"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="demandcast-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("demandcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="demandcast-case-")


def duck_for(data_dir: str):
    con = duckdb.connect()
    for name in ("shop_sales", "weather_hourly", "what_if_scenarios"):
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con
