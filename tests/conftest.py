import os

import duckdb
import pytest

from marquee.session import local_session

TABLES = ["members", "films", "film_ratings", "rating_lines", "member_lines", "occupation_codes"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="marquee-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source}'")
    return con


@pytest.fixture(scope="session")
def split_tables(spark, data_root, tmp_path_factory):
    """The odd table copy rewritten as seven shuffled files per table."""
    folder = tmp_path_factory.mktemp("split-tables")
    for t in TABLES:
        spark.read.parquet(f"{data_root}/odd/{t}.parquet").repartition(7).write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)
