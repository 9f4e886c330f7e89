import datetime as dt
import os
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("tidemark-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


LANDED = dt.datetime(2024, 12, 1)

# Hand-made client export lines: every cleaning rule fires at least once.
CLIENT_LINES = """1, Ada , ADA@Example.com ,2023-01-10,France
2,,bo@example.com,2023-02-11,
3,Cy,cy@example.com,2023-03-12,France
,Di,di@example.com,2023-04-13,UK
5,Ed,,2023-05-14,UK
6,Flo,flo@example.com,2023-02-30,UK
7,Gil,gil@example.com,2199-01-01,UK
8,Hal,hal.example.com,2023-06-15,USA
1,Ida,ida@example.com,2023-07-16,USA
10,Jo,ada@example.com,2023-08-17,USA
11,Kit,ida@example.com,2023-09-18,Canada"""

# Hand-made purchase export lines.
PURCHASE_LINES = """1,1,2024-01-05,10.00,Mouse
2,1,2024-01-20,10.25, Mouse
3,2,2024-02-01,30.00,
4,2,2024-02-29,40.00,Phone
5,11,2024-02-10,50.00,Phone
5,11,2024-03-01,60.00,Phone
7,1,2024-03-02,9000.00,Laptop
7,11,2024-03-03,20.00,Laptop
9,10,2024-03-04,25.00,Mouse
10,1,2024-03-05,0,Mouse
11,1,2024-03-06,-5.00,Mouse
12,1,2024-13-01,15.00,Mouse
13,1,2199-01-01,15.00,Mouse
14,1,2024-03-07,,Mouse
15,1,,15.00,Mouse"""

CLIENT_SCHEMA = ("client_id string, name string, email string, date_inscription string, "
                 "country string, src_file string, src_line long, landed_at timestamp_ntz")
PURCHASE_SCHEMA = ("purchase_id string, client_id string, date_purchase string, amount string, "
                   "product string, src_file string, src_line long, landed_at timestamp_ntz")


def _rows(text, file):
    out = []
    for i, line in enumerate(text.split("\n")):
        vals = [v if v != "" else None for v in line.split(",")]
        out.append(tuple(vals) + (file, i + 1, LANDED))
    return out


@pytest.fixture(scope="session")
def hand_records(spark):
    clients = spark.createDataFrame(_rows(CLIENT_LINES, "c.csv"), CLIENT_SCHEMA)
    purchases = spark.createDataFrame(_rows(PURCHASE_LINES, "p.csv"), PURCHASE_SCHEMA)
    return clients, purchases


def codecs(table):
    """The compression of every column in the Parquet files of ``table``."""
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in table.inputFiles()]
    groups = [f.row_group(i) for f in files for i in range(f.num_row_groups)]  # an empty file has none
    return {g.column(i).compression for g in groups for i in range(g.num_columns)}
