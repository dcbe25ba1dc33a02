"""Every snapshot table reads with its declared schema."""

import os

import pyarrow.parquet as pq
import pytest

from payerflow.sources import schemas
from payerflow.sources.tables import read_feed_lines, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(schemas.SOURCE_TABLES))
def test_table_reads_with_declared_schema(spark, folder, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = read_table(spark, root, name)
    assert df.schema == schemas.SOURCE_TABLES[name]
    assert df.count() == pq.ParquetFile(os.path.join(root, f"{name}.parquet")).metadata.num_rows


def test_malformed_feed_lines_are_set_aside(spark, tmp_path):
    # Made-up feed lines, deliberately damaged.
    good = ["1,Ann,Lee,a@x.org,B,1/2/1990", "-7,\"O,Neil\",,,", "0, x ,\r,,,\r"]
    bad = [("2,Ann,Lee,B,1/2/1990", "FIELDS"), ("#3,Ann,Lee,a@x.org,B,", "ID"), ("9223372036854775808,a,b,c,d,e", "ID"),
           ("4\r,a,b,c,d,e", "ID"), (" 5,a,b,c,d,e", "ID"), (",,,,,", "ID"), (" ", "FIELDS"), ("6,a,b,c,d,e,f", "FIELDS"),
           ("6,a,b,c,d,e,f", "FIELDS"), ("+6,a,b,c,d,e", "ID")]
    (tmp_path / "feed.txt").write_bytes("\n".join(
        ["id,first_name,last_name,email,midinit,dob", *good, "", *[line for line, _ in bad]]).encode())
    rows, malformed = read_feed_lines(spark, str(tmp_path / "feed.txt"))
    assert rows.schema == schemas.PERSON_RAW
    assert sorted(map(tuple, rows.collect())) == [
        (-7, '"O', 'Neil"', None, None, None), (0, " x ", "\r", None, None, "\r"), (1, "Ann", "Lee", "a@x.org", "B", "1/2/1990")]
    assert sorted(map(tuple, malformed.collect())) == sorted(bad)
