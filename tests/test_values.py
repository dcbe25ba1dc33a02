"""Values that are easy to misread, as literals; all of them are made up."""

import os
import tempfile
from datetime import date

from payerflow.functions.columns import us_date
from payerflow.operators.estimates import approx_distinct_members_per_provider
from payerflow.sources.tables import read_person_feed


def test_birth_dates(spark):
    want = {"3/4/1980": date(1980, 3, 4), "03/04/1980 12:00:00 AM": date(1980, 3, 4), " 1980-03-04 ": date(1980, 3, 4),
            "1980-03-04T10:11:12.5": date(1980, 3, 4), "3/4/1980 junk": None, "1980-03-04Toronto": None,
            "2/30/1990": None, "25/12/1990": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in want], "dob string")
    assert {r.dob: r.d for r in df.select("dob", us_date("dob").alias("d")).collect()} == want


def test_quotes_inside_csv_values(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-feed-"), "feed.csv")
    with open(path, "w") as file:
        file.write('id,first_name,last_name,email,midinit,dob\n1,"Ann ""Bee""","O\'Neil, jr",a@example.com,,3/4/1980\n')
    row = read_person_feed(spark, path).first()
    assert (row.first_name, row.last_name) == ('Ann "Bee"', "O'Neil, jr")


def test_distinct_members_are_exact(spark):
    claims = spark.range(60_000).selectExpr("concat('P', id % 2000) AS prpr_id", "id % 30000 AS meme_ck")
    counts = approx_distinct_members_per_provider(claims).select("members_est", "claims").distinct().collect()
    assert [tuple(r) for r in counts] == [(15.0, 30)]
