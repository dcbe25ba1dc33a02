"""Member feed reading and master building on small made-up rows."""

import csv
import os
import tempfile
from datetime import date, datetime

from payerflow.operators import members
from payerflow.sources import schemas
from payerflow.sources.tables import read_person_feed

# Made-up member feed lines, including untrimmed names, an empty initial,
# repeated rows and birth dates in every delivered shape.
FEED = [
    ("id", "first_name", "last_name", "email", "midinit", "dob"),
    ("7", " Ana ", "Lopez", "", "Maria", "3/4/1980"),
    ("7", " Ana ", "Lopez", "", "Maria", "3/4/1980"),
    ("3", "BO", "Chan ", "b@x.invalid", "", "03/04/1980 12:00:00 AM"),
    ("5", "Cy", "Diaz", "c@x.invalid", None, "1980-03-04"),
    ("9", "Di", "Eve", "d@x.invalid", "q", "2/30/1990"),
    ("1", "Ed", "Fox", "e@x.invalid", "Z", "13/01/1990"),
    ("2", "Fa", "Gil", "f@x.invalid", "Y", "junk"),
]


def _write_csv(rows):
    folder = tempfile.mkdtemp(prefix="run-feed-")
    path = os.path.join(folder, "person_raw.csv")
    with open(path, "w", newline="") as fh:
        writer = csv.writer(fh, lineterminator="\n")
        for r in rows:
            writer.writerow(["" if v is None else v for v in r])
    return path


def test_csv_feed_keeps_rows_and_text(spark):
    feed = read_person_feed(spark, _write_csv(FEED))
    assert feed.schema == schemas.PERSON_RAW
    rows = feed.collect()
    assert len(rows) == len(FEED) - 1
    assert sorted(r.first_name for r in rows if r.id == 7) == [" Ana ", " Ana "]
    assert {r.dob for r in rows} >= {"03/04/1980 12:00:00 AM", "2/30/1990"}


def test_member_master_parses_dates_and_numbers_rows(spark):
    raw = spark.createDataFrame([tuple(int(v) if i == 0 else v for i, v in enumerate(r))
                                 for r in FEED[1:]], schemas.PERSON_RAW)
    master = members.build_member_master(raw).collect()
    by_id = {}
    for r in master:
        by_id.setdefault(r.meme_ck, []).append(r)
    assert by_id[7][0].birth_dt == date(1980, 3, 4)
    assert by_id[3][0].birth_dt == date(1980, 3, 4)
    assert by_id[5][0].birth_dt == date(1980, 3, 4)
    assert by_id[9][0].birth_dt is None and by_id[1][0].birth_dt is None and by_id[2][0].birth_dt is None
    assert by_id[3][0].mid_init == "" and by_id[5][0].mid_init is None and by_id[7][0].mid_init == "M"
    assert sorted(r.meme_id for r in master) == list(range(50001, 50001 + len(master)))
    order = sorted(master, key=lambda r: r.meme_id)
    assert [r.meme_ck for r in order] == sorted(r.meme_ck for r in master)
    assert all(len(r.meme_phone) == 14 and r.meme_phone[0] == "(" for r in master)
    again = {(r.meme_ck, r.meme_phone) for r in members.build_member_master(raw).collect()}
    assert again == {(r.meme_ck, r.meme_phone) for r in master}


def test_provider_master_from_entity_sources(spark):
    person = spark.createDataFrame([(1, "Ann", "Lee"), (2, None, "Moe")],
                                   "business_entity_id int, first_name string, last_name string")
    employee = spark.createDataFrame(
        [(1, "1234567890", date(1960, 2, 29), "ab12-cd34"), (2, "2222222222", date(1970, 1, 1), "ef56")],
        "business_entity_id int, national_id_number string, birth_date date, rowguid string")
    entity_address = spark.createDataFrame([(1, 10), (2, 20), (2, 21)],
                                           "business_entity_id int, address_id int")
    address = spark.createDataFrame(
        [(10, "1 Main", None, "Town", 5), (20, "2 Side", "Apt 1", "City", 6), (21, "3 Back", None, "City", 6)],
        "address_id int, address_line1 string, address_line2 string, city string, state_province_id int")
    state = spark.createDataFrame([(5, "WA ", "US", "9f8e-7d6c"), (6, "OR", "US", "1a2b")],
                                  "state_province_id int, state_province_code string, country_region_code string, rowguid string")
    rows = members.build_provider_master(person, employee, entity_address, address, state,
                                         datetime(2026, 1, 1)).collect()
    assert len(rows) == 3
    ann = [r for r in rows if r.prpr_npi == "1234567890"][0]
    assert ann.prpr_id == "P012600101" and ann.prpr_name == "Ann Lee"
    assert ann.mctn_id == "WA01269F8E" and ann.prpr_state == "WA"
    assert ann.prpr_term_dt == date(2025, 2, 28)
    moe = sorted(r.prpr_id for r in rows if r.prpr_npi == "2222222222")
    assert moe == ["P012600102", "P012600102"]
