"""Member and provider masters.

The member master is built from the delivered member feed; the provider
master from person, employee, address and state sources.  Both number their
rows consecutively without a single-partition window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.config import MEMBER_ID_OFFSET
from payerflow.functions.columns import col, seeded_phone, us_date
from payerflow.functions.numbering import with_consecutive_rank

DEFAULT_PHONE_SEED = 20260101


def member_match_rows(person_raw: DataFrame) -> DataFrame:
    """The member master's matching columns, without member numbers.

    Matching needs names, birth date and initial only; numbering the master
    is a separate, ordered pass, so a check that only matches skips it.
    """
    return person_raw.select(
        F.col("id").alias("meme_ck"), "first_name", "last_name",
        F.substring("midinit", 1, 1).alias("mid_init"), us_date("dob").alias("birth_dt"))


def build_member_master(person_raw: DataFrame, seed: int = DEFAULT_PHONE_SEED) -> DataFrame:
    """One member master row per feed row, repeats included.

    ``meme_ck`` is the feed id, ``meme_id`` 50000 plus the row's rank by id
    (rows sharing an id take consecutive ranks), ``mid_init`` the first
    character of the delivered initial, ``birth_dt`` the delivered text read
    as a US date and ``meme_phone`` a seeded placeholder number.
    """
    ranked = with_consecutive_rank(
        person_raw, "id", "_rank",
        tiebreak_cols=["first_name", "last_name", "email", "midinit", "dob"])
    return ranked.select(
        F.col("id").alias("meme_ck"),
        (F.lit(MEMBER_ID_OFFSET) + F.col("_rank")).cast("int").alias("meme_id"),
        "first_name",
        "last_name",
        F.substring("midinit", 1, 1).alias("mid_init"),
        us_date("dob").alias("birth_dt"),
        seeded_phone("id", seed).alias("meme_phone"),
    )


def member_load_report(person_raw: DataFrame, members: DataFrame) -> DataFrame:
    """One row describing a member master load.

    rows_read and members_written count rows, birth_dt_null the masters
    without a readable birth date and ids_repeated the ids that occur on
    more than one feed row.
    """
    zero = F.lit(0).cast("bigint")
    read = person_raw.select(F.lit(1).cast("bigint").alias("rows_read"),
                             zero.alias("members_written"), zero.alias("birth_dt_null"),
                             zero.alias("ids_repeated"))
    written = members.select(zero.alias("rows_read"), F.lit(1).cast("bigint").alias("members_written"),
                             F.col("birth_dt").isNull().cast("bigint").alias("birth_dt_null"),
                             zero.alias("ids_repeated"))
    repeated = (person_raw.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                .select(zero.alias("rows_read"), zero.alias("members_written"),
                        zero.alias("birth_dt_null"),
                        (F.col("n") > 1).cast("bigint").alias("ids_repeated")))
    parts = read.unionByName(written).unionByName(repeated)
    return parts.agg(*[F.coalesce(F.sum(c), zero).cast("bigint").alias(c)
                       for c in ("rows_read", "members_written", "birth_dt_null", "ids_repeated")])


def build_provider_master(person: DataFrame, employee: DataFrame, entity_address: DataFrame,
                          address: DataFrame, state: DataFrame, as_of: datetime,
                          guid_source: str = "state", first_seq: int = 101) -> DataFrame:
    """Provider master rows from the entity sources.

    One row per entity and address; an entity's address rows share its id.
    ``prpr_id`` is ``P`` + ``MMyy`` of the load date + a number of at least five digits
    counting from ``first_seq`` in entity order; the name is ``first last`` (a missing part counts as empty); the
    NPI is the national id; the tax id is the two-letter state code +
    ``MMyy`` + four characters of a GUID (the state's by default, the
    employee's with ``guid_source="employee"``); the term date is the birth
    date plus 65 years.
    """
    mmyy = F.date_format(F.lit(as_of.date()), "MMyy")
    joined = (person.join(employee, "business_entity_id")
              .join(entity_address, "business_entity_id")
              .join(address, "address_id")
              .join(state.withColumnRenamed("rowguid", "state_rowguid"), "state_province_id"))
    guid = F.col("rowguid") if guid_source == "employee" else F.col("state_rowguid")
    entities = with_consecutive_rank(joined.select("business_entity_id").distinct(),
                                     "business_entity_id", "_rank")
    ranked = joined.join(entities, "business_entity_id")
    seq = F.lit(first_seq - 1) + F.col("_rank")
    state_code = F.substring(F.trim(col("state_province_code")), 1, 2)
    return ranked.select(
        F.concat(F.lit("P"), mmyy, F.when(seq < 100_000, F.lpad(seq.cast("string"), 5, "0")).otherwise(seq.cast("string"))).alias("prpr_id"),
        F.concat_ws(" ", F.coalesce("first_name", F.lit("")),
                    F.coalesce("last_name", F.lit(""))).alias("prpr_name"),
        F.col("national_id_number").alias("prpr_npi"),
        F.concat(state_code, mmyy,
                 F.substring(F.upper(F.regexp_replace(guid, "-", "")), 1, 4)).alias("mctn_id"),
        F.col("address_line1").alias("prpr_add1"),
        F.col("address_line2").alias("prpr_add2"),
        F.col("city").alias("prpr_city"),
        state_code.alias("prpr_state"),
        F.col("country_region_code").alias("prpr_cntry"),
        F.add_months(F.col("birth_date"), 780).alias("prpr_term_dt"),
    )
