"""Claim checks: member, provider, service dates, tax id and the final check.

Every check is computed for every submission; adjudication then lets the
first failing check decide the claim's status.  Masters are reduced to one
row per match key with a row count before they are joined, so a common name
or a shared NPI cannot multiply claim rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerflow.config import (ROLE_BILLING, ROLE_SERVICING, STATUS_MEMBER_FAILED,
                              STATUS_PROVIDER_FAILED, STATUS_SUBMITTED)
from payerflow.functions.columns import array_size, is_blank, match_key, tax_key


def initial_key(c) -> Column:
    """Upper-cased first character of an initial; NULL when absent or blank."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(F.upper(F.substring(c, 1, 1)))


def member_key_columns(first, last, birth, initial) -> list[Column]:
    """The member match key: names as match keys, birth date, initial key."""
    return [match_key(first).alias("fn"), match_key(last).alias("ln"),
            F.col(birth).alias("dob") if isinstance(birth, str) else birth.alias("dob"),
            initial_key(initial).alias("mi")]


def initials_agree(a: Column, b: Column) -> Column:
    """Initials only count where both are present."""
    return a.isNull() | b.isNull() | (a == b)


def member_keys(members: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Member master reduced to one row per (first, last, birth date, initial).

    ``rows`` counts master rows under the key and ``meme_ck`` is the lowest
    id among them (the member itself when rows = 1).  Only fixed-width
    aggregates are used, so the reduction is a map-side hash aggregation.
    With ``wanted``, only names and birth dates that it holds are kept.
    """
    keyed = (members
             .where(F.col("birth_dt").isNotNull())
             .select(*member_key_columns("first_name", "last_name", "birth_dt", "mid_init"),
                     "meme_ck")
             .where(F.col("fn").isNotNull() & F.col("ln").isNotNull()))
    if wanted is not None:
        keyed = keyed.join(wanted.select("fn", "ln", "dob"), ["fn", "ln", "dob"], "left_semi")
    return (keyed.groupBy("fn", "ln", "dob", "mi")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("meme_ck").alias("meme_ck")))


def match_members(submissions: DataFrame, members: DataFrame) -> DataFrame:
    """Count master rows matching each submitted member.

    Names match on ``upper(rtrim())``, birth dates exactly (NULL never
    matches) and initials only where both are present.  Exactly one
    matching row gives ``meme_ck`` and status 16, anything else status 11.
    The master is reduced by key first, so a submission meets at most one
    row per distinct initial of its name and birth date.  Only master rows with
    a submitted name and birth date are reduced.
    """
    subs = submissions.select(
        "submission_id",
        *member_key_columns("meme_first_name", "meme_last_name", "birth_dt", "mid_init")[:3],
        initial_key("mid_init").alias("s_mi"))
    hits = (subs.join(member_keys(members, subs), ["fn", "ln", "dob"])
            .where(initials_agree(F.col("mi"), F.col("s_mi")))
            .groupBy("submission_id")
            .agg(F.sum("rows").alias("matched_rows"), F.min("meme_ck").alias("meme_ck")))
    matched = F.col("matched_rows") == 1
    return (submissions.select("submission_id").join(hits, "submission_id", "left")
            .select("submission_id",
                    F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
                    F.when(matched, F.col("meme_ck")).alias("meme_ck"),
                    F.when(matched, F.lit(STATUS_SUBMITTED))
                    .otherwise(F.lit(STATUS_MEMBER_FAILED)).alias("clcl_cur_sts")))


def matched_member_numbers(matched: DataFrame, members: DataFrame) -> DataFrame:
    """meme_id of the master row each matched submission was matched to.

    ``matched`` has submission_id, meme_ck and the submitted name, birth
    date and initial.  A unique match is the only master row with that
    key, id and an agreeing initial, so the join returns one row each.
    """
    subs = matched.select(
        "submission_id", "meme_ck",
        *member_key_columns("meme_first_name", "meme_last_name", "birth_dt", "mid_init")[:3],
        initial_key("mid_init").alias("s_mi"))
    master = members.join(matched.select("meme_ck"), "meme_ck", "left_semi").select(
        *member_key_columns("first_name", "last_name", "birth_dt", "mid_init"), "meme_ck",
        F.col("meme_id").alias("matched_meme_id"))
    return (subs.join(master, ["fn", "ln", "dob", "meme_ck"])
            .where(initials_agree(F.col("mi"), F.col("s_mi")))
            .select("submission_id", "matched_meme_id"))


def provider_keys(providers: DataFrame) -> DataFrame:
    """Provider master reduced to one row per NPI key with its row count.

    ``prpr_id`` and ``mctn_id`` are filled when the key has exactly one
    row.  The master is a fixed reference table: the planner broadcasts it
    while its measured size stays under ``spark.sql.autoBroadcastJoinThreshold``
    and falls back to a shuffle join beyond that.
    """
    keyed = (providers.where(F.col("prpr_npi").isNotNull())
             .select(match_key("prpr_npi").alias("npi"), "prpr_id", "mctn_id"))
    counts = keyed.groupBy("npi").agg(F.count(F.lit(1)).alias("rows"))
    single = counts.where(F.col("rows") == 1).join(keyed, "npi")
    several = (counts.where(F.col("rows") > 1)
               .select("npi", "rows", F.lit(None).cast("string").alias("prpr_id"),
                       F.lit(None).cast("string").alias("mctn_id")))
    return single.select("npi", "rows", "prpr_id", "mctn_id").unionByName(several)


def match_providers(submissions: DataFrame, providers: DataFrame) -> DataFrame:
    """Choose each claim's provider by NPI.

    For each role, n counts (submitted row, master row) pairs with equal
    NPI keys.  The billing provider is chosen when n_billing = 1, else the
    servicing one when n_servicing = 1, else none and status 12.  Besides
    the match counts and choice, the result carries the chosen NPI key and master
    tax id for the tax-id check.
    """
    submitted = (submissions.select("submission_id", F.explode("providers").alias("p"))
                 .select("submission_id", F.col("p.clpr_type").alias("role"),
                         match_key("p.clpr_npi").alias("npi"))
                 .where(F.col("role").isin(ROLE_BILLING, ROLE_SERVICING) & F.col("npi").isNotNull()))
    pairs = submitted.join(provider_keys(providers), "npi")

    def per_role(role: str, name: str):
        is_role = F.col("role") == role
        # At most the submission's own provider rows: a bounded list.
        single = F.when(is_role & (F.col("rows") == 1),
                        F.struct("prpr_id", "npi", "mctn_id"))
        return [F.sum(F.when(is_role, F.col("rows")).otherwise(0)).alias(f"n_{name}"),
                F.collect_list(single).alias(name)]

    counts = pairs.groupBy("submission_id").agg(*per_role(ROLE_BILLING, "billing"),
                                                *per_role(ROLE_SERVICING, "servicing"))
    nb = F.coalesce(F.col("n_billing"), F.lit(0))
    ns = F.coalesce(F.col("n_servicing"), F.lit(0))
    chosen = (F.when(nb == 1, F.col("billing")[0])
              .when(ns == 1, F.col("servicing")[0]))
    role = F.when(nb == 1, F.lit(ROLE_BILLING)).when(ns == 1, F.lit(ROLE_SERVICING))
    return (submissions.select("submission_id").join(counts, "submission_id", "left")
            .select("submission_id", nb.cast("bigint").alias("n_billing"),
                    ns.cast("bigint").alias("n_servicing"),
                    chosen["prpr_id"].alias("prpr_id"), role.alias("match_role"),
                    F.when(role.isNull(), F.lit(STATUS_PROVIDER_FAILED))
                    .otherwise(F.lit(STATUS_SUBMITTED)).alias("clcl_cur_sts"),
                    chosen["npi"].alias("chosen_npi"), chosen["mctn_id"].alias("chosen_mctn_id")))


def service_date_columns(lines: Column) -> dict[str, Column]:
    """Months spanned by a claim's line dates and whether any date is missing.

    ``months`` counts distinct (year, month) pairs among all from- and
    to-dates, NULLs ignored; the claim fails when a date is missing or more
    than one month occurs.  Evaluated inside the row, without a shuffle.
    """
    dates = F.concat(F.transform(lines, lambda x: x["cdml_from_dt"]),
                     F.transform(lines, lambda x: x["cdml_to_dt"]))
    month_ids = F.transform(F.filter(dates, lambda d: d.isNotNull()),
                            lambda d: F.year(d) * 100 + F.month(d))
    months = F.size(F.array_distinct(month_ids)).cast("bigint")
    has_null = F.exists(lines, lambda x: x["cdml_from_dt"].isNull() | x["cdml_to_dt"].isNull())
    return {"months": months, "has_null": has_null,
            "failed": has_null | (months > 1)}


def validate_service_dates(submissions: DataFrame) -> DataFrame:
    """Service-date check of every submission that has lines."""
    cols = service_date_columns(F.col("lines"))
    return (submissions.where(array_size("lines") > 0)
            .select("submission_id", *[c.alias(n) for n, c in cols.items()]))


def tax_check_columns(providers: Column, chosen_npi: Column, chosen_mctn: Column) -> dict[str, Column]:
    """Tax-id check of the chosen provider against every submitted row with its NPI.

    Rows of role 85 or 77 carrying the chosen NPI are checked whichever
    role won; one missing or different tax id fails the claim.
    """
    checked = F.filter(providers, lambda p: p["clpr_type"].isin(ROLE_BILLING, ROLE_SERVICING)
                       & (match_key(p["clpr_npi"]) == chosen_npi))
    bad = F.exists(checked, lambda p: is_blank(p["clpr_tax"]) | is_blank(chosen_mctn)
                   | (tax_key(p["clpr_tax"]) != tax_key(chosen_mctn)))
    return {"checked_rows": array_size(checked).cast("bigint"), "failed": bad}


def validate_tax_ids(submissions: DataFrame, provider_match: DataFrame) -> DataFrame:
    """Tax-id check of every submission with a chosen provider."""
    chosen = provider_match.where(F.col("prpr_id").isNotNull())
    cols = tax_check_columns(F.col("providers"), F.col("chosen_npi"), F.col("chosen_mctn_id"))
    return (submissions.select("submission_id", "providers").join(chosen, "submission_id")
            .select("submission_id", *[c.alias(n) for n, c in cols.items()]))
