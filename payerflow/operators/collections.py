"""The daily collection-letter cycle.

Each collection case (header) moves through a small state machine that
depends only on its own receivable's facts and the business day:

    enrol -> log OPEN -> refresh balance -> void -> close -> hold -> reopen
    -> letters -> stop

so the cycle is written as column expressions over one row per case.  The
facts (receivable status and balance, collection class, hold flag and how
many letter rows a case produces) are joined to the headers once; a run
over many days folds the same step over a day sequence inside the row, so
it needs no further shuffle however many days it covers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerflow.config import COLLECTABLE_MR_CODES, LIVE_STATUSES, MIN_COLLECTABLE, VA_WARNING_CODE
from payerflow.functions.columns import ts_lit
from payerflow.sources.schemas import MONEY, TS

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]

INITIAL_LETTER = "INITIAL LETTER"
FOLLOW_UP_LETTER = "FOLLOW UP LETTER"


def warned_va_providers(provider_warnings: DataFrame) -> DataFrame:
    """Providers carrying the VA warning code, whatever its dates."""
    return (provider_warnings.where(F.col("wmds_seq_no") == VA_WARNING_CODE)
            .select(F.col("prpr_id").alias("acpr_payee_id")).distinct())


def linked_claims(claim_links: DataFrame, claims: DataFrame) -> DataFrame:
    """Per receivable id: how many linked claims exist and their greatest network."""
    return (claim_links.select("acpr_ref_id", "clcl_id")
            .join(claims.select("clcl_id", "clcl_ntwk_ind"), "clcl_id")
            .groupBy("acpr_ref_id")
            .agg(F.count(F.lit(1)).alias("linked_claims"),
                 F.max("clcl_ntwk_ind").alias("max_ntwk")))


def classify_receivables(receivables: DataFrame, claim_links: DataFrame, claims: DataFrame,
                         provider_warnings: DataFrame) -> DataFrame:
    """Collection class of every receivable with a linked claim.

    VA when the payee carries the VA warning; otherwise PAR for network I
    or P and NON-PAR for O, taken from the greatest network of the linked
    claims; NULL for anything else.
    """
    va = warned_va_providers(provider_warnings).withColumn("_va", F.lit(True))
    linked = linked_claims(claim_links, claims)
    cls = (F.when(F.col("_va"), F.lit("VA"))
           .when(F.col("max_ntwk").isin("I", "P"), F.lit("PAR"))
           .when(F.col("max_ntwk") == "O", F.lit("NON-PAR")))
    return (receivables.select(*RK, "acpr_payee_id").join(linked, "acpr_ref_id")
            .join(va, "acpr_payee_id", "left")
            .select(*RK, cls.alias("provider_class"), "linked_claims"))


def receivable_facts(receivables: DataFrame, claim_links: DataFrame, claims: DataFrame,
                     provider_warnings: DataFrame, providers: DataFrame,
                     receivable_events: DataFrame) -> DataFrame:
    """Everything the cycle needs to know about each receivable, one row per key."""
    classes = classify_receivables(receivables, claim_links, claims, provider_warnings)
    holds = (receivable_events
             .where((F.col("acrh_event_type") == "W") & (F.col("acrh_mctr_rsn") == "HOLD"))
             .select("acpr_ref_id", "acpr_sub_type").distinct()
             .withColumn("f_hold", F.lit(True)))
    addresses = (providers.groupBy(F.col("prpr_id").alias("acpr_payee_id"))
                 .agg(F.count(F.lit(1)).alias("_addr")))
    return (receivables.select(
                *RK, F.col("acpr_create_dt").alias("f_create"),
                F.col("acpr_payee_id").alias("acpr_payee_id"), F.col("acpr_sts").alias("f_sts"),
                F.col("acpr_type").alias("f_type"), F.col("excd_id").alias("f_excd"),
                F.col("acpr_net_amt").alias("f_net"))
            .join(classes.select(*RK, F.col("provider_class").alias("f_class"),
                                 "linked_claims"), RK, "left")
            .join(holds, ["acpr_ref_id", "acpr_sub_type"], "left")
            .join(addresses, "acpr_payee_id", "left")
            .select(*RK, "f_create", F.col("acpr_payee_id").alias("f_payee"), "f_sts", "f_type",
                    "f_excd", "f_net", "f_class",
                    F.coalesce("f_hold", F.lit(False)).alias("f_hold"),
                    (F.coalesce("linked_claims", F.lit(0))
                     * F.coalesce("_addr", F.lit(0))).cast("bigint").alias("f_letter_rows"),
                    F.lit(True).alias("f_exists")))


_STATE_FIELDS = ("status", "create", "net", "last", "updt", "exists", "has_open", "letters")
_FLAG_FIELDS = ("enrolled", "logged_open", "refreshed", "voided", "closed", "held", "reopened",
                "stopped", "due")
def _null_ts() -> Column:
    return F.lit(None).cast(TS)


def _record(x: Column, **changes: Column) -> Column:
    """A copy of the case record ``x`` with some fields replaced."""
    types = {"status": "string", "create": TS, "net": MONEY, "last": TS, "updt": TS,
             "exists": "boolean", "has_open": "boolean", "letters": "bigint",
             "change_event": "string", "letters_today": "bigint", "letter_type": "string",
             "previous_letter_dt": TS, **{f: "boolean" for f in _FLAG_FIELDS}}
    return F.struct(*[(changes[n] if n in changes else x[n]).cast(t).alias(n)
                      for n, t in types.items()])


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` (keeps expressions linear)."""
    return F.transform(F.array(value), body)[0]


def _start(s: dict[str, Column]) -> Column:
    false = F.lit(False)
    return F.struct(
        s["status"].cast("string").alias("status"), s["create"].cast(TS).alias("create"),
        s["net"].cast(MONEY).alias("net"), s["last"].cast(TS).alias("last"),
        s["updt"].cast(TS).alias("updt"), s["exists"].cast("boolean").alias("exists"),
        s["has_open"].cast("boolean").alias("has_open"),
        s["letters"].cast("bigint").alias("letters"),
        F.lit(None).cast("string").alias("change_event"),
        F.lit(0).cast("bigint").alias("letters_today"),
        F.lit(None).cast("string").alias("letter_type"),
        _null_ts().alias("previous_letter_dt"),
        *[false.alias(f) for f in _FLAG_FIELDS])


def _day(start: Column, f, day_ts: Column) -> Column:
    """One day of the cycle for one case record; ``f(name)`` reads a receivable fact."""
    day = F.to_date(day_ts)
    cls = f("f_class")
    false = F.lit(False)

    def enroll(x):
        age_r = F.datediff(day, F.to_date(f("f_create")))
        collectable = ((f("f_type") == "MO")
                       | ((f("f_type") == "MR") & f("f_excd").isin(*COLLECTABLE_MR_CODES)))
        yes = F.coalesce(
            ~x["exists"] & (f("f_sts") == "A") & collectable & (f("f_net") >= MIN_COLLECTABLE)
            & cls.isNotNull() & (age_r >= F.when(cls == "PAR", 1).otherwise(2)), false)
        return _record(
            x, enrolled=yes, exists=x["exists"] | yes,
            status=F.when(yes, F.lit("OPEN")).otherwise(x["status"]),
            create=F.when(yes, f("f_create")).otherwise(x["create"]),
            net=F.when(yes, f("f_net")).otherwise(x["net"]),
            last=F.when(yes, _null_ts()).otherwise(x["last"]),
            updt=F.when(yes, day_ts).otherwise(x["updt"]),
            # reset the day's step results
            change_event=F.lit(None).cast("string"), letters_today=F.lit(0),
            letter_type=F.lit(None).cast("string"), previous_letter_dt=_null_ts(),
            logged_open=false, refreshed=false, voided=false, closed=false, held=false,
            reopened=false, stopped=false, due=false)

    def log_and_refresh(x):
        log_open = F.coalesce((x["status"] == "OPEN") & ~x["has_open"], false)
        live = F.coalesce(x["status"].isin(*LIVE_STATUSES), false)
        return _record(
            x, logged_open=log_open, has_open=x["has_open"] | log_open, refreshed=live,
            net=F.when(live, F.coalesce(f("f_net"), F.lit(0)).cast(MONEY)).otherwise(x["net"]),
            updt=F.when(live, day_ts).otherwise(x["updt"]))

    def void_or_close(x):
        live = x["refreshed"]
        void = live & F.coalesce(f("f_sts") == "V", false)
        close = ~void & live & F.coalesce(x["net"] == 0, F.lit(True))
        return _record(
            x, voided=void, closed=close,
            status=F.when(void, F.lit("VOID")).when(close, F.lit("CLOSE")).otherwise(x["status"]),
            change_event=F.when(void, F.lit("VOID")).when(close, F.lit("CLOSE")),
            updt=F.when(void | close, day_ts).otherwise(x["updt"]))

    def hold_or_reopen(x):
        held = F.coalesce(f("f_hold"), false)
        hold = F.coalesce(x["status"].isin("OPEN", "REOPEN"), false) & held
        reopen = F.coalesce(x["status"] == "HOLD", false) & ~held
        return _record(
            x, held=hold, reopened=reopen,
            status=F.when(hold, F.lit("HOLD")).when(reopen, F.lit("REOPEN")).otherwise(x["status"]),
            change_event=F.when(hold, F.lit("HOLD")).when(reopen, F.lit("HOLD REMOVED"))
            .otherwise(x["change_event"]),
            updt=F.when(hold | reopen, day_ts).otherwise(x["updt"]))

    def letters(x):
        age = F.datediff(day, F.to_date(x["create"]))
        gap = F.datediff(day, F.to_date(x["last"]))
        net = x["net"]
        open_like = F.coalesce(x["status"].isin("OPEN", "REOPEN"), false)
        first = x["last"].isNull()
        follow = gap >= 2
        due_par = ((first & (age >= 1) & (age < 10))
                   | (~first & follow & (age < 10) & ((age < 7) | (net >= 50))))
        due_non_par = (first & (age >= 2) & (age < 6)) | (~first & follow & (age < 6))
        due_va = (first & (age >= 1) & (age < 5)) | (~first & follow & (age < 5))
        due = open_like & F.coalesce(
            (net >= MIN_COLLECTABLE)
            & F.when(cls == "PAR", due_par).when(cls == "NON-PAR", due_non_par)
            .when(cls == "VA", due_va).otherwise(false), false)
        count = F.when(due, F.coalesce(f("f_letter_rows"), F.lit(0))).otherwise(F.lit(0))
        return _record(
            x, due=due, letters_today=count, letters=x["letters"] + count,
            letter_type=F.when(first, F.lit(INITIAL_LETTER)).otherwise(F.lit(FOLLOW_UP_LETTER)),
            previous_letter_dt=x["last"],
            last=F.when(count > 0, day_ts).otherwise(x["last"]))

    def stop(x):
        age = F.datediff(day, F.to_date(x["create"]))
        open_like = F.coalesce(x["status"].isin("OPEN", "REOPEN"), false)
        yes = open_like & F.coalesce(
            F.when(cls == "PAR", (age >= 10) | ((age >= 7) & (x["net"] < 50)))
            .when(cls == "NON-PAR", age >= 6).when(cls == "VA", age >= 5), false)
        return _record(
            x, stopped=yes, status=F.when(yes, F.lit("CLOSE")).otherwise(x["status"]),
            updt=F.when(yes, day_ts).otherwise(x["updt"]))

    out = start
    for stage in (enroll, log_and_refresh, void_or_close, hold_or_reopen, letters, stop):
        out = _let(out, stage)
    return out


def cases(collections: DataFrame, facts: DataFrame,
          collection_events: DataFrame | None = None) -> DataFrame:
    """Existing cases and enrollable receivables side by side, one row per key."""
    headers = collections.select(
        *RK, F.col("status").alias("h_status"), F.col("acpr_create_dt").alias("h_create"),
        F.col("acpr_net_amt").alias("h_net"), F.col("last_ltr_dt").alias("h_last"),
        F.col("updt_dtm").alias("h_updt"), F.lit(True).alias("h_exists"))
    if collection_events is not None:
        opened = (collection_events.where(F.col("status") == "OPEN").select(*RK).distinct()
                  .withColumn("h_has_open", F.lit(True)))
        headers = headers.join(opened, RK, "left")
    else:
        headers = headers.withColumn("h_has_open", F.lit(False))
    enrollable = ((F.col("f_sts") == "A") & (F.col("f_net") >= MIN_COLLECTABLE)
                  & F.col("f_class").isNotNull()
                  & ((F.col("f_type") == "MO")
                     | ((F.col("f_type") == "MR") & F.col("f_excd").isin(*COLLECTABLE_MR_CODES))))
    # One full join: existing cases and receivables that could enrol.
    return (headers.join(facts, RK, "full")
            .where(F.col("h_exists").isNotNull() | F.coalesce(enrollable, F.lit(False)))
            .withColumn("h_exists", F.coalesce("h_exists", F.lit(False)))
            .withColumn("h_has_open", F.coalesce("h_has_open", F.lit(False))))


def _initial_state() -> Column:
    return _start({"status": F.col("h_status"), "create": F.col("h_create"),
                   "net": F.col("h_net"), "last": F.col("h_last"), "updt": F.col("h_updt"),
                   "exists": F.col("h_exists"), "has_open": F.col("h_has_open"),
                   "letters": F.lit(0).cast("bigint")})


@dataclass
class CollectionDay:
    """Lazy results of one collection cycle; ``cycle`` has one row per case."""

    cycle: DataFrame
    as_of: datetime
    claim_links: DataFrame
    claims: DataFrame
    providers: DataFrame

    def headers(self) -> DataFrame:
        """Collection headers after the run."""
        return (self.cycle.where("s.exists")
                .select(*RK, F.col("s.create").alias("acpr_create_dt"),
                        F.col("s.status").alias("status"), F.col("s.updt").alias("updt_dtm"),
                        F.col("s.last").alias("last_ltr_dt"), F.col("s.net").alias("acpr_net_amt")))

    def events(self) -> DataFrame:
        """History events of the run in step order, numbered per case."""
        c = self.cycle
        one = lambda cond, text: F.when(cond, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
        seq = F.concat(
            one(F.col("s.logged_open"), "OPEN"),
            F.when(F.col("s.change_event").isNotNull(), F.array(F.col("s.change_event")))
            .otherwise(F.array().cast("array<string>")),
            F.array_repeat(F.col("s.letter_type"), F.col("s.letters_today").cast("int")),
            one(F.col("s.stopped"), "STOP LETTERS"))
        return (c.select(*RK, F.posexplode(seq).alias("_pos", "status"))
                .select(*RK, "status", ts_lit(self.as_of).alias("updt_dtm"),
                        (F.col("_pos") + 1).cast("int").alias("event_seq")))

    def step_rows(self, step: str) -> DataFrame:
        return self.cycle.where(F.col(f"s.{step}"))

    def letters(self) -> DataFrame:
        """Letters due today with claim, provider name, address and class."""
        due = self.cycle.where(F.col("s.letters_today") > 0).select(
            *RK, F.col("s.create").alias("acpr_create_dt"), F.col("s.net").alias("acpr_net_amt"),
            F.col("f_payee").alias("prpr_id"), F.col("s.previous_letter_dt").alias("last_ltr_dt"),
            F.col("f_class").alias("provider_type"), F.col("s.letter_type").alias("letter_type"))
        prov = self.providers.select("prpr_id", "prpr_name", "prpr_add1", "prpr_add2",
                                     "prpr_city", "prpr_state", "prpr_cntry")
        return (due.join(self.claim_links.select("acpr_ref_id", "clcl_id"), "acpr_ref_id")
                .join(self.claims.select("clcl_id", "clcl_sub_type"), "clcl_id")
                .join(prov, "prpr_id")
                .select(*RK, "acpr_create_dt", "acpr_net_amt", "clcl_id", "clcl_sub_type",
                        "prpr_id", "prpr_name", "prpr_add1", "prpr_add2", "prpr_city",
                        "prpr_state", "prpr_cntry", "last_ltr_dt", "provider_type", "letter_type")
                .orderBy("provider_type", "acpr_ref_id"))


def _fact(name: str) -> Column:
    return F.col(name)


def run_cycle(collections: DataFrame, facts: DataFrame, as_of: datetime, claim_links: DataFrame,
              claims: DataFrame, providers: DataFrame,
              collection_events: DataFrame | None = None) -> CollectionDay:
    """Plan one daily collection cycle on the given headers and history."""
    base = cases(collections, facts, collection_events)
    cycle = base.select("*", _day(_initial_state(), _fact, ts_lit(as_of)).alias("s"))
    return CollectionDay(cycle, as_of, claim_links, claims, providers)


def run_days(collections: DataFrame, facts: DataFrame, first_day: datetime, days: int,
             collection_events: DataFrame | None = None) -> DataFrame:
    """Run the cycle on ``days`` consecutive days, each on the state the day before left.

    Receivables and their history stay as given.  One row per case with its
    final header and the letters written over the whole run.
    """
    base = cases(collections, facts, collection_events)
    first = ts_lit(first_day)

    def advance(acc: Column, offset: Column) -> Column:
        return _day(acc, _fact, (first + F.make_dt_interval(offset)).cast(TS))

    final = F.aggregate(F.sequence(F.lit(0), F.lit(days - 1)), _initial_state(), advance)
    return (base.select(*RK, final.alias("s")).where("s.exists")
            .select(*RK, F.col("s.status").alias("status"), F.col("s.last").alias("last_ltr_dt"),
                    F.col("s.net").alias("acpr_net_amt"), F.col("s.letters").alias("letters"),
                    F.col("s.create").alias("acpr_create_dt"), F.col("s.updt").alias("updt_dtm")))


def letter_batches(collections: DataFrame, facts: DataFrame, first_day: datetime, days: int, claim_links: DataFrame,
                   claims: DataFrame, providers: DataFrame, collection_events: DataFrame | None = None) -> DataFrame:
    """The letters of ``days`` consecutive daily runs as mailings, one per day, provider and address.

    Each run sees the cases as the one before left them.  A receivable counts
    once in a mailing's amount, however many claims it has; a provider with
    several addresses gets its letters at each.
    """
    base = cases(collections, facts, collection_events)
    first = ts_lit(first_day)
    sent_type = f"array<struct<mail_dt: date, acpr_net_amt: {MONEY.simpleString()}>>"

    def advance(acc: Column, offset: Column) -> Column:
        day = (first + F.make_dt_interval(offset)).cast(TS)
        return _let(_day(acc["case"], _fact, day), lambda case: F.struct(case.alias("case"), F.concat(
            acc["sent"], F.when(case["letters_today"] > 0, F.array(F.struct(
                F.to_date(day).alias("mail_dt"), case["net"].alias("acpr_net_amt")))).otherwise(F.array()).cast(sent_type)).alias("sent")))

    start = F.struct(_initial_state().alias("case"), F.array().cast(sent_type).alias("sent"))
    sent = base.select(*RK, F.col("f_payee").alias("prpr_id"), F.aggregate(
        F.sequence(F.lit(0), F.lit(days - 1)), start, advance)["sent"].alias("sent"))
    linked = (claim_links.select("acpr_ref_id", "clcl_id").distinct().join(claims.select("clcl_id"), "clcl_id", "left_semi")
              .groupBy("acpr_ref_id").agg(F.count("*").alias("letters")))
    address = ["prpr_id", "prpr_add1", "prpr_add2", "prpr_city", "prpr_state", "prpr_cntry"]
    homes = providers.groupBy(*address).agg(F.min("prpr_name").alias("prpr_name"))
    return (sent.select(*RK, "prpr_id", F.inline("sent")).join(linked, "acpr_ref_id").join(homes, "prpr_id")
            .groupBy("mail_dt", *address)
            .agg(F.min("prpr_name").alias("prpr_name"), F.sum("letters").alias("letters"),
                 F.sort_array(F.collect_set("acpr_ref_id")).alias("acpr_ref_ids"),
                 F.sum("acpr_net_amt").cast(MONEY).alias("amount_due")))


def next_day(as_of: datetime, n: int = 1) -> datetime:
    return as_of + timedelta(days=n)
