"""Audits of the feeds: the rows and keys that the scorecard's joins lose or split.

Each audit reduces a feed to one row per key (login, email or display name)
before comparing feeds, so comparisons are joins of small keyed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import CONTACT_COLUMNS, REPORT_PERIOD, Period
from callboard.operators import calls, dialer, states, timecard
from callboard.plans import scorecard as S
from callboard.plans.jobs import feeds, scorecard_feeds


def _logins(df: DataFrame) -> DataFrame:
    return df.select(C.email_login("email").alias("login")).where(F.col("login").isNotNull()).distinct()


def _flag(base: DataFrame, other: DataFrame, name: str, key: str = "login") -> DataFrame:
    marked = other.withColumn(name, F.lit(True))
    return base.join(marked, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def unmatched_setters(f: dict[str, DataFrame], period: Period) -> DataFrame:
    sets = S.agent_sets(f["call_log"], f["login_aliases"], period).groupBy("login").agg(
        F.sum("sets").cast("long").alias("sets"))
    out = _flag(sets, _logins(f["contact_counts"]), "in_contacts")
    out = _flag(out, _logins(f["dial_counts"]), "in_dials")
    out = _flag(out, _logins(f["agent_states"]), "in_states")
    return out.where(~(F.col("in_contacts") & F.col("in_dials") & F.col("in_states"))).select(
        "login", "sets", "in_contacts", "in_dials", "in_states")


def roster(f: dict[str, DataFrame]) -> DataFrame:
    cl = (f["call_log"].select(C.caller_key("caller").alias("login")).where(F.col("login").isNotNull())
          .distinct())
    parts = [cl.select("login", F.lit("call_log").alias("_feed"))]
    for feed in ("dial_counts", "contact_counts", "agent_states"):
        parts.append(_logins(f[feed]).select("login", F.lit(feed).alias("_feed")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    flags = allrows.groupBy("login").agg(
        *[F.max(F.col("_feed") == F.lit(feed)).alias(name) for feed, name in (
            ("call_log", "in_call_log"), ("dial_counts", "in_dials"),
            ("contact_counts", "in_contacts"), ("agent_states", "in_states"))])
    names = (f["dial_counts"].select(C.email_login("email").alias("login"),
                                     C.display_name("first_name", "last_name").alias("display_name"))
             .groupBy("login").agg(F.min("display_name").alias("display_name")))
    return flags.join(names, "login", "left").select(
        "login", "in_call_log", "in_dials", "in_contacts", "in_states", "display_name")


def login_case_conflicts(f: dict[str, DataFrame]) -> DataFrame:
    out = None
    for feed in ("dial_counts", "contact_counts", "agent_states"):
        login = C.email_login("email")
        rows = (f[feed].where(F.col("email").isNotNull() & (login != F.lower(login)))
                .groupBy("email").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(feed).alias("feed"), "email", "rows",
                        F.lower(C.email_login("email")).alias("lower_login")))
        out = rows if out is None else out.unionByName(rows)
    return out


def login_domain_conflicts(f: dict[str, DataFrame]) -> DataFrame:
    out = None
    for feed in ("dial_counts", "agent_states"):
        emails = f[feed].select("email").where(F.col("email").isNotNull()).distinct()
        rows = (emails.groupBy(C.email_login("email").alias("login"))
                .agg(F.count(F.lit(1)).alias("emails"), F.array_sort(F.collect_list("email")).alias("email_list"))
                .where(F.col("emails") > 1)
                .select(F.lit(feed).alias("feed"), "login", "emails", "email_list"))
        out = rows if out is None else out.unionByName(rows)
    return out


def alias_split_agents(f: dict[str, DataFrame], period: Period) -> DataFrame:
    rows = calls.period_set_rows(f["call_log"].select("called_at", "caller", "bonus"), period)
    per_key = calls.sets_per_key_mapped(rows, f["login_aliases"])
    g = per_key.groupBy("login").agg(
        F.count(F.lit(1)).alias("keys"), F.array_sort(F.collect_list("key")).alias("key_list"),
        F.sum("sets").cast("long").alias("sets_total"), F.max("sets").alias("sets_max"))
    return g.where(F.col("keys") > 1)


def display_name_collisions(f: dict[str, DataFrame]) -> DataFrame:
    dial = (f["dial_counts"].select(C.display_name("first_name", "last_name").alias("display_name"))
            .where(F.col("display_name").isNotNull())
            .groupBy("display_name").agg(F.count(F.lit(1)).alias("dial_rows")))
    blocks = (timecard.blocks(f["timecard_lines"], f["nickname_map"], check_totals=False)
              .select("display_name").where(F.col("display_name").isNotNull())
              .groupBy("display_name").agg(F.count(F.lit(1)).alias("timecard_blocks")))
    j = dial.join(blocks, "display_name", "full")
    zero = F.lit(0).cast("long")
    j = j.select("display_name", F.coalesce("dial_rows", zero).alias("dial_rows"),
                 F.coalesce("timecard_blocks", zero).alias("timecard_blocks"))
    return j.where((F.col("dial_rows") > 1) | (F.col("timecard_blocks") > 1))


def timecard_only(f: S.Feeds, period: Period) -> DataFrame:
    names = S.productivity_rows(f, period).select("display_name").where(F.col("display_name").isNotNull()).distinct()
    blocks = timecard.blocks(f.timecard_lines, f.nickname_map)
    return blocks.join(names, "display_name", "left_anti").select(
        "source_file", "block_no", "name_text", "display_name", "paid_hours")


def without_timecard(f: S.Feeds, period: Period) -> DataFrame:
    prod = S.productivity_rows(f, period)
    names = (timecard.blocks(f.timecard_lines, f.nickname_map, check_totals=False)
             .select("display_name").where(F.col("display_name").isNotNull()).distinct())
    return prod.join(names, "display_name", "left_anti").select("display_name", "sets", "calling_hours")


def cross_feed_name_mismatch(f: dict[str, DataFrame]) -> DataFrame:
    rows = None
    for feed in ("dial_counts", "contact_counts", "agent_states"):
        r = f[feed].select(C.email_login("email").alias("login"), "first_name", "last_name")
        rows = r if rows is None else rows.unionByName(r)
    pairs = rows.where(F.col("login").isNotNull()).dropDuplicates(["login", "first_name", "last_name"])
    text = F.concat(F.coalesce("first_name", F.lit("")), F.lit("|"), F.coalesce("last_name", F.lit("")))
    g = pairs.groupBy("login").agg(F.count(F.lit(1)).alias("name_pairs"),
                                   F.array_sort(F.collect_set(text)).alias("names"))
    return g.where(F.col("name_pairs") > 1)


def caller_spellings(call_log: DataFrame) -> DataFrame:
    per = (call_log.select("caller").where(F.col("caller").isNotNull())
           .groupBy(C.caller_key("caller").alias("caller_key"), "caller").agg(F.count(F.lit(1)).alias("n")))
    g = per.groupBy("caller_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.array_sort(F.collect_list("caller")).alias("spelling_list"),
        F.sum("n").cast("long").alias("rows"))
    return g.where(F.col("spellings") > 1)


def contact_dial_consistency(contact_counts: DataFrame, dial_counts: DataFrame) -> DataFrame:
    cols = list(CONTACT_COLUMNS)
    c = contact_counts.where(F.col("email").isNotNull()).select("email", *cols, F.lit(True).alias("_c"))
    d = dial_counts.where(F.col("email").isNotNull()).select("email", *cols, F.lit(False).alias("_c"))
    # Distinct count tuples over both sides, nulls equal to nulls: more than
    # one means some contact row and some dial row of the email differ.
    tuples = c.unionByName(d).groupBy("email", *cols).agg(F.bool_or("_c").alias("_c"), F.bool_or(~F.col("_c")).alias("_d"))
    g = tuples.groupBy("email").agg(F.count(F.lit(1)).alias("_n"), F.bool_or("_c").alias("_has_c"),
                                    F.bool_or("_d").alias("_has_d")).where("_has_c")
    status = F.when(~F.col("_has_d"), F.lit("no_dial_row")).when(F.col("_n") > 1, F.lit("differs"))
    return g.select("email", status.alias("status")).where(F.col("status").isNotNull())


def agent_group_summary(dial_counts: DataFrame, contact_counts: DataFrame) -> DataFrame:
    d = dialer.with_login_total(dial_counts, "dials").groupBy("agent_group").agg(
        F.count(F.lit(1)).alias("dial_rows"), F.sum("dials").cast("long").alias("dials"))
    c = dialer.with_login_total(contact_counts, "contacts").groupBy("agent_group").agg(
        F.count(F.lit(1)).alias("contact_rows"), F.sum("contacts").cast("long").alias("contacts"))
    j = d.join(c, d["agent_group"].eqNullSafe(c["agent_group"]), "full")
    zero = F.lit(0).cast("long")
    return j.select(F.coalesce(d["agent_group"], c["agent_group"]).alias("agent_group"),
                    F.coalesce("dial_rows", zero).alias("dial_rows"), F.coalesce("dials", zero).alias("dials"),
                    F.coalesce("contact_rows", zero).alias("contact_rows"),
                    F.coalesce("contacts", zero).alias("contacts"))


def disposition_totals(dial_counts: DataFrame) -> DataFrame:
    """Summed as wide columns first, so only one row is turned into one per disposition."""
    measures = dialer.candidate_measures(dial_counts)
    value = {m: F.col(f"`{m}`") for m in measures}
    sums = dial_counts.agg(F.array(*[
        F.struct(F.lit(m).alias("disposition"), F.sum(v).cast("long").alias("calls"),
                 F.count_if(v != 0).alias("agent_rows")) for m, v in value.items()]).alias("totals"))
    return sums.select(F.inline("totals")).where(F.col("calls").isNotNull())


def dial_counts_long(dial_counts: DataFrame) -> DataFrame:
    return dialer.long_counts(dial_counts, ["email", "first_name", "last_name"])


def disposition_measures(dial_counts: DataFrame, contact_counts: DataFrame) -> DataFrame:
    return dialer.measure_names(dial_counts, "dial_counts").unionByName(
        dialer.measure_names(contact_counts, "contact_counts"))


def state_time_by_email(agent_states: DataFrame) -> DataFrame:
    sums = states.part_sums(agent_states.where(F.col("email").isNotNull()), ["email"])
    return sums.select("email", *[F.col(f"{s}_{p}").alias(f"{s}_{p}")
                                  for s in ("on_call", "ready") for p in ("h", "m", "s")])


def agent_state_hours(agent_states: DataFrame) -> DataFrame:
    from callboard.functions.params import STATE_COLUMNS
    rows = agent_states.where(F.col("email").isNotNull())
    bad = sum((F.coalesce(~C.hms_valid(st), F.lit(False)).cast("long") for st in STATE_COLUMNS), F.lit(0).cast("long"))
    sums = states.part_sums(rows, ["email"], states_used=STATE_COLUMNS, strict=False, bad_values=F.sum(bad))
    return sums.select("email", *[C.state_hours(f"{st}_h", f"{st}_m", f"{st}_s").alias(st) for st in STATE_COLUMNS],
                       "bad_values")


def scorecard_totals(card: DataFrame) -> DataFrame:
    t = card.agg(F.count(F.lit(1)).alias("rows"), F.sum("dials").cast("long").alias("dials"),
                 F.sum("contacts").cast("long").alias("contacts"), F.sum("sets").cast("long").alias("sets"),
                 F.sum("calling_hours").alias("calling_hours"), F.sum("paid_hours").alias("paid_hours"))
    return t.select("*", C.round2(C.ratio("sets", "dials") * F.lit(100.0)).alias("sets_per_dial_pct"),
                    C.round2(C.ratio("calling_hours", "paid_hours") * F.lit(100.0)).alias("utilization_pct"))


# Jobs over a folder of feeds.

def unmatched_setters_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return unmatched_setters(feeds(spark, folder, "call_log", "contact_counts", "dial_counts", "agent_states"),
                             period)


def agent_roster_job(spark: SparkSession, folder: str) -> DataFrame:
    return roster(feeds(spark, folder, "call_log", "dial_counts", "contact_counts", "agent_states"))


def login_case_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return login_case_conflicts(feeds(spark, folder, "dial_counts", "contact_counts", "agent_states"))


def login_domain_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return login_domain_conflicts(feeds(spark, folder, "dial_counts", "agent_states"))


def alias_split_agents_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return alias_split_agents(feeds(spark, folder, "call_log"), period)


def display_name_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return display_name_collisions(feeds(spark, folder, "dial_counts", "timecard_lines"))


def timecard_only_employees_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return timecard_only(scorecard_feeds(spark, folder), period)


def agents_without_timecard_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return without_timecard(scorecard_feeds(spark, folder), period)


def cross_feed_name_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_feed_name_mismatch(feeds(spark, folder, "dial_counts", "contact_counts", "agent_states"))


def caller_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    return caller_spellings(feeds(spark, folder, "call_log")["call_log"])


def contact_dial_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "contact_counts", "dial_counts")
    return contact_dial_consistency(f["contact_counts"], f["dial_counts"])


def agent_group_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "contact_counts", "dial_counts")
    return agent_group_summary(f["dial_counts"], f["contact_counts"])


def disposition_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return disposition_totals(feeds(spark, folder, "dial_counts")["dial_counts"])


def dial_counts_long_job(spark: SparkSession, folder: str) -> DataFrame:
    return dial_counts_long(feeds(spark, folder, "dial_counts")["dial_counts"])


def disposition_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "contact_counts", "dial_counts")
    return disposition_measures(f["dial_counts"], f["contact_counts"])


def state_time_by_email_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_time_by_email(feeds(spark, folder, "agent_states")["agent_states"])


def agent_state_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return agent_state_hours(feeds(spark, folder, "agent_states")["agent_states"])


def scorecard_totals_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return scorecard_totals(S.agent_scorecard(scorecard_feeds(spark, folder), period, ordered=False))


def bad_state_durations_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the malformed time-in-state cells as a quarantine table and return them as written."""
    from callboard.sources import sinks
    st = feeds(spark, folder, "agent_states")["agent_states"]
    path = out or sinks.fresh_run_path(spark, "state_quarantine")
    sinks.write_table(states.bad_cells(st), path)
    return spark.read.parquet(path)
