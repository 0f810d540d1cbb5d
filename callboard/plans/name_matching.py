"""Matching payroll employees to dialer agents by name.

The scorecard joins paid hours to dialer activity on a display name (first
name plus last initial), which splits a person when the timecard uses a
nickname and merges namesakes. This job matches each timecard block to a
dialer login with a stronger key and says how each match was made:

- ``full_name``: same last name and first name, ignoring case, dots, spacing
  and generational suffixes;
- ``nickname``: as above once a listed nickname is replaced by the formal
  first name;
- ``first_name_prefix``: same last name, and the timecard's first name begins
  the agent's first name (an unlisted short form);
- ``last_name_only``: the dialer row has no first name, and it is the only
  login with that last name;
- ``namesake`` / ``ambiguous_prefix``: the key fits several logins, so no
  login is chosen;
- ``no_match`` / ``unparsed``: nothing fits, or the name could not be read.

Every comparison is an equi-join against agent keys that were first reduced
to one row per key (candidate count and smallest login), so no key, however
common, produces pairs of rows: the agent side of each join never holds more
than one row per key. The first-name prefixes of an agent are bounded by the
length of the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.operators import names as N
from callboard.functions.params import REPORT_PERIOD, Period
from callboard.operators import calls, states, timecard
from callboard.plans import scorecard as S
from callboard.plans.jobs import feeds, scorecard_feeds


def agent_names(dial_counts: DataFrame, nick: DataFrame) -> DataFrame:
    """One row per dialer row with a login and a last name: login, email, names and keys.

    first_raw and first_key are null when the row has no first name.
    """
    rows = dial_counts.select(
        F.lower(C.email_login("email")).alias("login"), "email", "first_name", "last_name",
        N.last_name_key("last_name").alias("last_key"), N.first_word("first_name").alias("first_raw"))
    rows = rows.where(F.col("login").isNotNull() & (F.col("login") != "") & F.col("last_key").isNotNull())
    rows = rows.join(nick, rows["first_raw"] == nick["nick_key"], "left")
    return rows.withColumn("first_key", F.coalesce("formal_key", "first_raw")).drop("nick_key", "formal_key")


# Kinds of agent key: same last name and (formal) first name; same last name
# and a leading part of the first name; same last name alone.
FULL, PREFIX, LAST = "full", "prefix", "last"


def agent_keys(agents: DataFrame) -> DataFrame:
    """Every agent key of the three kinds, reduced to one row per key.

    Columns: last_key, kind, probe (the first-name text the key is looked up
    by; empty for the last-name kind), candidates (distinct logins), agent
    (login, email, first_name, last_name of the smallest login, with its
    smallest email) and no_first (no row of the key has a first name).
    """
    named = F.col("first_raw").isNotNull()
    probes = F.array(
        F.when(named, F.struct(F.lit(FULL).alias("kind"), F.col("first_key").alias("probe"))),
        F.struct(F.lit(LAST).alias("kind"), F.lit("").alias("probe")))
    prefix_probes = F.when(named, F.transform(
        F.array_distinct(F.concat(N.prefixes("first_raw"), N.prefixes("first_key"))),
        lambda p: F.struct(F.lit(PREFIX).alias("kind"), p.alias("probe")))).otherwise(F.array())
    rows = agents.select(
        "last_key", "login", "email", "first_name", "last_name", "first_raw",
        F.explode(F.filter(F.concat(probes, prefix_probes), lambda x: x.isNotNull())).alias("_k"))
    return (rows.groupBy("last_key", F.col("_k.kind").alias("kind"), F.col("_k.probe").alias("probe"))
            .agg(F.count_distinct("login").alias("candidates"),
                 F.min(F.struct("login", "email", "first_name", "last_name")).alias("agent"),
                 F.bool_and(F.col("first_raw").isNull()).alias("no_first")))


def match_timecard_names(timecard_lines: DataFrame, nicknames: DataFrame, dial_counts: DataFrame) -> DataFrame:
    """One row per timecard block with the dialer login it matches and the rule that matched it."""
    return match_blocks(timecard.blocks(timecard_lines, None, check_totals=False), nicknames, dial_counts)


def match_blocks(blocks: DataFrame, nicknames: DataFrame, dial_counts: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Match timecard blocks (as from ``timecard.blocks``) to dialer logins; ``keep`` names block columns to carry.

    Each block looks up three keys in one join against ``agent_keys`` and the
    hits are folded back to one row per block by a group on the block.
    """
    nick = N.nickname_keys(nicknames)
    keys = agent_keys(agent_names(dial_counts, nick))

    last_text, first_text = N.split_payroll_name("name_text")
    tc = blocks.select("source_file", "block_no", "employee_id", "name_text", *keep,
                       N.last_name_key(last_text).alias("last_key"), N.first_word(first_text).alias("first_raw"))
    tc = tc.join(nick, tc["first_raw"] == nick["nick_key"], "left")
    tc = tc.withColumn("first_key", F.coalesce("formal_key", "first_raw")).drop("nick_key", "formal_key")

    parsed = F.col("last_key").isNotNull() & F.col("first_raw").isNotNull()
    probes = F.when(parsed, F.array(
        F.struct(F.lit(FULL).alias("kind"), F.col("first_key").alias("probe")),
        F.struct(F.lit(PREFIX).alias("kind"), F.col("first_raw").alias("probe")),
        F.struct(F.lit(LAST).alias("kind"), F.lit("").alias("probe"))))
    looked = tc.select("*", F.explode_outer(probes).alias("_p")).select(
        "*", F.col("_p.kind").alias("kind"), F.col("_p.probe").alias("probe")).drop("_p")
    hits = looked.join(keys, ["last_key", "kind", "probe"], "left")

    def pick(kind: str, c: str):
        return F.max(F.when(F.col("kind") == kind, F.col(c)))

    per_block = hits.groupBy("source_file", "block_no").agg(
        F.first("employee_id", ignorenulls=True).alias("employee_id"),
        F.first("name_text", ignorenulls=True).alias("name_text"),
        *[F.first(k, ignorenulls=True).alias(k) for k in keep],
        F.max(F.col("first_key") != F.col("first_raw")).alias("_nickname"),
        F.max(parsed).alias("_parsed"),
        pick(FULL, "candidates").alias("full_n"), pick(FULL, "agent").alias("full_agent"),
        pick(PREFIX, "candidates").alias("pre_n"), pick(PREFIX, "agent").alias("pre_agent"),
        pick(LAST, "candidates").alias("last_n"), pick(LAST, "agent").alias("last_agent"),
        pick(LAST, "no_first").alias("last_no_first"))

    full_n, pre_n = F.col("full_n"), F.col("pre_n")
    unparsed = ~F.coalesce(F.col("_parsed"), F.lit(False))
    last_only = (F.col("last_n") == 1) & F.col("last_no_first")
    rule = (F.when(unparsed, F.lit("unparsed"))
            .when(full_n == 1, F.when(F.col("_nickname"), F.lit("nickname")).otherwise(F.lit("full_name")))
            .when(full_n > 1, F.lit("namesake"))
            .when(pre_n == 1, F.lit("first_name_prefix"))
            .when(pre_n > 1, F.lit("ambiguous_prefix"))
            .when(last_only, F.lit("last_name_only"))
            .otherwise(F.lit("no_match")))
    agent = (F.when(unparsed, F.lit(None))
             .when(full_n == 1, F.col("full_agent"))
             .when(full_n.isNull() & (pre_n == 1), F.col("pre_agent"))
             .when(full_n.isNull() & pre_n.isNull() & last_only, F.col("last_agent")))
    candidates = (F.when(unparsed, F.lit(0).cast("long"))
                  .when(full_n.isNull() & pre_n.isNull() & last_only, F.lit(1).cast("long"))
                  .otherwise(F.coalesce(full_n, pre_n, F.lit(0).cast("long"))))
    matched = per_block.select(
        "source_file", "block_no", "employee_id", "name_text", *keep,
        rule.alias("match_rule"), candidates.alias("candidates"), agent.alias("_agent"))

    # Blocks per matched login, counted in a window keyed by the login, or by
    # the block itself when unmatched, so unmatched blocks never meet in one group.
    per_key = Window.partitionBy(F.coalesce(F.col("_agent.login"), F.concat_ws(
        "#", F.lit(""), F.col("source_file"), F.col("block_no").cast("string"))))
    agent_blocks = F.when(F.col("_agent").isNotNull(), F.count(F.lit(1)).over(per_key)).otherwise(F.lit(0))
    return matched.select(
        "source_file", "block_no", "employee_id", "name_text", *keep, "match_rule", "candidates",
        F.col("_agent.login").alias("login"), F.col("_agent.email").alias("email"),
        F.col("_agent.first_name").alias("agent_first_name"), F.col("_agent.last_name").alias("agent_last_name"),
        agent_blocks.cast("long").alias("agent_blocks"))


def login_productivity(f: S.Feeds, period: Period = REPORT_PERIOD) -> DataFrame:
    """The scorecard's activity columns with one row per lower-cased login.

    Copies of an export row are dropped first (rows with equal email, or equal
    email and work day, are copies), a login's rows under several email
    domains are added up, and old logins are merged before sets are counted;
    every login is compared lower-cased.
    As in the scorecard, an agent needs contacts, sets, dials and calling
    hours to appear.
    """
    sets = (S.agent_sets(f.call_log, f.login_aliases, period, merge_aliases=True)
            .groupBy(F.lower("login").alias("login")).agg(F.sum("sets").cast("long").alias("sets")))
    contacts = (S.contact_totals(f.contact_counts).dropDuplicates(["email"])
                .groupBy(F.lower("login").alias("login")).agg(F.sum("contacts").alias("contacts")))
    dials = (S.dial_totals(f.dial_counts).dropDuplicates(["email"])
             .groupBy(F.lower("login").alias("login"))
             .agg(F.sum("dials").alias("dials"), F.min_by("first_name", "email").alias("first_name"),
                  F.min_by("last_name", "email").alias("last_name")))
    state_rows = f.agent_states.where(F.col("email").isNotNull()).dropDuplicates(["email", "work_date"])
    hours = states.calling_hours(state_rows.withColumn("login", F.lower(C.email_login("email"))), ["login"])
    j = contacts.join(sets, "login").join(dials, "login").join(hours, "login")
    ch = C.round2("calling_hours")
    rounded = C.tier_round_hours(ch)
    return j.select(
        "login", C.display_name("first_name", "last_name").alias("display_name"), "dials", "contacts", "sets",
        C.round2(C.ratio("sets", "dials") * F.lit(100.0)).alias("sets_per_dial_pct"),
        C.round2(C.ratio("sets", "contacts")).alias("sets_per_contact"),
        ch.alias("calling_hours"), C.whole_hours(ch).alias("whole_hours"),
        rounded.alias("calling_hours_rounded"), C.ratio("sets", rounded).alias("sets_per_hour"))


def scorecard_by_matched_names(f: S.Feeds, period: Period = REPORT_PERIOD) -> DataFrame:
    """The period scorecard with one row per login, paid hours joined by matched login.

    Paid hours of the blocks matched to one login are added up. Blocks that
    match no login stay as rows of their own with paid hours only, as in the
    display-name report, so no paid hour is lost. Keyed by login, namesakes no
    longer multiply rows and a nickname no longer splits a person.
    """
    blocks = timecard.blocks(f.timecard_lines, f.nickname_map)
    matched = match_blocks(blocks, f.nickname_map, f.dial_counts, keep=("display_name", "paid_hours"))
    # One group per matched login, and one per unmatched block, in a single pass.
    key = F.coalesce(F.col("login"), F.concat_ws("#", F.lit(""), F.col("source_file"),
                                                  F.col("block_no").cast("string")))
    paid = (matched.groupBy(key.alias("_key"))
            .agg(F.max("login").alias("_paid_login"), F.sum("paid_hours").alias("paid_hours"),
                 F.count(F.lit(1)).alias("timecard_blocks"), F.min("display_name").alias("_timecard_name"),
                 F.array_sort(F.collect_set("match_rule")).alias("match_rules")))
    prod = login_productivity(f, period)
    j = prod.join(paid, prod["login"] == paid["_key"], "full")
    util = F.try_divide(F.col("calling_hours"), F.col("paid_hours")) * F.lit(100.0)
    out = j.select(
        F.coalesce("login", "_paid_login").alias("login"),
        F.coalesce("display_name", "_timecard_name").alias("display_name"),
        "dials", "contacts", "sets", "sets_per_dial_pct", "sets_per_contact", "calling_hours",
        "whole_hours", "calling_hours_rounded", C.round2("sets_per_hour").alias("sets_per_hour"), "paid_hours",
        util.alias("utilization_pct"), F.coalesce("timecard_blocks", F.lit(0).cast("long")).alias("timecard_blocks"),
        "match_rules")
    return out.orderBy(F.desc_nulls_last("sets"), F.asc_nulls_last("display_name"), F.asc_nulls_last("login"))


def paid_vs_logged_hours(f: S.Feeds) -> DataFrame:
    """Per matched login, paid timecard hours beside the hours logged in to the dialer.

    Logged-in hours come from the state export (copies dropped, all of a
    login's email domains added up), over the whole export as the timecard
    covers it. ``unlogged_paid_hours`` is paid minus logged-in time: large
    values point at paid time with no dialer session, negative ones at
    sessions with no pay. Logins with no timecard match are left out. Cells that
    are no duration add no time; ``states.bad_cells`` lists them.
    """
    blocks = timecard.blocks(f.timecard_lines, f.nickname_map)
    matched = match_blocks(blocks, f.nickname_map, f.dial_counts, keep=("paid_hours",))
    paid = (matched.where(F.col("login").isNotNull()).groupBy("login")
            .agg(F.sum("paid_hours").alias("paid_hours"), F.count(F.lit(1)).alias("timecard_blocks"),
                 F.min("agent_first_name").alias("first_name"), F.min("agent_last_name").alias("last_name")))
    rows = f.agent_states.where(F.col("email").isNotNull()).dropDuplicates(["email", "work_date"])
    sums = states.part_sums(rows.withColumn("login", F.lower(C.email_login("email"))), ["login"],
                            states_used=("logged_in",), strict=False)
    logged = sums.select("login", C.state_hours("logged_in_h", "logged_in_m", "logged_in_s").alias("logged_in_hours"))
    j = paid.join(logged, "login", "left")
    return j.select(
        "login", C.display_name("first_name", "last_name").alias("display_name"), "timecard_blocks",
        "paid_hours", "logged_in_hours",
        C.round2(F.col("paid_hours") - F.coalesce("logged_in_hours", F.lit(0.0))).alias("unlogged_paid_hours"),
        C.round2(C.ratio("logged_in_hours", "paid_hours") * F.lit(100.0)).alias("logged_pct"))


def paid_vs_logged_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return paid_vs_logged_hours(scorecard_feeds(spark, folder))


def agent_scorecard_matched_names_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return scorecard_by_matched_names(scorecard_feeds(spark, folder), period)


def timecard_name_matching_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "timecard_lines", "nickname_map", "dial_counts")
    return match_timecard_names(f["timecard_lines"], f["nickname_map"], f["dial_counts"])


# The matching rules as the accuracy report groups them.
RULE_GROUPS = {
    "full_name": "name", "last_name_only": "name", "nickname": "nickname", "first_name_prefix": "nickname",
    "namesake": "ambiguous", "ambiguous_prefix": "ambiguous", "no_match": "none", "unparsed": "none",
}


def match_accuracy(matched: DataFrame, employee_logins: DataFrame, aliases: DataFrame, dial_counts: DataFrame) -> DataFrame:
    """How often each kind of rule found the right login, for employees whose login is known.

    Known logins are mapped from old to current ones. Those that the dialer export does not have
    are left out, since no match could be right.
    """
    listed = employee_logins.select("employee_id", F.lower("login").alias("key"))
    known = calls.map_aliases(listed, aliases, out="known").select("employee_id", F.lower("known").alias("known"))
    dialled = dial_counts.select(F.lower(C.email_login("email")).alias("known")).distinct()
    rows = matched.select(F.trim("employee_id").try_cast("long").alias("employee_id"), "login", "match_rule").join(
        known.join(dialled, "known", "left_semi"), "employee_id")
    groups = F.create_map(*[F.lit(x) for pair in RULE_GROUPS.items() for x in pair])
    g = rows.groupBy(groups[F.col("match_rule")].alias("rule")).agg(
        F.count("*").alias("blocks"), F.count_if(F.lower("login") == F.col("known")).alias("correct"))
    return g.withColumn("correct_pct", C.round2(C.ratio("correct", "blocks") * F.lit(100.0)))


def timecard_match_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "timecard_lines", "nickname_map", "dial_counts", "employee_logins")
    matched = match_timecard_names(f["timecard_lines"], f["nickname_map"], f["dial_counts"])
    return match_accuracy(matched, f["employee_logins"], f["login_aliases"], f["dial_counts"])
