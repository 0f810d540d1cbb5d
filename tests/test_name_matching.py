"""Matching timecard employees to dialer agents by name.

The names, logins and hours below are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, duckdb_over, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from callboard.operators import timecard
from callboard.plans import jobs, name_matching
from callboard.plans import scorecard as S
from callboard.plans.reference_sql import LOGIN_PRODUCTIVITY_SQL
from test_timecard import SCHEMA, block, numbered

DIAL_SCHEMA = "email string, first_name string, last_name string"
NICK_SCHEMA = "alias string, canonical string"


def _agents(spark):
    return spark.createDataFrame([
        ("aplum@d.example", "Anabel", "Plum"),
        ("APlum@other.example", "Anabel", "Plum"),      # same login under a second domain
        ("bvan@d.example", "Bory", "Van Stone"),
        ("csoley@d.example", "Corin", "Soley"),         # suffix only on the timecard
        ("dreed@d.example", "Delphine", "Reed"),        # listed nickname Del
        ("ewest@d.example", "Evangeline", "West"),      # unlisted short form Eva
        ("fnash1@d.example", "Fern", "Nash"),           # two agents with one name
        ("fnash2@d.example", "Fern", "Nash"),
        ("gkay@d.example", None, "Kay"),                # no first name in the dialer
        ("hlow@d.example", "Hale", "Low"),
        ("hlow2@d.example", "Hallam", "Low"),           # two agents starting 'Hal'
        ("jst@d.example", "Joss", "St. Clair"),
        (None, "Nobody", "None"),
    ], DIAL_SCHEMA)


def _timecard(spark):
    names = [
        "Plum, ANABEL",            # case only
        "Van Stone,Bory",          # no space after the comma
        "Soley Jr, Corin",         # suffix
        "Reed, Del",               # listed nickname
        "West, Eva",               # unlisted short form
        "Nash, Fern",              # namesakes
        "Kay, Gwen",               # last name only
        "Low, Hal",                # ambiguous short form
        "St Clair Joss",           # no comma, dotless prefix
        "Outsider, Ivo",           # not an agent
        None,                      # no name at all
    ]
    blocks = [block(100 + i, n, 8.0) for i, n in enumerate(names)]
    return spark.createDataFrame(numbered("tc.csv", blocks), SCHEMA)


def test_rules_on_built_rows(spark):
    nick = spark.createDataFrame([("Del", "Delphine"), ("Unused", "Never")], NICK_SCHEMA)
    out = name_matching.match_timecard_names(_timecard(spark), nick, _agents(spark))
    got = {r["employee_id"]: (r["match_rule"], r["login"], r["candidates"]) for r in out.collect()}
    assert got == {
        "100": ("full_name", "aplum", 1),
        "101": ("full_name", "bvan", 1),
        "102": ("full_name", "csoley", 1),
        "103": ("nickname", "dreed", 1),
        "104": ("first_name_prefix", "ewest", 1),
        "105": ("namesake", None, 2),
        "106": ("last_name_only", "gkay", 1),
        "107": ("ambiguous_prefix", None, 2),
        "108": ("full_name", "jst", 1),
        "109": ("no_match", None, 0),
        "110": ("unparsed", None, 0),
    }
    emails = {r["login"]: r["email"] for r in out.where("login is not null").collect()}
    assert emails["aplum"] == "APlum@other.example"


def test_two_blocks_of_one_agent_are_counted(spark):
    lines = spark.createDataFrame(numbered("tc.csv", [block(1, "Plum, Anabel", 8.0), block(2, "plum, anabel", 4.0)]),
                                  SCHEMA)
    nick = spark.createDataFrame([], NICK_SCHEMA)
    out = name_matching.match_timecard_names(lines, nick, _agents(spark)).collect()
    assert [r["agent_blocks"] for r in out] == [2, 2]


def _norm(text):
    if text is None:
        return None
    t = " ".join(text.lower().replace(".", "").split())
    return t or None


def _brute_force(blocks, agents, nicknames):
    """Every block against every agent row, in plain Python."""
    nick = {}
    for a, c in nicknames:
        if _norm(a) and _norm(c):
            nick.setdefault(_norm(a), _norm(c))
    suffixes = ("jr", "sr", "ii", "iii", "iv")

    def last_key(t):
        t = _norm(t)
        if t is None:
            return None
        words = t.replace(",", " ").split()
        if len(words) > 1 and words[-1] in suffixes:
            t = " ".join(t.split()[:-1]).rstrip(", ").strip()
        return t or None

    def first_word(t):
        t = _norm(t)
        return t.split(" ")[0] if t else None

    people = []
    for email, first, last in agents:
        if email is None:
            continue
        login = email.split("@")[0].lower()
        lk, fr = last_key(last), first_word(first)
        if login and lk:
            people.append((login, lk, fr, nick.get(fr, fr) if fr else None))
    out = {}
    for emp, name in blocks:
        if name is None:
            out[emp] = None
            continue
        name = name.strip()
        if "," in name:
            last, first = name.split(",", 1)
        else:
            parts = name.rsplit(None, 1)
            last, first = (parts[0], parts[1]) if len(parts) == 2 else (None, None)
        lk, fr = last_key(last), first_word(first)
        if lk is None or fr is None:
            out[emp] = None
            continue
        fk = nick.get(fr, fr)
        full = {p[0] for p in people if p[1] == lk and p[2] is not None and p[3] == fk}
        pre = {p[0] for p in people if p[1] == lk and p[2] is not None
               and (p[2].startswith(fr) or p[3].startswith(fr))}
        same_last = {(p[0], p[2] is None) for p in people if p[1] == lk}
        if len(full) == 1:
            out[emp] = full.pop()
        elif full:
            out[emp] = None
        elif len(pre) == 1:
            out[emp] = pre.pop()
        elif pre:
            out[emp] = None
        else:
            logins = {lg for lg, _ in same_last}
            only_unnamed = len(logins) == 1 and all(nf for _, nf in same_last)
            out[emp] = logins.pop() if only_unnamed else None
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_tables(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = spark.read.parquet(os.path.join(d, "timecard_lines.parquet"))
    dial = spark.read.parquet(os.path.join(d, "dial_counts.parquet"))
    nick = spark.read.parquet(os.path.join(d, "nickname_map.parquet"))
    got = {(r["source_file"], r["block_no"]): r["login"]
           for r in name_matching.match_timecard_names(lines, nick, dial).collect()}
    blocks = [((r["source_file"], r["block_no"]), r["name_text"])
              for r in timecard.blocks(lines, None, check_totals=False).collect()]
    agents = [(r["email"], r["first_name"], r["last_name"]) for r in dial.collect()]
    nicknames = [(r["alias"], r["canonical"]) for r in nick.collect()]
    want = _brute_force(blocks, agents, nicknames)
    assert got == want


def test_matched_scorecard_keeps_every_paid_hour_once(spark, small):
    card = name_matching.agent_scorecard_matched_names_job(spark, small)
    f = jobs.scorecard_feeds(spark, small)
    blocks_total = timecard.blocks(f.timecard_lines, f.nickname_map).agg(F.sum("paid_hours")).first()[0]
    got = card.agg(F.sum("paid_hours"), F.count("login"), F.countDistinct("login")).first()
    assert abs(got[0] - blocks_total) < 1e-6
    assert got[1] == got[2]
    blocks = card.agg(F.sum("timecard_blocks")).first()[0]
    assert blocks == timecard.blocks(f.timecard_lines, None, check_totals=False).count()


def test_login_productivity_drops_copies_and_adds_domains(spark):

    # Made-up feeds: one agent under two email domains, with a copied row in each export.
    counts = "email string, agent_group string, first_name string, last_name string, appointment_set_calls bigint"
    dials = spark.createDataFrame([("ann@a.example", None, "Ann", "Lee", 10), ("ann@a.example", None, "Ann", "Lee", 10),
                                   ("Ann@b.example", None, "Ann", "Lee", 5)], counts)
    contacts = spark.createDataFrame([("ann@a.example", None, "Ann", "Lee", 4), ("ann@a.example", None, "Ann", "Lee", 4),
                                      ("Ann@b.example", None, "Ann", "Lee", 1)], counts)
    st = ("email string, agent_group string, first_name string, last_name string, work_date string, "
          "after_call_work string, logged_in string, not_ready string, on_call string, ready string, ringing string")
    day = ("2024/03/12", None, None, None, "01:00:00", "00:30:00", None)
    agent_states = spark.createDataFrame([("ann@a.example", None, "Ann", "Lee", *day),
                                          ("ann@a.example", None, "Ann", "Lee", *day),
                                          ("Ann@b.example", None, "Ann", "Lee", *day)], st)
    calls = spark.createDataFrame(
        [(1, "2024-03-12 10:00:00", "ANN", "$5.00"), (2, "2024-03-12 11:00:00", "old_ann", "$5.00"),
         (3, "2024-03-12 12:00:00", "ann", "$0.00")],
        "lead_id long, called_at string, caller string, bonus string"
    ).withColumn("called_at", F.col("called_at").cast("timestamp_ntz"))
    aliases = spark.createDataFrame([("old_ann", "ann")], NICK_SCHEMA)
    empty_lines = spark.createDataFrame([], SCHEMA)
    f = S.Feeds(call_log=calls, contact_counts=contacts, dial_counts=dials, agent_states=agent_states,
                timecard_lines=empty_lines, login_aliases=aliases, nickname_map=spark.createDataFrame([], NICK_SCHEMA))
    rows = name_matching.login_productivity(f).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["login"], r["dials"], r["contacts"], r["sets"], r["calling_hours"]) == ("ann", 15, 5, 2, 3.0)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_login_productivity_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = name_matching.login_productivity(jobs.scorecard_feeds(spark, d))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duckdb_over(d), LOGIN_PRODUCTIVITY_SQL))


def test_paid_vs_logged_hours_on_built_rows(spark):
    # Made-up agents, state rows and timecard blocks.
    st = ("email string, agent_group string, first_name string, last_name string, work_date string, "
          "after_call_work string, logged_in string, not_ready string, on_call string, ready string, ringing string")
    day = (None, "07:30:00", None, "01:00:00", None, None)
    agent_states = spark.createDataFrame([
        ("aplum@d.example", None, "Anabel", "Plum", "2024/03/12", *day),
        ("aplum@d.example", None, "Anabel", "Plum", "2024/03/12", *day),      # a copy
        ("APlum@other.example", None, "Anabel", "Plum", "2024/03/13", *day),  # second domain
        ("bvan@d.example", None, "Bory", "Van Stone", "2024/03/12", *day),
    ], st)
    lines = spark.createDataFrame(numbered("tc.csv", [block(1, "Plum, Anabel", 16.0), block(2, "Van Stone, Bory", 8.0),
                                                      block(3, "Outsider, Ivo", 8.0)]), SCHEMA)
    f = S.Feeds(call_log=spark.createDataFrame([], "called_at timestamp_ntz, caller string, bonus string"),
                contact_counts=_agents(spark), dial_counts=_agents(spark), agent_states=agent_states,
                timecard_lines=lines, login_aliases=spark.createDataFrame([], NICK_SCHEMA),
                nickname_map=spark.createDataFrame([], NICK_SCHEMA))
    got = {r["login"]: (r["paid_hours"], r["logged_in_hours"], r["unlogged_paid_hours"], r["logged_pct"])
           for r in name_matching.paid_vs_logged_hours(f).collect()}
    assert got == {"aplum": (16.0, 15.0, 1.0, 93.75), "bvan": (8.0, 7.5, 0.5, 93.75)}


def _logged_hours_feeds(spark, logged_in):
    """Made-up feeds of one agent with 16 paid hours and these log-in times, one per day."""
    days = [("aplum@d.example", f"2024/03/{12 + n}", time) for n, time in enumerate(logged_in)]
    lines = spark.createDataFrame(numbered("tc.csv", [block(1, "Plum, Anabel", 16.0)]), SCHEMA)
    return S.Feeds(call_log=None, contact_counts=None, dial_counts=_agents(spark),
                   agent_states=spark.createDataFrame(days, "email string, work_date string, logged_in string"), timecard_lines=lines,
                   login_aliases=None, nickname_map=spark.createDataFrame([], NICK_SCHEMA))


def test_paid_vs_logged_hours_with_unreadable_times(spark):
    f = _logged_hours_feeds(spark, ["07:30:00", "00:00", "--:--:--", None])
    got = [(r.login, r.logged_in_hours, r.unlogged_paid_hours) for r in name_matching.paid_vs_logged_hours(f).collect()]
    assert got == [("aplum", 7.5, 8.5)]
