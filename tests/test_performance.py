"""Group scorecard and match accuracy on small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from callboard.plans.jobs import scorecard_feeds
from callboard.plans.name_matching import match_accuracy
from callboard.plans.performance import bonus_payout, group_scorecard
from callboard.functions.params import REPORT_PERIOD


def test_groups_add_up_their_agents(spark, small):
    """Against the same sums taken in Python, agent by agent."""
    f = scorecard_feeds(spark, small)
    counts = [c for c, kind in f.dial_counts.dtypes if kind == "bigint"]
    group, dials = {}, {}
    for r in {tuple(r.asDict().items()) for r in f.dial_counts.collect()}:
        r = dict(r)
        if r["email"] is not None:
            login = r["email"].split("@")[0]
            group[login] = min((g for g in (group.get(login), r["agent_group"]) if g is not None), default=None)
            dials[login] = dials.get(login, 0) + sum(r[c] or 0 for c in counts)
    contacted = {r.email.split("@")[0] for r in f.contact_counts.where("email is not null").collect()}
    present = {r.email.split("@")[0] for r in f.agent_states.where("email is not null").select("email").distinct().collect()}
    alias = {r.alias: r.canonical for r in f.login_aliases.collect()}
    rows = f.call_log.where("caller is not null and called_at >= '2024-03-11' and called_at < '2024-03-25'").select("caller", "bonus").collect()
    want: dict = {}
    sets: dict = {}
    for r in rows:
        if r.bonus != "$0.00":
            login = alias.get(r.caller.lower(), r.caller.lower())
            sets[login] = sets.get(login, 0) + 1
    for login in sets.keys() & group.keys() & contacted & present:
        n, s, d = want.get(group[login], (0, 0, 0))
        want[group[login]] = (n + 1, s + sets[login], d + dials[login])
    got = group_scorecard(f).collect()
    assert {r.agent_group: (r.agents, r.sets, r.dials) for r in got} == want
    assert all(abs(r.sets_per_dial_pct - r.sets / r.dials * 100) <= 0.0051 for r in got if r.dials)


def test_match_accuracy_counts_right_logins(spark):
    matched = spark.createDataFrame(
        [("1", "ann", "full_name"), ("2", "bob", "full_name"), ("3", None, "namesake"), ("4", "dan", "nickname"), ("x", "eve", "nickname")],
        "employee_id string, login string, match_rule string")
    known = spark.createDataFrame([(1, "OldAnn"), (2, "rob"), (3, "cat"), (4, "gone")], "employee_id long, login string")
    aliases = spark.createDataFrame([("oldann", "Ann")], "alias string, canonical string")
    dials = spark.createDataFrame([("Ann@a",), ("rob@a",), ("cat@a",), ("cat@b",)], "email string")
    got = {tuple(r) for r in match_accuracy(matched, known, aliases, dials).collect()}
    assert got == {("name", 2, 1, 50.0), ("ambiguous", 1, 0, 0.0)}


def test_bonus_texts(spark):
    rows = [(1, b, c) for b, c in [("$5.00", "A"), ("$5.00", "A"), (" -$2.50 ", "a"), ("7", "a"), ("N/A", "a"), (" ", "a"), (None, None)]]
    log = spark.createDataFrame(rows, "lead_id long, bonus string, caller string").selectExpr(
        "lead_id", "timestamp_ntz'2024-03-12 10:00:00' called_at", "caller", "bonus", "'c' campaign", "'d' dealer",
        "'n' notes", "timestamp_ntz'2024-03-12 10:00:00' logged_at")
    aliases = spark.createDataFrame([], "alias string, canonical string")
    got = {r.login: (float(r.bonus_total), r.paid_calls, r.unreadable) for r in bonus_payout(log, aliases, REPORT_PERIOD).collect()}
    assert got == {"a": (9.5, 2, 1), None: (0.0, 0, 0)}
    # A mistyped amount too large for any payout.
    huge = log.limit(1).withColumns({"bonus": F.lit("9" * 20), "caller": F.lit("b")})
    assert {r.login: r.bonus_total for r in bonus_payout(log.union(huge), aliases, REPORT_PERIOD).collect()}["b"] is None
