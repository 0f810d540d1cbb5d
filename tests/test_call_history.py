"""Sessions, lead histories, set rates, identities and silences against plain Python, row by row.

They run over the small tables with nulls, repeated rows and repeated keys, and over clean ones.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from functools import reduce
from itertools import product

import pytest
from compare import assert_same_rows, rows_of_spark

from callboard.plans import activity, identities, leads
from callboard.plans.call_log_jobs import CALL_LOG_COLUMNS
from callboard.plans.jobs import feeds
from callboard.sources import sinks
from callboard.streaming.jobs import folder_stream
from callboard.streaming.silences import SilenceWatch, streaming_silent_agents_job

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def log(spark, folder):
    """The call log's rows, and a function from callers to logins."""
    f = feeds(spark, folder, "call_log")
    alias = {r.alias: r.canonical for r in f["login_aliases"].collect()}
    return f["call_log"].select(*CALL_LOG_COLUMNS).collect(), lambda caller: alias.get(caller.lower(), caller.lower())


def test_call_sessions(spark, folder, log):
    rows, login = log
    by = defaultdict(list)
    for r in set(rows):
        if r.called_at and r.caller is not None:
            by[login(r.caller)].append((r.called_at, r.bonus != "$0.00"))
    want = []
    for who, own in by.items():
        own.sort()
        session = []
        for at, won in [*own, (dt.datetime.max, None)]:
            if session and at - session[-1][0] > dt.timedelta(minutes=30):
                want.append((who, session[0][0], session[-1][0], len(session), sum(w for _, w in session)))
                session = []
            session.append((at, won))
    assert_same_rows(rows_of_spark(activity.agent_call_sessions_job(spark, folder)), want)


def test_a_pause_of_exactly_half_an_hour_is_no_break(spark):
    start = dt.datetime(2024, 3, 12, 23, 40)
    gaps = [0, 30 * 60, 30 * 60 + 1, 5]
    times = [start + dt.timedelta(seconds=sum(gaps[: k + 1])) for k in range(4)]
    made = spark.createDataFrame([(k, t, "Ann", "$5", "c", "d", "n", t) for k, t in enumerate(times)],
                                 "lead_id long, called_at timestamp_ntz, caller string, bonus string, campaign string, dealer string, "
                                 "notes string, logged_at timestamp_ntz")
    none = spark.createDataFrame([], "alias string, canonical string")
    got = sorted(rows_of_spark(activity.call_sessions(made, none)))
    assert [r[3] for r in got] == [2, 2] and got[0][2] == times[1]


def by_lead(rows, keep=lambda r: True):
    found = defaultdict(list)
    for r in rows:
        if r.called_at and keep(r):
            found[r.lead_id].append(r)
    return found


def test_set_survival(spark, folder, log):
    rows, _ = log
    end, ages = max(r.called_at for r in rows if r.called_at), []
    for own in by_lead(rows).values():
        sets = [r.called_at for r in own if r.bonus != "$0.00"]
        if sets:
            lost = [r.called_at for r in own if r.bonus == "$0.00" and r.called_at > min(sets)]
            ages.append(((min(lost, default=end) - min(sets)) // DAY, bool(lost)))
    want, share = [], 100.0
    for age in sorted({a for a, lost in ages if lost}):
        at_risk, undone = sum(a >= age for a, _ in ages), ages.count((age, True))
        share *= 1 - undone / at_risk
        want.append((age, at_risk, undone, share))
    assert_same_rows(rows_of_spark(leads.set_survival_job(spark, folder)), want)


def test_leads_set_again(spark, folder, log):
    rows, login = log
    found = {}
    for lead, own in by_lead(rows, lambda r: r.caller is not None).items():
        for a, b, c in product(own, repeat=3):
            x, y = login(a.caller), login(c.caller)
            if a.called_at < b.called_at < c.called_at and x != y and a.bonus != "$0.00" and b.bonus == "$0.00" and c.bonus != "$0.00":
                old = found.get((lead, x, y), (a.called_at, c.called_at))
                found[lead, x, y] = min(old[0], a.called_at), min(old[1], c.called_at)
    assert_same_rows(rows_of_spark(leads.lead_call_patterns_job(spark, folder)), [(*k, *v) for k, v in found.items()])


def test_leads_set_again_on_dense_histories(spark):
    """Few moments and logins, so that ties and repeated patterns are common."""
    draw = random.Random(3)
    made = list({(draw.randrange(60), dt.datetime(2024, 3, 12, draw.randrange(7)), draw.choice("abc"), draw.choice(["$0.00", "$5"])) for _ in range(500)})
    df = spark.createDataFrame(made, "lead_id long, called_at timestamp_ntz, caller string, bonus string")
    found = {}
    for a, b, c in product(made, repeat=3) if len(made) < 130 else ((a, b, c) for a in made for b in made if b[0] == a[0] for c in made if c[0] == a[0]):
        if a[0] == b[0] == c[0] and a[1] < b[1] < c[1] and a[2] != c[2] and (a[3], b[3], c[3]) == ("$5", "$0.00", "$5"):
            old = found.get((a[0], a[2], c[2]), (a[1], c[1]))
            found[a[0], a[2], c[2]] = min(old[0], a[1]), min(old[1], c[1])
    none = spark.createDataFrame([], "alias string, canonical string")
    assert len(found) > 20
    assert_same_rows(rows_of_spark(leads.leads_set_again(df, none)), [(*k, *v) for k, v in found.items()])


def test_handover_ranks(spark, folder, log):
    rows, login = log
    handed = set()
    for lead, own in by_lead(rows, lambda r: r.caller is not None).items():
        handed |= {(lead, login(a.caller), login(b.caller)) for a in own for b in own
                   if a.bonus == "$0.00" and b.bonus != "$0.00" and a.called_at < b.called_at and login(a.caller) != login(b.caller)}
    weight = Counter((x, y) for _, x, y in handed)
    given = Counter()
    for (x, _), w in weight.items():
        given[x] += w
    nodes = sorted({v for pair in weight for v in pair})
    rank = dict.fromkeys(nodes, 1 / max(len(nodes), 1))
    for _ in range(200):
        idle = sum(r for v, r in rank.items() if not given[v])
        new = dict.fromkeys(nodes, 0.15 / max(len(nodes), 1) + 0.85 * idle / max(len(nodes), 1))
        for (x, y), w in weight.items():
            new[y] += 0.85 * rank[x] * w / given[x]
        rank = new
    want = [(v, len({h[0] for h in handed if h[2] == v}), len({h[0] for h in handed if h[1] == v}), rank[v]) for v in nodes]
    assert_same_rows(rows_of_spark(leads.lead_handover_rank_job(spark, folder)), want, rel=1e-4)


def log_likelihood(counts, a, b):
    g = math.lgamma
    return sum(g(k + a) + g(n - k + b) - g(n + a + b) for n, k in counts) - len(counts) * (g(a) + g(b) - g(a + b))


def shifts_by_hand(series, penalty):
    """The best of all ways to divide a short series into stretches of three days or more."""
    def cost(part):
        n, s = sum(c for c, _ in part), sum(s for _, s in part)
        return -2 * sum(x * math.log(x / n) for x in (s, n - s) if x)

    options = []
    for chosen in product([False, True], repeat=max(len(series) - 1, 0)):
        cuts = [k + 1 for k, c in enumerate(chosen) if c]
        ends = [0, *cuts, len(series)]
        if not cuts or min(b - a for a, b in zip(ends, ends[1:])) >= 3:
            total = sum(cost(series[a:b]) for a, b in zip(ends, ends[1:])) + penalty * len(cuts)
            options.append((round(total, 7), len(cuts), cuts))
    return min(options)[2]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = reduce(lambda new, j: [*new, min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != b[j - 1]))], range(1, len(b) + 1), [i])
    return row[-1]


def test_nearest_logins(spark, folder, log):
    rows, _ = log
    f = feeds(spark, folder, "dial_counts")
    known = {r.email.split("@")[0].lower() for r in f["dial_counts"].collect() if r.email is not None}
    known = {k for k in known | {r.alias.lower() for r in f["login_aliases"].collect()} if k}
    want = []
    for key, n in Counter(r.caller.lower() for r in rows if r.caller is not None).items():
        if key not in known:
            near = defaultdict(list)
            for login in known:
                if abs(len(login) - len(key.strip(" "))) <= 2:
                    near[edit_distance(key.strip(" "), login)].append(login)
            edits = min((e for e in near if e <= 2), default=None)
            want.append((key, n, edits, None if edits is None else tuple(sorted(near[edits]))))
    assert_same_rows(rows_of_spark(identities.misspelt_callers_job(spark, folder)), want)


def test_near_logins_of_made_up_callers(spark):
    callers = [" ann", "an", "nan", "ännn", "", " ", "a", "x" * 5_000, "bob", None]
    log = spark.createDataFrame([(c,) for c in callers], "caller string")
    dials = spark.createDataFrame([("Ann@x",), ("bo",), ("@x",), (None,)], "email string")
    aliases = spark.createDataFrame([("ab", "ann")], "alias string, canonical string")
    got = {r[0]: r[2:] for r in rows_of_spark(identities.nearest_logins(log, dials, aliases))}
    assert got == {" ann": (0, ("ann",)), "an": (1, ("ab", "ann")), "nan": (2, ("ab", "ann")), "ännn": (2, ("ann",)), "": (2, ("ab", "bo")),
                   " ": (2, ("ab", "bo")), "a": (1, ("ab",)), "x" * 5_000: (None, None), "bob": (1, ("bo",))}


def test_index_of_logins_is_not_broadcast(spark):
    # Made-up callers and logins.
    log = spark.createDataFrame([("an",)], "caller string")
    dials = spark.createDataFrame([("ann@x",)], "email string")
    found = identities.nearest_logins(log, dials, spark.createDataFrame([], "alias string, canonical string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [part" in plan and "BroadcastHashJoin [part" not in plan


def test_persons(spark, folder, log):
    rows, _ = log
    names = (*identities.AGENT_EXPORTS,)
    f = feeds(spark, folder, *names)
    links = []
    def norm(x):
        return x.lower().strip(" ")
    for r in {r.email for n in names for r in f[n].select("email").distinct().collect()} - {None}:
        links.append((("email", r), ("login", norm(r.split("@")[0]))))
    for r in spark.read.parquet(f"{folder}/employee_logins.parquet").collect():
        links.append((("employee", str(r.employee_id)), ("login", norm(r.login))))
    for r in f["login_aliases"].collect():
        links += [(("login", norm(r.alias)), ("login", norm(r.canonical)))] + [(("login", norm(x)),) * 2 for x in (r.alias, r.canonical)]
    links += [(("login", norm(r.caller)),) * 2 for r in rows if r.caller is not None]
    near = defaultdict(set)
    for a, b in links:
        if ("login", "") not in (a, b):
            near[a].add(b)
            near[b].add(a)
    want, seen = [], set()
    for start in near:
        if start not in seen:
            group, front = {start}, [start]
            while front:
                front = [y for x in front for y in near[x] if y not in group and not group.add(y)]
            seen |= group
            want += [(*x, min(i for k, i in group if k == "login"), len(group)) for x in group]
    assert_same_rows(rows_of_spark(identities.agent_identities_job(spark, folder)), want)


def test_pseudonyms(spark, folder, log):
    rows, login = log
    root = sinks.fresh_run_path(spark, "test_pseudonyms")
    out = {k: identities.pseudonymise_feeds(spark, folder, secret, f"{root}/{k}") for k, secret in (("a", "one"), ("b", "one"), ("c", "two"))}
    shared = {k: spark.read.parquet(f"{path}/call_log.parquet") for k, path in out.items()}
    assert Counter(map(tuple, shared["a"].collect())) == Counter(map(tuple, shared["b"].collect()))
    counts = Counter(None if r.caller is None else login(r.caller).lower() for r in rows)
    agents = {k: Counter(r.agent for r in df.collect()) for k, df in shared.items()}
    assert sorted(agents["a"].values()) == sorted(counts.values()) and agents["a"][None] == counts[None]
    assert agents["a"].keys() & agents["c"].keys() <= {None}
    dials = spark.read.parquet(f"{out['a']}/dial_counts.parquet")
    assert not {"email", "first_name", "last_name"} & set(dials.columns)
    assert {r.agent for r in dials.collect()} & agents["a"].keys()
    with pytest.raises(ValueError, match="secret"):
        identities.pseudonymise_feeds(spark, folder, "", f"{root}/d")


def silences_by_hand(rows, login, end):
    by = defaultdict(list)
    for at, caller in rows:
        if at and caller is not None and dt.datetime(2024, 3, 4) <= at < dt.datetime(2024, 4, 1):
            by[login(caller)].append(at)
    found = []
    for who, own in by.items():
        times = sorted(set(own))
        for at, after in zip(times, [*times[1:], None]):
            if (after or end) - at > 3 * DAY and sum(at - 7 * DAY <= t <= at for t in own) >= 10:
                found.append((who, at, after))
    return found


def test_silent_agents(spark, folder, log):
    rows, login = log
    want = silences_by_hand([(r.called_at, r.caller) for r in rows], login, dt.datetime(2024, 4, 1))
    assert_same_rows(rows_of_spark(streaming_silent_agents_job(spark, folder)), want)


def test_silences_are_reported_and_withdrawn(spark, tmp_path):
    """Made-up calls: ann stops on the 10th while bob goes on; a late call of hers then fills the pause."""
    def deliver(rows):
        spark.createDataFrame(rows, "called_at timestamp_ntz, caller string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def catch_up():
        watch = SilenceWatch(spark, str(tmp_path / "state"), spark.createDataFrame([("old", "ann")], "alias string, canonical string"))
        schema = spark.createDataFrame([], "called_at timestamp_ntz, caller string").schema
        watch.start(folder_stream(spark, str(tmp_path / "in"), schema)).awaitTermination()
        return sorted(rows_of_spark(watch.published.read()))

    ann = [(dt.datetime(2024, 3, d, 9, m), c) for d in range(6, 11) for m, c in ((0, "Ann"), (1, "old"), (1, "ann"))]
    deliver(ann)
    assert catch_up() == []
    deliver([(dt.datetime(2024, 3, 14, 9), "bob")])
    assert catch_up() == [("ann", dt.datetime(2024, 3, 10, 9, 1), None)]
    deliver([(dt.datetime(2024, 3, 16, 9), "ann")])
    assert catch_up() == [("ann", dt.datetime(2024, 3, 10, 9, 1), dt.datetime(2024, 3, 16, 9))]
    deliver([(dt.datetime(2024, 3, 13, 9), "ann")])
    assert catch_up() == []
