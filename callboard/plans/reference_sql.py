"""Reference SQL for the report jobs, as independent checks of their results.

Each constant states, in DuckDB's SQL over the feed tables registered as
views under their own names, what one job returns. The tests run both and
compare. Rounding to 2 decimals is written as ``round_even(x * 100, 0) / 100``,
which matches the jobs' half-even rounding of binary doubles; divisions use
``nullif`` so that a zero divisor gives null, as in the jobs.
"""

from __future__ import annotations

from callboard.functions.params import CONTACT_COLUMNS

# Integer count columns of the dialer export, in table order.
DIAL_COUNT_COLUMNS = (
    "appointment_set_calls", "not_interested_calls", "not_interested_inbound_calls",
    "not_interested_email_a_calls", "not_interested_email_b_calls", "not_interested_email_c_calls",
    "transferred_new_lead_calls", "answering_machine_calls", "answering_machine_web_calls",
    "answering_machine_bath_calls", "answering_machine_b_calls", "answering_machine_dealer_calls",
    "answering_machine_out_of_area_calls", "busy_signal_calls", "call_back_inbound_calls",
    "call_back_reminder_calls", "callback_two_weeks_calls", "callback_dialer_time_calls",
    "dead_air_calls", "dead_air_email_a_calls", "dead_air_email_b_calls", "do_not_call_calls",
    "remove_from_list_calls", "already_scheduled_calls", "referred_to_other_dealer_calls",
    "inbound_returned_to_queue_calls", "left_message_calls", "left_message_email_web_calls",
    "left_message_email_bath_calls", "no_answer_calls", "wrong_number_calls",
    "disconnected_number_calls", "language_barrier_calls", "hung_up_calls", "not_homeowner_calls",
    "out_of_area_calls", "already_has_product_calls", "price_shopper_calls", "fax_tone_calls",
    "system_drop_calls", "spanish_line_calls",
)


def _row_sum(cols) -> str:
    return "CAST(" + " + ".join(f"coalesce({c}, 0)" for c in cols) + " AS BIGINT)"


def _in_days(col: str, start: str, end_exclusive: str) -> str:
    return f"{col} >= TIMESTAMP '{start} 00:00:00' AND {col} < TIMESTAMP '{end_exclusive} 00:00:00'"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _hours(h: str, m: str, s: str) -> str:
    return f"((CAST({h} AS DOUBLE) + CAST({m} AS DOUBLE) / 60) + CAST({s} AS DOUBLE) / 3600)"


def _part(col: str, i: int) -> str:
    return f"CAST(split_part({col}, ':', {i}) AS BIGINT)"


PERIOD = _in_days("called_at", "2024-03-11", "2024-03-25")
IS_SET = "bonus IS DISTINCT FROM '$0.00'"

SET_KEYS = f"""
set_keys AS (
  SELECT lower(caller) AS key, count(*) AS sets
  FROM call_log
  WHERE {PERIOD} AND {IS_SET} AND caller IS NOT NULL
  GROUP BY 1
),
agent_sets AS (
  SELECT coalesce(a.canonical, k.key) AS login, CAST(k.sets AS BIGINT) AS sets
  FROM set_keys k LEFT JOIN login_aliases a ON k.key = a.alias
)"""

CONTACT_TOTALS = f"""
contact_totals AS (
  SELECT email, split_part(email, '@', 1) AS login, {_row_sum(CONTACT_COLUMNS)} AS contacts
  FROM contact_counts
)"""

DIAL_TOTALS = f"""
dial_totals AS (
  SELECT email, split_part(email, '@', 1) AS login, first_name, last_name,
         {_row_sum(DIAL_COUNT_COLUMNS)} AS dials
  FROM dial_counts
)"""

PART_SUMS = """
SELECT email,
  coalesce(sum({oh}), 0) AS oh, coalesce(sum({om}), 0) AS om, coalesce(sum({os}), 0) AS os,
  coalesce(sum({rh}), 0) AS rh, coalesce(sum({rm}), 0) AS rm, coalesce(sum({rs}), 0) AS rs
FROM agent_states WHERE email IS NOT NULL {where}
GROUP BY email""".format(
    oh=_part("on_call", 1), om=_part("on_call", 2), os=_part("on_call", 3),
    rh=_part("ready", 1), rm=_part("ready", 2), rs=_part("ready", 3), where="{where}")

CALLING_HOURS_EXPR = f"{_r2(_hours('oh', 'om', 'os'))} + {_r2(_hours('rh', 'rm', 'rs'))}"


def _calling_hours_cte(name: str, where: str = "") -> str:
    return f"""
{name}_parts AS ({PART_SUMS.format(where=where)}
),
{name} AS (
  SELECT split_part(email, '@', 1) AS login, {CALLING_HOURS_EXPR} AS calling_hours
  FROM {name}_parts
)"""


CONTACTS = f"""
agent_contacts AS (
  SELECT c.login, c.contacts, s.sets FROM contact_totals c JOIN agent_sets s ON c.login = s.login
)"""

CONVERSION = f"""
agent_conversion AS (
  SELECT c.login, c.contacts, c.sets, d.first_name || ' ' || substr(d.last_name, 1, 1) AS display_name,
         d.last_name, d.dials,
         {_r2("CAST(c.sets AS DOUBLE) / nullif(d.dials, 0) * 100")} AS sets_per_dial_pct,
         {_r2("CAST(c.sets AS DOUBLE) / nullif(c.contacts, 0)")} AS sets_per_contact
  FROM agent_contacts c JOIN dial_totals d ON c.login = d.login
)"""


def _productivity(hours: str) -> str:
    return f"""
prod_base AS (
  SELECT v.display_name, v.dials, v.contacts, v.sets, v.sets_per_dial_pct, v.sets_per_contact,
         {_r2("h.calling_hours")} AS calling_hours
  FROM agent_conversion v JOIN {hours} h ON v.login = h.login
),
prod_tier AS (
  SELECT *, CAST(trunc(calling_hours) AS BIGINT) AS whole_hours,
         round_even((calling_hours % 1) * 100, 0) AS hundredths
  FROM prod_base
),
agent_productivity AS (
  SELECT display_name, dials, contacts, sets, sets_per_dial_pct, sets_per_contact, calling_hours,
         whole_hours,
         CAST(whole_hours AS DOUBLE) + CASE WHEN hundredths >= 90 THEN 1.0 WHEN hundredths >= 65 THEN 0.75
              WHEN hundredths >= 40 THEN 0.5 WHEN hundredths >= 15 THEN 0.25 ELSE 0.0 END
           AS calling_hours_rounded
  FROM prod_tier
),
agent_productivity_full AS (
  SELECT *, CAST(sets AS DOUBLE) / nullif(calling_hours_rounded, 0) AS sets_per_hour
  FROM agent_productivity
)"""


TIMECARD_BLOCKS = """
tc_tagged AS (
  SELECT *,
    max(CASE WHEN contains(c0, 'ID:') THEN line_no END)
      OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block_start,
    count(CASE WHEN contains(c0, 'ID:') THEN 1 END)
      OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block_no,
    CASE WHEN (c0 IS NULL OR c1 IS NULL OR c2 IS NULL OR c3 IS NULL OR c4 IS NULL OR c5 IS NULL)
              AND isfinite(TRY_CAST(c4 AS DOUBLE)) THEN TRY_CAST(c4 AS DOUBLE) END AS total_value
  FROM timecard_lines
),
tc_blocks_raw AS (
  SELECT source_file, CAST(block_no AS BIGINT) AS block_no,
         arg_min(c0, line_no) AS first_c0, arg_min(c1, line_no) AS name_text,
         count(total_value) AS totals_lines, max(total_value) AS paid_hours
  FROM tc_tagged WHERE block_start IS NOT NULL
  GROUP BY source_file, block_no
),
tc_names AS (
  SELECT *,
    CASE WHEN contains(name_text, ',') THEN
      upper(substr(split_part(name_text, ',', 2), 2, 1)) || lower(substr(split_part(name_text, ',', 2), 3))
    END AS first_raw,
    CASE WHEN contains(name_text, ',') THEN substr(name_text, 1, 1) END AS last_initial
  FROM tc_blocks_raw
),
tc_blocks AS (
  SELECT t.source_file, t.block_no,
         trim(substr(t.first_c0, strpos(t.first_c0, 'ID:') + 3)) AS employee_id,
         t.name_text, coalesce(n.canonical, t.first_raw) AS first_name, t.last_initial,
         coalesce(n.canonical, t.first_raw) || ' ' || t.last_initial AS display_name,
         t.paid_hours, t.totals_lines
  FROM tc_names t LEFT JOIN nickname_map n ON t.first_raw = n.alias
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


AGENT_SETS_SQL = _with(SET_KEYS) + "SELECT login, sets FROM agent_sets"

AGENT_CONTACT_TOTALS_SQL = _with(CONTACT_TOTALS) + "SELECT email, login, contacts FROM contact_totals"

AGENT_DIALS_SQL = _with(DIAL_TOTALS) + "SELECT email, login, dials FROM dial_totals"

AGENT_CONTACTS_SQL = _with(SET_KEYS, CONTACT_TOTALS, CONTACTS) + "SELECT login, contacts, sets FROM agent_contacts"

AGENT_CONVERSION_SQL = (_with(SET_KEYS, CONTACT_TOTALS, DIAL_TOTALS, CONTACTS, CONVERSION)
                        + "SELECT * FROM agent_conversion")

AGENT_CALLING_HOURS_SQL = _with(_calling_hours_cte("hours")) + "SELECT login, calling_hours FROM hours"

# Calling hours per email and readable work day.
AGENT_DAILY_CALLING_HOURS_SQL = """
WITH parts AS (
  SELECT email, CAST(try_strptime(work_date, '%Y/%m/%d') AS DATE) AS work_date,
    coalesce(sum({oh}), 0) AS oh, coalesce(sum({om}), 0) AS om, coalesce(sum({os}), 0) AS os,
    coalesce(sum({rh}), 0) AS rh, coalesce(sum({rm}), 0) AS rm, coalesce(sum({rs}), 0) AS rs
  FROM agent_states
  WHERE email IS NOT NULL AND try_strptime(work_date, '%Y/%m/%d') IS NOT NULL
  GROUP BY 1, 2)
SELECT email, work_date, {hours} AS calling_hours FROM parts""".format(
    oh=_part("on_call", 1), om=_part("on_call", 2), os=_part("on_call", 3),
    rh=_part("ready", 1), rm=_part("ready", 2), rs=_part("ready", 3), hours=CALLING_HOURS_EXPR)

AGENT_PRODUCTIVITY_SQL = (_with(SET_KEYS, CONTACT_TOTALS, DIAL_TOTALS, CONTACTS, CONVERSION,
                                _calling_hours_cte("hours"), _productivity("hours"))
                          + "SELECT * FROM agent_productivity_full")

AGENT_PAID_HOURS_SQL = _with(TIMECARD_BLOCKS) + "SELECT display_name, paid_hours FROM tc_blocks"

SCORECARD_SELECT = """
SELECT coalesce(p.display_name, t.display_name) AS display_name, p.dials, p.contacts, p.sets,
       p.sets_per_dial_pct, p.sets_per_contact, p.calling_hours, p.whole_hours, p.calling_hours_rounded,
       {r2_sph} AS sets_per_hour, t.paid_hours,
       {util} AS utilization_pct
FROM agent_productivity_full p FULL OUTER JOIN tc_blocks t ON p.display_name = t.display_name
ORDER BY p.sets DESC NULLS LAST""".format(
    r2_sph=_r2("p.sets_per_hour"), util="p.calling_hours / nullif(t.paid_hours, 0) * 100")

AGENT_SCORECARD_SQL = (_with(SET_KEYS, CONTACT_TOTALS, DIAL_TOTALS, CONTACTS, CONVERSION,
                             _calling_hours_cte("hours"), _productivity("hours"), TIMECARD_BLOCKS)
                       + SCORECARD_SELECT)

MERGED_SET_KEYS = f"""
set_keys AS (
  SELECT coalesce(a.canonical, lower(c.caller)) AS key, count(*) AS sets
  FROM call_log c LEFT JOIN login_aliases a ON lower(c.caller) = a.alias
  WHERE {PERIOD.replace('called_at', 'c.called_at')} AND c.{IS_SET} AND c.caller IS NOT NULL
  GROUP BY 1
),
agent_sets AS (SELECT key AS login, CAST(sets AS BIGINT) AS sets FROM set_keys)"""

AGENT_SCORECARD_MERGED_ALIASES_SQL = (_with(MERGED_SET_KEYS, CONTACT_TOTALS, DIAL_TOTALS, CONTACTS, CONVERSION,
                                            _calling_hours_cte("hours"), _productivity("hours"),
                                            TIMECARD_BLOCKS)
                                      + SCORECARD_SELECT)

PERIOD_STATES = ("AND try_strptime(work_date, '%Y/%m/%d') >= TIMESTAMP '2024-03-11' "
                 "AND try_strptime(work_date, '%Y/%m/%d') < TIMESTAMP '2024-03-25'")

AGENT_SCORECARD_PERIOD_HOURS_SQL = (_with(SET_KEYS, CONTACT_TOTALS, DIAL_TOTALS, CONTACTS, CONVERSION,
                                          _calling_hours_cte("hours", PERIOD_STATES), _productivity("hours"),
                                          TIMECARD_BLOCKS)
                                    + SCORECARD_SELECT)

PERIOD_CALLING_HOURS_SQL = _with(_calling_hours_cte("hours", PERIOD_STATES)) + "SELECT login, calling_hours FROM hours"

SET_LEADERBOARD_SQL = _with(SET_KEYS) + """
SELECT login, sets, CAST(rank() OVER (ORDER BY sets DESC) AS BIGINT) AS rank FROM agent_sets"""


SPAN = _in_days("called_at", "2024-03-04", "2024-04-01")


def _merged_sets(where: str, extra: str = "") -> str:
    """Set rows with the caller key mapped through the aliases, plus ``extra`` columns."""
    return f"""
merged AS (
  SELECT coalesce(a.canonical, lower(c.caller)) AS login{extra}
  FROM call_log c LEFT JOIN login_aliases a ON lower(c.caller) = a.alias
  WHERE {where.replace('called_at', 'c.called_at')} AND c.{IS_SET} AND c.caller IS NOT NULL
)"""


DAILY_SETS = _merged_sets(PERIOD, ", CAST(c.called_at AS DATE) AS call_date") + """,
daily AS (SELECT call_date, login, count(*) AS sets FROM merged GROUP BY call_date, login)"""

DAILY_AGENT_SETS_SQL = _with(DAILY_SETS) + "SELECT call_date, login, sets FROM daily"

TOP_SETTERS_PER_DAY_SQL = _with(DAILY_SETS) + """
SELECT * FROM (SELECT call_date, login, sets,
  CAST(rank() OVER (PARTITION BY call_date ORDER BY sets DESC) AS BIGINT) AS rank FROM daily) WHERE rank <= 3"""

CUMULATIVE_SETS_SQL = _with(DAILY_SETS) + """
SELECT call_date, login, sets,
  CAST(sum(sets) OVER (PARTITION BY login ORDER BY call_date) AS BIGINT) AS running_sets FROM daily"""

ROLLING_7DAY_SETS_SQL = _with(_merged_sets(SPAN, ", CAST(c.called_at AS DATE) AS call_date") + """,
daily AS (SELECT call_date, login, count(*) AS sets FROM merged GROUP BY call_date, login)""") + """
SELECT call_date, login, sets,
  CAST(sum(sets) OVER (PARTITION BY login ORDER BY call_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS sets_7d FROM daily"""

PERIOD_OVER_PERIOD_SETS_SQL = _with(_merged_sets(SPAN, ", CAST(c.called_at AS DATE) AS d")) + f"""
SELECT login, previous_sets, current_sets, current_sets - previous_sets AS change,
  {_r2("CAST(current_sets - previous_sets AS DOUBLE) / nullif(previous_sets, 0) * 100")} AS change_pct
FROM (SELECT login, count(*) FILTER (WHERE d <= DATE '2024-03-17') AS previous_sets,
             count(*) FILTER (WHERE d >= DATE '2024-03-18') AS current_sets
      FROM merged GROUP BY login)"""

HMS_SQL = "'[0-9]+:[0-9]+:[0-9]+'"


def _row_hours(c: str) -> str:
    return _hours(f"split_part({c}, ':', 1)", f"split_part({c}, ':', 2)", f"split_part({c}, ':', 3)")


WORK_DAY = "CAST(try_strptime(work_date, '%Y/%m/%d') AS DATE)"

DAILY_CENTER_ACTIVITY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(called_at AS DATE) AS day, count(*) AS calls,
             count(*) FILTER (WHERE {IS_SET}) AS sets, count(DISTINCT lower(caller)) AS callers
      FROM call_log WHERE called_at IS NOT NULL GROUP BY 1),
s AS (SELECT {WORK_DAY} AS day, count(*) AS state_rows,
             sum(coalesce({_row_hours('on_call')}, 0) + coalesce({_row_hours('ready')}, 0)) AS calling_hours
      FROM agent_states GROUP BY 1)
SELECT d.day, coalesce(c.calls, 0) AS calls, coalesce(c.sets, 0) AS sets, coalesce(c.callers, 0) AS callers,
       coalesce(s.state_rows, 0) AS state_rows, coalesce(s.calling_hours, 0.0) AS calling_hours
FROM days d LEFT JOIN c ON d.day = c.day LEFT JOIN s ON d.day = s.day"""

WEEKLY_AGENT_ACTIVITY_SQL = _with(_merged_sets(SPAN, ", CAST(date_trunc('week', c.called_at) AS DATE) AS week_start")) + f"""
, ws AS (SELECT week_start, login, count(*) AS sets FROM merged GROUP BY ALL),
st AS (SELECT CAST(date_trunc('week', {WORK_DAY}) AS DATE) AS week_start, split_part(email, '@', 1) AS login,
         coalesce(sum({_part('on_call', 1)}), 0) AS oh, coalesce(sum({_part('on_call', 2)}), 0) AS om,
         coalesce(sum({_part('on_call', 3)}), 0) AS os, coalesce(sum({_part('ready', 1)}), 0) AS rh,
         coalesce(sum({_part('ready', 2)}), 0) AS rm, coalesce(sum({_part('ready', 3)}), 0) AS rs
       FROM agent_states
       WHERE email IS NOT NULL AND {WORK_DAY} BETWEEN DATE '2024-03-04' AND DATE '2024-03-31'
       GROUP BY ALL),
wh AS (SELECT week_start, login, {CALLING_HOURS_EXPR} AS calling_hours FROM st)
SELECT coalesce(ws.week_start, wh.week_start) AS week_start, coalesce(ws.login, wh.login) AS login,
       ws.sets, wh.calling_hours
FROM ws FULL OUTER JOIN wh ON ws.week_start = wh.week_start AND ws.login = wh.login"""

PERIOD_ROWS = f"(SELECT * FROM call_log WHERE {PERIOD})"

SETS_BY_CAMPAIGN_SQL = f"""
SELECT campaign, calls, sets, {_r2("CAST(sets AS DOUBLE) / nullif(calls, 0) * 100")} AS set_rate_pct
FROM (SELECT campaign, count(*) AS calls, count(*) FILTER (WHERE {IS_SET}) AS sets FROM {PERIOD_ROWS} GROUP BY 1)"""

SETS_BY_DEALER_SQL = f"""
SELECT dealer, count(*) AS sets, count(DISTINCT lower(caller)) AS setters
FROM {PERIOD_ROWS} WHERE {IS_SET} GROUP BY 1"""

SETS_BY_HOUR_OF_DAY_SQL = f"""
SELECT CAST(hour(called_at) AS INTEGER) AS hour, count(*) AS calls, count(*) FILTER (WHERE {IS_SET}) AS sets
FROM {PERIOD_ROWS} GROUP BY 1"""

AGENT_FIRST_LAST_CALL_SQL = """
SELECT lower(caller) AS caller_key, count(*) AS calls, min(called_at) AS first_call, max(called_at) AS last_call,
       count(DISTINCT CAST(called_at AS DATE)) AS active_days
FROM call_log WHERE caller IS NOT NULL GROUP BY 1"""

IDLE_AGENTS_SQL = _with(SET_KEYS, _calling_hours_cte("hours")) + """
SELECT login, sum(calling_hours) AS calling_hours FROM hours
WHERE login NOT IN (SELECT login FROM agent_sets WHERE login IS NOT NULL)
GROUP BY login HAVING sum(calling_hours) > 0"""

DIAL_MEASURE_LIST = ", ".join(DIAL_COUNT_COLUMNS)

DIAL_LONG = f"""
dial_long AS (
  UNPIVOT (SELECT email, first_name, last_name, {DIAL_MEASURE_LIST} FROM dial_counts)
  ON {DIAL_MEASURE_LIST} INTO NAME disposition VALUE calls
)"""

DISPOSITION_TOTALS_SQL = _with(DIAL_LONG) + """
SELECT disposition, CAST(sum(calls) AS BIGINT) AS calls, count(*) FILTER (WHERE calls <> 0) AS agent_rows
FROM dial_long GROUP BY 1"""

DIAL_COUNTS_LONG_SQL = _with(DIAL_LONG) + "SELECT email, first_name, last_name, disposition, calls FROM dial_long"

AGENT_GROUP_SUMMARY_SQL = _with(DIAL_TOTALS) + f"""
, dg AS (SELECT agent_group, count(*) AS dial_rows, CAST(sum(d.dials) AS BIGINT) AS dials
         FROM (SELECT t.dials, c.agent_group FROM dial_counts c POSITIONAL JOIN dial_totals t) d GROUP BY 1),
cg AS (SELECT agent_group, count(*) AS contact_rows, CAST(sum({_row_sum(CONTACT_COLUMNS)}) AS BIGINT) AS contacts
       FROM contact_counts GROUP BY 1)
SELECT coalesce(dg.agent_group, cg.agent_group) AS agent_group, coalesce(dial_rows, 0) AS dial_rows,
       coalesce(dials, 0) AS dials, coalesce(contact_rows, 0) AS contact_rows, coalesce(contacts, 0) AS contacts
FROM dg FULL OUTER JOIN cg ON dg.agent_group IS NOT DISTINCT FROM cg.agent_group"""

AGENT_SCORECARD_PERCENT_TEXT_SQL = AGENT_SCORECARD_SQL.replace(
    "p.calling_hours / nullif(t.paid_hours, 0) * 100 AS utilization_pct",
    "CAST(" + _r2("p.calling_hours / nullif(t.paid_hours, 0) * 100") + " AS VARCHAR) || '%' AS utilization_text")

SCORECARD_TOTALS_SQL = "WITH card AS (" + AGENT_SCORECARD_SQL.replace("ORDER BY p.sets DESC NULLS LAST", "") + f""")
SELECT count(*) AS rows, CAST(sum(dials) AS BIGINT) AS dials, CAST(sum(contacts) AS BIGINT) AS contacts,
       CAST(sum(sets) AS BIGINT) AS sets, sum(calling_hours) AS calling_hours, sum(paid_hours) AS paid_hours,
       {_r2("CAST(sum(sets) AS DOUBLE) / nullif(sum(dials), 0) * 100")} AS sets_per_dial_pct,
       {_r2("sum(calling_hours) / nullif(sum(paid_hours), 0) * 100")} AS utilization_pct
FROM card"""

STATE_TIME_BY_EMAIL_SQL = PART_SUMS.format(where="").replace(
    "AS oh,", "AS on_call_h,").replace("AS om,", "AS on_call_m,").replace("AS os,", "AS on_call_s,").replace(
    "AS rh,", "AS ready_h,").replace("AS rm,", "AS ready_m,").replace("AS rs\n", "AS ready_s\n")

_STATES = ("after_call_work", "logged_in", "not_ready", "on_call", "ready", "ringing")


def _lenient_sum(c: str, i: int) -> str:
    return f"coalesce(sum(CASE WHEN regexp_full_match({c}, {HMS_SQL}) THEN {_part(c, i)} END), 0)"


AGENT_STATE_HOURS_SQL = "SELECT email, " + ", ".join(
    _r2(f"(CAST({_lenient_sum(c, 1)} AS DOUBLE) + CAST({_lenient_sum(c, 2)} AS DOUBLE) / 60)"
        f" + CAST({_lenient_sum(c, 3)} AS DOUBLE) / 3600") + f" AS {c}" for c in _STATES) + ", CAST(" + " + ".join(
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {HMS_SQL}))" for c in _STATES
) + " AS BIGINT) AS bad_values FROM agent_states WHERE email IS NOT NULL GROUP BY email"

BAD_STATE_DURATIONS_SQL = f"""
SELECT email, work_date, state, value FROM (
  UNPIVOT (SELECT email, work_date, {", ".join(_STATES)} FROM agent_states)
  ON {", ".join(_STATES)} INTO NAME state VALUE value)
WHERE NOT regexp_full_match(value, {HMS_SQL})"""


def _feed_logins(feed: str) -> str:
    return f"(SELECT DISTINCT split_part(email, '@', 1) AS login FROM {feed} WHERE email IS NOT NULL)"


UNMATCHED_SETTERS_SQL = _with(SET_KEYS) + f"""
, s AS (SELECT login, CAST(sum(sets) AS BIGINT) AS sets FROM agent_sets GROUP BY login),
f AS (SELECT s.login, s.sets,
        s.login IN (SELECT login FROM {_feed_logins('contact_counts')}) AS in_contacts,
        s.login IN (SELECT login FROM {_feed_logins('dial_counts')}) AS in_dials,
        s.login IN (SELECT login FROM {_feed_logins('agent_states')}) AS in_states FROM s)
SELECT * FROM f WHERE NOT (in_contacts AND in_dials AND in_states)"""

AGENT_ROSTER_SQL = f"""
WITH l AS (
  SELECT DISTINCT lower(caller) AS login, 'call_log' AS feed FROM call_log WHERE caller IS NOT NULL
  UNION ALL SELECT login, 'dial_counts' FROM {_feed_logins('dial_counts')}
  UNION ALL SELECT login, 'contact_counts' FROM {_feed_logins('contact_counts')}
  UNION ALL SELECT login, 'agent_states' FROM {_feed_logins('agent_states')}),
flags AS (SELECT login, bool_or(feed = 'call_log') AS in_call_log, bool_or(feed = 'dial_counts') AS in_dials,
                 bool_or(feed = 'contact_counts') AS in_contacts, bool_or(feed = 'agent_states') AS in_states
          FROM l GROUP BY login),
names AS (SELECT split_part(email, '@', 1) AS login, min(first_name || ' ' || substr(last_name, 1, 1)) AS display_name
          FROM dial_counts GROUP BY 1)
SELECT f.*, n.display_name FROM flags f LEFT JOIN names n ON f.login = n.login"""

LOGIN_CASE_CONFLICTS_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, email, count(*) AS rows, lower(split_part(email, '@', 1)) AS lower_login
FROM {feed} WHERE email IS NOT NULL AND split_part(email, '@', 1) <> lower(split_part(email, '@', 1))
GROUP BY email""" for feed in ("dial_counts", "contact_counts", "agent_states"))

LOGIN_DOMAIN_CONFLICTS_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, split_part(email, '@', 1) AS login, count(DISTINCT email) AS emails,
       list_sort(list(DISTINCT email)) AS email_list
FROM {feed} WHERE email IS NOT NULL GROUP BY 2 HAVING count(DISTINCT email) > 1""" for feed in ("dial_counts", "agent_states"))

ALIAS_SPLIT_AGENTS_SQL = _with(SET_KEYS.replace(
    "SELECT coalesce(a.canonical, k.key) AS login, CAST(k.sets AS BIGINT) AS sets",
    "SELECT coalesce(a.canonical, k.key) AS login, k.key, CAST(k.sets AS BIGINT) AS sets")) + """
SELECT login, count(*) AS keys, list_sort(list(key)) AS key_list, CAST(sum(sets) AS BIGINT) AS sets_total,
       max(sets) AS sets_max
FROM agent_sets GROUP BY login HAVING count(*) > 1"""

DISPLAY_NAME_COLLISIONS_SQL = _with(TIMECARD_BLOCKS) + """
, d AS (SELECT first_name || ' ' || substr(last_name, 1, 1) AS display_name, count(*) AS dial_rows
        FROM dial_counts WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1),
t AS (SELECT display_name, count(*) AS timecard_blocks FROM tc_blocks WHERE display_name IS NOT NULL GROUP BY 1)
SELECT coalesce(d.display_name, t.display_name) AS display_name, coalesce(dial_rows, 0) AS dial_rows,
       coalesce(timecard_blocks, 0) AS timecard_blocks
FROM d FULL OUTER JOIN t ON d.display_name = t.display_name
WHERE coalesce(dial_rows, 0) > 1 OR coalesce(timecard_blocks, 0) > 1"""

_PROD_CTES = (SET_KEYS, CONTACT_TOTALS, DIAL_TOTALS, CONTACTS, CONVERSION, _calling_hours_cte("hours"),
              _productivity("hours"), TIMECARD_BLOCKS)

TIMECARD_ONLY_EMPLOYEES_SQL = _with(*_PROD_CTES) + """
SELECT source_file, block_no, name_text, display_name, paid_hours FROM tc_blocks
WHERE display_name IS NULL
   OR display_name NOT IN (SELECT display_name FROM agent_productivity_full WHERE display_name IS NOT NULL)"""

AGENTS_WITHOUT_TIMECARD_SQL = _with(*_PROD_CTES) + """
SELECT display_name, sets, calling_hours FROM agent_productivity_full
WHERE display_name IS NULL
   OR display_name NOT IN (SELECT display_name FROM tc_blocks WHERE display_name IS NOT NULL)"""

CROSS_FEED_NAME_MISMATCH_SQL = """
WITH r AS (
  SELECT split_part(email, '@', 1) AS login, first_name, last_name FROM dial_counts
  UNION ALL SELECT split_part(email, '@', 1), first_name, last_name FROM contact_counts
  UNION ALL SELECT split_part(email, '@', 1), first_name, last_name FROM agent_states),
p AS (SELECT DISTINCT login, first_name, last_name FROM r WHERE login IS NOT NULL)
SELECT login, count(*) AS name_pairs,
       list_sort(list(DISTINCT coalesce(first_name, '') || '|' || coalesce(last_name, ''))) AS names
FROM p GROUP BY login HAVING count(*) > 1"""

CALLER_SPELLINGS_SQL = """
SELECT lower(caller) AS caller_key, count(DISTINCT caller) AS spellings, list_sort(list(DISTINCT caller)) AS spelling_list,
       count(*) AS rows
FROM call_log WHERE caller IS NOT NULL GROUP BY 1 HAVING count(DISTINCT caller) > 1"""

CONTACT_DIAL_CONSISTENCY_SQL = f"""
WITH ce AS (SELECT DISTINCT email FROM contact_counts WHERE email IS NOT NULL),
t AS (SELECT DISTINCT email, {", ".join(CONTACT_COLUMNS)} FROM (
        SELECT email, {", ".join(CONTACT_COLUMNS)} FROM contact_counts
        UNION ALL SELECT email, {", ".join(CONTACT_COLUMNS)} FROM dial_counts) WHERE email IS NOT NULL),
n AS (SELECT email, count(*) AS tuples FROM t GROUP BY email)
SELECT ce.email, CASE WHEN ce.email NOT IN (SELECT email FROM dial_counts WHERE email IS NOT NULL) THEN 'no_dial_row'
                      ELSE 'differs' END AS status
FROM ce JOIN n ON ce.email = n.email
WHERE ce.email NOT IN (SELECT email FROM dial_counts WHERE email IS NOT NULL) OR n.tuples > 1"""

CALLS_IN_PERIOD_SQL = f"SELECT lead_id, called_at, caller, bonus, logged_at FROM call_log WHERE {PERIOD}"

COMPLETED_SETS_SQL = f"SELECT lead_id, called_at, caller, bonus FROM call_log WHERE {IS_SET}"

WS = r"[\s\pZ\x{85}\x{0B}]"

CALL_LOG_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT lead_id, called_at, caller, bonus,
    CASE WHEN called_at IS NULL THEN 'no_called_at'
         WHEN caller IS NULL OR regexp_full_match(caller, '{WS}*') THEN 'no_caller'
         WHEN regexp_matches(caller, '^{WS}|{WS}$') THEN 'caller_spaces'
         WHEN NOT ({SPAN}) THEN 'outside_span'
         WHEN bonus IS NULL OR bonus = '' THEN 'no_bonus'
         WHEN NOT regexp_full_match(bonus, '-?\\$?[0-9]+(\\.[0-9]{{2}})?') THEN 'bad_bonus' END AS reason
  FROM call_log) WHERE reason IS NOT NULL"""

ALL_COLUMNS = "lead_id, called_at, caller, bonus, campaign, dealer, notes, logged_at"

CALL_LOG_DUPLICATES_SQL = f"""
SELECT lead_id, called_at, caller, bonus, logged_at, count(*) AS copies
FROM call_log GROUP BY {ALL_COLUMNS} HAVING count(*) > 1"""

DISTINCT_CALL_LOG_SQL = f"SELECT DISTINCT {ALL_COLUMNS} FROM call_log"

LATEST_LEAD_OUTCOME_SQL = """
SELECT lead_id, called_at, caller, bonus, campaign, dealer, logged_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY lead_id) AS versions,
    row_number() OVER (PARTITION BY lead_id ORDER BY logged_at DESC NULLS LAST, called_at DESC NULLS LAST,
      caller DESC NULLS LAST, bonus DESC NULLS LAST, campaign DESC NULLS LAST, dealer DESC NULLS LAST) AS rn
  FROM call_log) WHERE rn = 1"""

LATE_LOGGED_CALLS_SQL = """
SELECT lead_id, caller, called_at, logged_at,
       CAST(date_diff('microsecond', called_at, logged_at) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM call_log WHERE called_at IS NOT NULL AND date_diff('microsecond', called_at, logged_at) > 86400000000"""

LATE_SETS_BY_AGENT_SQL = _with(_merged_sets(PERIOD, ", c.logged_at")) + """
SELECT login, count(*) FILTER (WHERE logged_at >= TIMESTAMP '2024-03-25 00:00:00') AS late_sets, count(*) AS all_sets
FROM merged GROUP BY login HAVING count(*) FILTER (WHERE logged_at >= TIMESTAMP '2024-03-25 00:00:00') > 0"""

AGENT_OVERTURNED_SETS_SQL = _with(_merged_sets(PERIOD, ", c.lead_id")) + f"""
SELECT login, sets, overturned, {_r2("CAST(overturned AS DOUBLE) / sets * 100")} AS overturned_pct
FROM (SELECT login, count(*) AS sets, count(*) FILTER (WHERE lead_id IN (
        SELECT lead_id FROM ({LATEST_LEAD_OUTCOME_SQL}) WHERE bonus = '$0.00')) AS overturned
      FROM merged GROUP BY login)"""

DIALER_SET_RECONCILIATION_SQL = _with(_merged_sets(SPAN)) + """
SELECT login, CAST(sum(l) AS BIGINT) AS logged_sets, CAST(sum(d) AS BIGINT) AS dialer_sets, CAST(sum(l - d) AS BIGINT) AS difference
FROM (SELECT lower(login) AS login, 1 AS l, 0 AS d FROM merged
      UNION ALL SELECT lower(split_part(email, '@', 1)), 0, coalesce(appointment_set_calls, 0)
      FROM (SELECT DISTINCT * FROM dial_counts) WHERE email IS NOT NULL)
GROUP BY login"""

REPEAT_LEAD_CALLS_SQL = f"""
SELECT lead_id, count(*) AS calls, min(called_at) AS first_called_at, max(called_at) AS last_called_at,
       count(DISTINCT lower(caller)) AS callers
FROM (SELECT DISTINCT {ALL_COLUMNS} FROM call_log) GROUP BY lead_id HAVING count(*) >= 2"""

BONUS_VALUE_COUNTS_SQL = f"""
SELECT bonus, count(*) AS rows, {IS_SET} AS counts_as_set FROM call_log WHERE {PERIOD} GROUP BY bonus"""

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"))


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


CLEAN_CALL_LOG_SQL = (f"SELECT lead_id, called_at, {_clean('caller')}, {_clean('bonus')}, {_clean('campaign')}, "
                      f"{_clean('dealer')}, {_clean('notes')}, logged_at FROM call_log")

TIMECARD_BLOCKS_SQL = _with(TIMECARD_BLOCKS) + """
SELECT source_file, block_no, employee_id, name_text, first_name, last_initial, display_name, paid_hours
FROM tc_blocks"""

TIMECARD_DETAIL = TIMECARD_BLOCKS + """,
tc_detail AS (
  SELECT * FROM tc_tagged
  WHERE block_start IS NOT NULL AND line_no <> block_start AND c0 IS NOT NULL AND c0 <> 'Pay Type'
)"""


def _num(c: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"


TIMECARD_PAY_BREAKDOWN_SQL = _with(TIMECARD_DETAIL) + f"""
SELECT source_file, CAST(block_no AS BIGINT) AS block_no, c0 AS pay_type, sum({_num('c1')}) AS reg,
       sum({_num('c2')}) AS ot1, sum({_num('c3')}) AS ot2, sum({_num('c4')}) AS paid, sum({_num('c5')}) AS unpaid
FROM tc_detail GROUP BY ALL"""

TIMECARD_BLOCK_CHECK_SQL = _with(TIMECARD_DETAIL) + """
, det AS (SELECT source_file, CAST(block_no AS BIGINT) AS block_no, sum(TRY_CAST(c4 AS DOUBLE)) AS detail_paid
          FROM tc_detail GROUP BY ALL),
b AS (SELECT t.*, d.detail_paid FROM tc_blocks_raw t
      LEFT JOIN det d ON t.source_file = d.source_file AND t.block_no = d.block_no),
p AS (
  SELECT source_file, block_no, 'no_totals' AS problem FROM b WHERE totals_lines = 0
  UNION ALL SELECT source_file, block_no, 'many_totals' FROM b WHERE totals_lines > 1
  UNION ALL SELECT source_file, block_no, 'no_comma' FROM b WHERE name_text IS NULL OR NOT contains(name_text, ',')
  UNION ALL SELECT source_file, block_no, 'total_mismatch' FROM b
    WHERE totals_lines = 1 AND abs(paid_hours - coalesce(detail_paid, 0)) > 0.005)
SELECT * FROM p"""

PAID_HOURS_BY_FILE_SQL = _with(TIMECARD_BLOCKS) + """
SELECT source_file, count(*) AS blocks, sum(paid_hours) AS paid_hours FROM tc_blocks GROUP BY 1"""

DISPOSITION_MEASURES_SQL = f"""
SELECT 'dial_counts' AS feed, column_name FROM (
  UNPIVOT (SELECT {", ".join(f"count({c}) AS {c}" for c in DIAL_COUNT_COLUMNS)} FROM dial_counts)
  ON {DIAL_MEASURE_LIST} INTO NAME column_name VALUE n) WHERE n > 0
UNION ALL
SELECT 'contact_counts', column_name FROM (
  UNPIVOT (SELECT {", ".join(f"count({c}) AS {c}" for c in CONTACT_COLUMNS)} FROM contact_counts)
  ON {", ".join(CONTACT_COLUMNS)} INTO NAME column_name VALUE n) WHERE n > 0"""

RESOLVE_ALIAS_CHAINS_SQL = """
WITH RECURSIVE walk(alias, pos, steps, seen, cyc) AS (
  SELECT alias, canonical, 1, [alias], canonical = alias FROM login_aliases
  UNION ALL
  SELECT w.alias, l.canonical, w.steps + 1, list_append(w.seen, w.pos),
         list_contains(list_append(w.seen, w.pos), l.canonical)
  FROM walk w JOIN login_aliases l ON w.pos = l.alias
  WHERE NOT w.cyc
),
ends AS (SELECT alias, pos, steps, cyc FROM walk w
         WHERE cyc OR w.pos NOT IN (SELECT alias FROM login_aliases))
SELECT a.alias, CASE WHEN e.cyc THEN NULL ELSE e.pos END AS final,
       CASE WHEN e.cyc THEN NULL ELSE CAST(e.steps AS BIGINT) END AS steps
FROM login_aliases a LEFT JOIN (SELECT alias, bool_or(cyc) AS cyc, max(pos) AS pos, max(steps) AS steps
                                FROM ends GROUP BY alias) e ON a.alias = e.alias"""

# Activity per lower-cased login with export copies dropped, email domains
# added up and old logins merged before counting.
LOGIN_PRODUCTIVITY_SQL = _with(MERGED_SET_KEYS) + f"""
, login_sets AS (SELECT lower(login) AS login, CAST(sum(sets) AS BIGINT) AS sets FROM agent_sets GROUP BY 1),
contacts AS (
  SELECT lower(split_part(email, '@', 1)) AS login, sum({_row_sum(CONTACT_COLUMNS)}) AS contacts
  FROM (SELECT DISTINCT ON (email) * FROM contact_counts) GROUP BY 1),
dials AS (
  SELECT lower(split_part(email, '@', 1)) AS login, sum({_row_sum(DIAL_COUNT_COLUMNS)}) AS dials,
         arg_min(first_name, email) AS first_name, arg_min(last_name, email) AS last_name
  FROM (SELECT DISTINCT ON (email) * FROM dial_counts) GROUP BY 1),
parts AS (
  SELECT lower(split_part(email, '@', 1)) AS login,
    coalesce(sum({_part("on_call", 1)}), 0) AS oh, coalesce(sum({_part("on_call", 2)}), 0) AS om,
    coalesce(sum({_part("on_call", 3)}), 0) AS os, coalesce(sum({_part("ready", 1)}), 0) AS rh,
    coalesce(sum({_part("ready", 2)}), 0) AS rm, coalesce(sum({_part("ready", 3)}), 0) AS rs
  FROM (SELECT DISTINCT ON (email, work_date) * FROM agent_states WHERE email IS NOT NULL) GROUP BY 1),
joined AS (
  SELECT c.login, d.first_name || ' ' || substring(d.last_name, 1, 1) AS display_name, d.dials, c.contacts,
         s.sets, {_r2("CAST(s.sets AS DOUBLE) / nullif(d.dials, 0) * 100")} AS sets_per_dial_pct,
         {_r2("CAST(s.sets AS DOUBLE) / nullif(c.contacts, 0)")} AS sets_per_contact,
         {_r2(CALLING_HOURS_EXPR)} AS calling_hours
  FROM contacts c JOIN login_sets s ON c.login = s.login JOIN dials d ON c.login = d.login
       JOIN parts p ON c.login = p.login),
tiered AS (
  SELECT *, CAST(trunc(calling_hours) AS BIGINT) AS whole_hours,
         CAST(trunc(calling_hours) AS DOUBLE) + CASE
           WHEN round_even((calling_hours % 1) * 100, 0) >= 90 THEN 1.0
           WHEN round_even((calling_hours % 1) * 100, 0) >= 65 THEN 0.75
           WHEN round_even((calling_hours % 1) * 100, 0) >= 40 THEN 0.5
           WHEN round_even((calling_hours % 1) * 100, 0) >= 15 THEN 0.25 ELSE 0.0 END AS calling_hours_rounded
  FROM joined)
SELECT login, display_name, dials, contacts, sets, sets_per_dial_pct, sets_per_contact, calling_hours,
       whole_hours, calling_hours_rounded, CAST(sets AS DOUBLE) / nullif(calling_hours_rounded, 0) AS sets_per_hour
FROM tiered"""


AGENT_BONUS_PAYOUT_SQL = r"""
WITH rows AS (SELECT DISTINCT * FROM call_log WHERE called_at >= TIMESTAMP '2024-03-11' AND called_at < TIMESTAMP '2024-03-25'),
paid AS (
  SELECT coalesce(a.canonical, lower(r.caller)) AS login, r.bonus,
    CASE WHEN regexp_full_match(r.bonus, '\s*-?\$?[0-9]+(\.[0-9]{2})?\s*')
      THEN CAST(regexp_replace(r.bonus, '[\s$]', '', 'g') AS DECIMAL(18,2)) END AS amount
  FROM rows r LEFT JOIN login_aliases a ON lower(r.caller) = a.alias)
SELECT login, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS bonus_total, count(*) FILTER (amount > 0) AS paid_calls,
  count(*) FILTER (amount IS NULL AND regexp_matches(bonus, '\S')) AS unreadable
FROM paid GROUP BY login"""

AGENT_SETS_VS_EXPECTED_SQL = """
WITH rows AS (
  SELECT coalesce(a.canonical, lower(c.caller)) AS login, c.campaign, CAST(c.bonus IS DISTINCT FROM '$0.00' AS INT) AS is_set
  FROM call_log c LEFT JOIN login_aliases a ON lower(c.caller) = a.alias
  WHERE c.called_at >= TIMESTAMP '2024-03-11' AND c.called_at < TIMESTAMP '2024-03-25' AND c.caller IS NOT NULL),
rated AS (SELECT *, avg(is_set) OVER (PARTITION BY campaign) AS rate FROM rows)
SELECT login, count(*) AS calls, CAST(sum(is_set) AS BIGINT) AS sets, sum(rate) AS expected_sets,
  sum(is_set) / nullif(sum(rate), 0) * 100 AS set_index
FROM rated GROUP BY login"""


REFERENCE_SQL = {
    "agent_sets": AGENT_SETS_SQL,
    "agent_contact_totals": AGENT_CONTACT_TOTALS_SQL,
    "agent_dials": AGENT_DIALS_SQL,
    "agent_contacts": AGENT_CONTACTS_SQL,
    "agent_conversion": AGENT_CONVERSION_SQL,
    "agent_calling_hours": AGENT_CALLING_HOURS_SQL,
    "agent_daily_calling_hours": AGENT_DAILY_CALLING_HOURS_SQL,
    "agent_productivity": AGENT_PRODUCTIVITY_SQL,
    "agent_paid_hours": AGENT_PAID_HOURS_SQL,
    "agent_scorecard": AGENT_SCORECARD_SQL,
    "agent_scorecard_merged_aliases": AGENT_SCORECARD_MERGED_ALIASES_SQL,
    "agent_scorecard_period_hours": AGENT_SCORECARD_PERIOD_HOURS_SQL,
    "period_calling_hours": PERIOD_CALLING_HOURS_SQL,
    "set_leaderboard": SET_LEADERBOARD_SQL,
    "daily_agent_sets": DAILY_AGENT_SETS_SQL,
    "top_setters_per_day": TOP_SETTERS_PER_DAY_SQL,
    "cumulative_sets": CUMULATIVE_SETS_SQL,
    "rolling_7day_sets": ROLLING_7DAY_SETS_SQL,
    "period_over_period_sets": PERIOD_OVER_PERIOD_SETS_SQL,
    "daily_center_activity": DAILY_CENTER_ACTIVITY_SQL,
    "weekly_agent_activity": WEEKLY_AGENT_ACTIVITY_SQL,
    "sets_by_campaign": SETS_BY_CAMPAIGN_SQL,
    "sets_by_dealer": SETS_BY_DEALER_SQL,
    "sets_by_hour_of_day": SETS_BY_HOUR_OF_DAY_SQL,
    "agent_first_last_call": AGENT_FIRST_LAST_CALL_SQL,
    "idle_agents": IDLE_AGENTS_SQL,
    "disposition_totals": DISPOSITION_TOTALS_SQL,
    "dial_counts_long": DIAL_COUNTS_LONG_SQL,
    "agent_group_summary": AGENT_GROUP_SUMMARY_SQL,
    "scorecard_totals": SCORECARD_TOTALS_SQL,
    "state_time_by_email": STATE_TIME_BY_EMAIL_SQL,
    "agent_state_hours": AGENT_STATE_HOURS_SQL,
    "bad_state_durations": BAD_STATE_DURATIONS_SQL,
    "unmatched_setters": UNMATCHED_SETTERS_SQL,
    "agent_roster": AGENT_ROSTER_SQL,
    "login_case_conflicts": LOGIN_CASE_CONFLICTS_SQL,
    "login_domain_conflicts": LOGIN_DOMAIN_CONFLICTS_SQL,
    "alias_split_agents": ALIAS_SPLIT_AGENTS_SQL,
    "display_name_collisions": DISPLAY_NAME_COLLISIONS_SQL,
    "timecard_only_employees": TIMECARD_ONLY_EMPLOYEES_SQL,
    "agents_without_timecard": AGENTS_WITHOUT_TIMECARD_SQL,
    "cross_feed_name_mismatch": CROSS_FEED_NAME_MISMATCH_SQL,
    "caller_spellings": CALLER_SPELLINGS_SQL,
    "contact_dial_consistency": CONTACT_DIAL_CONSISTENCY_SQL,
    "calls_in_period": CALLS_IN_PERIOD_SQL,
    "completed_sets": COMPLETED_SETS_SQL,
    "call_log_rejects": CALL_LOG_REJECTS_SQL,
    "call_log_duplicates": CALL_LOG_DUPLICATES_SQL,
    "distinct_call_log": DISTINCT_CALL_LOG_SQL,
    "latest_lead_outcome": LATEST_LEAD_OUTCOME_SQL,
    "late_logged_calls": LATE_LOGGED_CALLS_SQL,
    "late_sets_by_agent": LATE_SETS_BY_AGENT_SQL,
    "agent_overturned_sets": AGENT_OVERTURNED_SETS_SQL,
    "dialer_set_reconciliation": DIALER_SET_RECONCILIATION_SQL,
    "repeat_lead_calls": REPEAT_LEAD_CALLS_SQL,
    "bonus_value_counts": BONUS_VALUE_COUNTS_SQL,
    "clean_call_log": CLEAN_CALL_LOG_SQL,
    "export_scorecard": AGENT_SCORECARD_SQL,
    "agent_scorecard_percent_text": AGENT_SCORECARD_PERCENT_TEXT_SQL,
    "timecard_blocks": TIMECARD_BLOCKS_SQL,
    "timecard_pay_breakdown": TIMECARD_PAY_BREAKDOWN_SQL,
    "timecard_block_check": TIMECARD_BLOCK_CHECK_SQL,
    "paid_hours_by_file": PAID_HOURS_BY_FILE_SQL,
    "disposition_measures": DISPOSITION_MEASURES_SQL,
    "resolve_alias_chains": RESOLVE_ALIAS_CHAINS_SQL,
    "streaming_agent_sets": DAILY_AGENT_SETS_SQL,
    "streaming_state_hours": AGENT_CALLING_HOURS_SQL,
    "streaming_call_log_ingest": DISTINCT_CALL_LOG_SQL,
    "streaming_scorecard": AGENT_SCORECARD_SQL,
    "agent_bonus_payout": AGENT_BONUS_PAYOUT_SQL,
    "agent_sets_vs_expected": AGENT_SETS_VS_EXPECTED_SQL,
}
