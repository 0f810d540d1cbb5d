"""Report parameters: values the scorecard's numbers depend on.

Each is a default that callers may override.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

# Bonus text of a call-log row that booked no appointment; any other text,
# blank included, counts as a set.
NO_SET_SENTINEL = "$0.00"

# Rounding tiers for calling hours: (lower bound in hundredths of an hour,
# value added to the whole hours). [0,15) adds 0, [15,40) 0.25, [40,65) 0.5,
# [65,90) 0.75 and 90 and up adds 1.
ROUNDING_TIERS: tuple[tuple[float, float], ...] = ((0, 0.0), (15, 0.25), (40, 0.5), (65, 0.75), (90, 1.0))

# The two dialer states whose time counts as calling time.
CALLING_STATES = ("on_call", "ready")

# The six time-in-state columns of the state export.
STATE_COLUMNS = ("after_call_work", "logged_in", "not_ready", "on_call", "ready", "ringing")

# Identity columns of the dialer exports; never measures.
IDENTITY_COLUMNS = ("agent_group", "email", "first_name", "last_name")

# The seven contact dispositions of the contact export.
CONTACT_COLUMNS = (
    "appointment_set_calls", "not_interested_calls", "not_interested_inbound_calls",
    "not_interested_email_a_calls", "not_interested_email_b_calls", "not_interested_email_c_calls",
    "transferred_new_lead_calls",
)

# Cell texts that the exporting spreadsheet tool reads as missing values.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Marker of the first line of an employee block on the printed timecard.
TIMECARD_BLOCK_MARKER = "ID:"

# Format of the state export's work_date.
WORK_DATE_FORMAT = "yyyy/MM/dd"

_ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def parse_period_date(text: str) -> _dt.date:
    """A period bound in YYYY-MM-DD form; anything else, or a day that does not exist, is rejected."""
    if not isinstance(text, str) or not _ISO_DATE.match(text):
        raise ValueError(f"period date {text!r} is not in YYYY-MM-DD form")
    try:
        return _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"period date {text!r} is not a calendar date") from exc


@dataclass(frozen=True)
class Period:
    """A reporting period of calendar days, both ends inclusive."""

    start: _dt.date
    end: _dt.date

    @classmethod
    def of(cls, start: str | _dt.date, end: str | _dt.date) -> Period:
        s = start if isinstance(start, _dt.date) else parse_period_date(start)
        e = end if isinstance(end, _dt.date) else parse_period_date(end)
        return cls(s, e)

    @property
    def end_exclusive(self) -> _dt.datetime:
        return _dt.datetime.combine(self.end + _dt.timedelta(days=1), _dt.time())

    @property
    def start_ts(self) -> _dt.datetime:
        return _dt.datetime.combine(self.start, _dt.time())

    @property
    def label(self) -> str:
        return f"{self.start.isoformat()}_{self.end.isoformat()}"

    def days(self) -> list[_dt.date]:
        n = (self.end - self.start).days + 1
        return [self.start + _dt.timedelta(days=i) for i in range(max(n, 0))]


# The two-week reporting period of the bundled feeds, and the four-week span
# that the feeds cover.
REPORT_PERIOD = Period.of("2024-03-11", "2024-03-24")
DATA_SPAN = Period.of("2024-03-04", "2024-03-31")
# The two consecutive two-week periods compared period over period.
PREVIOUS_FORTNIGHT = Period.of("2024-03-04", "2024-03-17")
CURRENT_FORTNIGHT = Period.of("2024-03-18", "2024-03-31")
