"""Column expressions and report parameters."""

from callboard.functions import columns, params
from callboard.functions.params import DATA_SPAN, REPORT_PERIOD, Period

__all__ = ["columns", "params", "Period", "REPORT_PERIOD", "DATA_SPAN"]
