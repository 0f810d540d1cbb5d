"""Access to the reference SQL of the report jobs."""

from callboard.plans.reference_sql import REFERENCE_SQL


def load_all() -> dict[str, str]:
    return dict(REFERENCE_SQL)
