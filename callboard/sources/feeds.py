"""Loading the contact-centre feeds from a folder of Parquet tables.

A folder holds one table per feed, ``<feed>.parquet``. Loading is lazy: only
schemas are read here, so filters and column choices made later reach the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The five activity feeds the scorecard needs, and the two hand-kept lookups.
SCORECARD_FEEDS = ("call_log", "contact_counts", "dial_counts", "agent_states", "timecard_lines")
LOOKUPS = ("login_aliases", "nickname_map")


class MissingFeedError(FileNotFoundError):
    """Raised when required feeds are absent; ``missing`` names them."""

    def __init__(self, missing: Iterable[str], folder: str):
        self.missing = tuple(missing)
        super().__init__(f"missing feeds in {folder}: {', '.join(self.missing)}")


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def load_feeds(spark: SparkSession, folder: str, names: Iterable[str],
               optional: Iterable[str] = ()) -> dict[str, DataFrame]:
    """Read the named feeds; fail naming every absent required feed.

    Optional feeds that are absent are left out of the result.
    """
    names = tuple(names)
    optional = tuple(optional)
    found: dict[str, DataFrame] = {}
    missing = []
    for name in names + tuple(n for n in optional if n not in names):
        df = _try_read(spark, feed_path(folder, name))
        if df is None:
            if name in names:
                missing.append(name)
        else:
            found[name] = df
    if missing:
        raise MissingFeedError(missing, folder)
    return found


def load_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_feeds(spark, folder, [name])[name]


def lookup_or_empty(spark: SparkSession, feeds: dict[str, DataFrame], name: str) -> DataFrame:
    """A lookup table (alias, canonical), or an empty one when it was not supplied."""
    if name in feeds:
        return feeds[name].select("alias", "canonical")
    return spark.createDataFrame([], "alias string, canonical string")
