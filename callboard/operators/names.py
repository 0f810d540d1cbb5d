"""Person-name keys for matching payroll employees to dialer agents.

Both feeds spell names loosely: the payroll export writes 'Last, First',
sometimes without the space or without the comma ('Last First'), with
upper-case first names, nicknames and generational suffixes; the dialer
writes first and last name in separate cells. The helpers here reduce a
name part to a comparison key with Spark's own string functions: lower
case, no dots, single spaces, no trailing suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.columns import col

# Generational suffixes dropped from the end of a last name before comparing.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")


def name_key(part: str | Column) -> Column:
    """Lower case, dots removed, runs of spaces collapsed, ends trimmed; null when empty."""
    v = F.lower(col(part))
    v = F.regexp_replace(v, r"\.", "")
    v = F.trim(F.regexp_replace(v, r"\s+", " "))
    return F.when(F.length(v) > 0, v)


def last_name_key(last: str | Column) -> Column:
    """name_key of a last name without a trailing generational suffix."""
    pattern = r"[ ,]+(" + "|".join(NAME_SUFFIXES) + r")$"
    v = F.trim(F.regexp_replace(name_key(last), pattern, ""))
    return F.when(F.length(v) > 0, v)


def split_payroll_name(name: str | Column) -> tuple[Column, Column]:
    """(last, first) texts of a payroll name.

    'Last, First' and 'Last,First' split at the first comma. A name with no
    comma is read as 'Last First': the last word is the first name and the
    words before it the last name, which may itself hold spaces.
    """
    v = F.trim(col(name))
    has_comma = v.contains(",")
    last = F.when(has_comma, F.substring_index(v, ",", 1)).otherwise(
        F.regexp_extract(v, r"^(.*\S)\s+\S+$", 1))
    first = F.when(has_comma, F.substr(v, F.instr(v, ",") + F.lit(1))).otherwise(
        F.regexp_extract(v, r"\s(\S+)$", 1))
    return last, first


def first_word(part: str | Column) -> Column:
    """The first word of a name_key, which is how nicknames are listed."""
    return F.get(F.split(name_key(part), " "), 0)


def nickname_keys(nicknames: DataFrame) -> DataFrame:
    """The nickname map as keys: (nick_key, formal_key), one row per nickname."""
    return (nicknames.select(name_key("alias").alias("nick_key"), name_key("canonical").alias("formal_key"))
            .where(F.col("nick_key").isNotNull() & F.col("formal_key").isNotNull())
            .dropDuplicates(["nick_key"]))


def prefixes(key: str | Column) -> Column:
    """Every leading part of a key, from its first character to the whole key."""
    k = col(key)
    return F.transform(F.sequence(F.lit(1), F.length(k)), lambda n: F.substring(k, 1, n))
