"""Who is who: misspelt callers, the identifiers of one person, and pseudonyms for outsiders."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.operators import calls
from callboard.operators.graph import connected_components
from callboard.plans.jobs import feeds
from callboard.sources import sinks
from callboard.sources.feeds import load_feed

AGENT_EXPORTS = ("dial_counts", "contact_counts", "agent_states")


# Callers that are no login.

def _without_letters(text: str, most: int) -> Column:
    """The text, and all that remains of it when up to ``most`` characters are left out."""
    found, newest = F.array(text), F.array(text)
    for _ in range(most):
        newest = F.array_distinct(F.flatten(F.transform(newest, lambda x: F.when(F.length(x) > 0, F.transform(
            F.sequence(F.lit(1), F.length(x)), lambda i: F.concat(F.substr(x, F.lit(1), i - 1), F.substr(x, i + 1)))).otherwise(
            F.array().cast("array<string>")))))
        found = F.array_union(found, newest)
    return found


def _remainders(rows: DataFrame, text: str, most: int) -> DataFrame:
    """``rows`` once per remainder of their text, with its hash as ``part``.

    A short table becomes over a hundred times as long, so it is dealt out to all cores first.
    """
    dealt = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return dealt.withColumn("part", F.explode(F.transform(_without_letters(text, most), lambda x: F.xxhash64(x))))


def nearest_logins(call_log: DataFrame, dial_counts: DataFrame, aliases: DataFrame, most_edits: int = 2) -> DataFrame:
    """Callers that are no known login: their ``calls``, and the ``nearest`` logins within ``most_edits``.

    Two texts within that distance have something in common once either loses as many characters, so
    callers and logins meet in an index of such remainders instead of in pairs. What meets is verified.
    The index is joined by sorting: Spark would take it for as small as the list of logins and broadcast it.
    Callers longer than any login could be are not looked up.
    """
    known = dial_counts.select(F.lower(C.email_login("email")).alias("login")).union(aliases.select(F.lower("alias"))).where(
        "login <> ''").distinct()
    known = sinks.stored(known, "known-logins")
    keys = call_log.where("caller is not null").groupBy(C.caller_key("caller").alias("caller_key")).agg(F.count("*").alias("calls"))
    unknown = sinks.stored(keys.join(known, keys["caller_key"] == known["login"], "left_anti"), "unknown-callers")
    longest = known.agg(F.max(F.length("login"))).first()[0] or 0
    typed = unknown.select("caller_key", F.trim("caller_key").alias("typed")).where(F.length("typed") <= longest + most_edits)
    pairs = _remainders(typed, "typed", most_edits).join(_remainders(known, "login", most_edits).hint("merge"), "part")
    near = pairs.select("caller_key", "login", F.levenshtein("typed", "login", most_edits).cast("long").alias("edits")).where("edits >= 0")
    best = near.groupBy("caller_key", "edits").agg(F.array_sort(F.collect_set("login")).alias("nearest")).groupBy(
        F.col("caller_key").alias("of")).agg(F.min(F.struct("edits", "nearest")).alias("best"))
    return unknown.join(best, F.col("caller_key") == F.col("of"), "left").select("caller_key", "calls", "best.edits", "best.nearest")


# The identifiers of one person.

def persons(call_log: DataFrame, exports: list[DataFrame], aliases: DataFrame, employee_logins: DataFrame) -> DataFrame:
    """All emails, employee numbers and logins with the person they belong to.

    An email belongs with its login, an employee number with the login it was given, and an old login with
    the current one; chains of such links make one person, named by the first of its logins in order.
    """
    def login(text: str | Column) -> Column:
        return F.trim(F.lower(text))

    emails = exports[0].select("email")
    for export in exports[1:]:
        emails = emails.union(export.select("email"))
    links = (emails.distinct().select(F.lit("email").alias("kind"), F.col("email").alias("identifier"), login(C.email_login("email")).alias("login"))
             .union(employee_logins.select(F.lit("employee"), F.col("employee_id").cast("string"), login("login")))
             .union(aliases.select(F.lit("login"), login("alias"), login("canonical")))
             .union(aliases.select(F.lit("login"), login("canonical"), login("alias")))
             .union(call_log.select(login("caller").alias("login")).union(aliases.select(login("alias"))).union(
                 aliases.select(login("canonical"))).distinct().select(F.lit("login"), "login", "login")))
    links = sinks.stored(links.where("identifier is not null and login <> '' and (kind <> 'login' or identifier <> '')").distinct(), "identity-links")
    # One node per login; an identifier of another kind ties all its logins together.
    first = links.groupBy("kind", "identifier").agg(F.min("login").alias("first"))
    ties = links.join(first, ["kind", "identifier"])
    own = ties.where("kind = 'login'").select(F.col("identifier").alias("a"), F.col("login").alias("b"))
    components = connected_components(own.union(ties.where("kind <> 'login'").select("first", "login")))
    logins = links.select(F.lit("login").alias("kind"), F.col("login").alias("identifier"), F.col("login").alias("first"))
    found = logins.union(first.where("kind <> 'login'")).distinct()
    named = found.join(components, F.col("first") == F.col("node"), "left").select(
        "kind", "identifier", F.coalesce("component", "first").alias("person"))
    sizes = named.groupBy("person").agg(F.count("*").alias("identifiers"))
    return named.join(sizes, "person").select("kind", "identifier", "person", "identifiers")


# Pseudonyms.

def pseudonym(secret: str):
    """A function that turns logins into their keyed digests (HMAC with SHA-256).

    The secret travels inside the function, not as a value in the query, whose plan ends up in logs.
    """
    @F.pandas_udf("string")
    def digest(logins: pd.Series) -> pd.Series:
        return logins.map(lambda x: None if x is None else hmac.new(secret.encode(), x.encode(), hashlib.sha256).hexdigest())

    return digest


def with_pseudonyms(rows: DataFrame, caller: Column, aliases: DataFrame, secret: str) -> DataFrame:
    """``rows`` with ``agent``, the pseudonym of the caller's current login; null stays null."""
    mapped = calls.map_aliases(rows.withColumn("__key", F.lower(caller)), aliases, "__key", "__login")
    return mapped.withColumn("agent", pseudonym(secret)(F.lower("__login"))).drop("__key", "__login")


def pseudonymise_feeds(spark: SparkSession, folder: str, secret: str, out: str) -> str:
    """Write the activity feeds for outsiders under ``out``: pseudonyms in place of names, emails and logins.

    An agent has the same pseudonym in every feed, and in every run with this secret. Notes are left out.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    f = feeds(spark, folder, "call_log", *AGENT_EXPORTS)
    log = with_pseudonyms(f["call_log"].drop("notes"), F.col("caller"), f["login_aliases"], secret)
    sinks.write_table(log.select("lead_id", "called_at", "agent", "bonus", "campaign", "dealer", "logged_at"), f"{out}/call_log.parquet")
    for name in AGENT_EXPORTS:
        rows = with_pseudonyms(f[name], C.email_login("email"), f["login_aliases"], secret).drop("email", "first_name", "last_name")
        sinks.write_table(rows.select("agent", *[c for c in rows.columns if c != "agent"]), f"{out}/{name}.parquet")
    return out


def misspelt_callers_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "call_log", "dial_counts")
    return nearest_logins(f["call_log"], f["dial_counts"], f["login_aliases"])


def agent_identities_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "call_log", *AGENT_EXPORTS)
    return persons(f["call_log"], [f[n] for n in AGENT_EXPORTS], f["login_aliases"], load_feed(spark, folder, "employee_logins"))


def pseudonymised_call_log_job(spark: SparkSession, folder: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """The call log as outsiders get it. Without a secret, one is drawn that only this run knows."""
    path = out or sinks.fresh_run_path(spark, "pseudonymised_feeds")
    pseudonymise_feeds(spark, folder, secret or secrets.token_hex(32), path)
    return spark.read.parquet(f"{path}/call_log.parquet")
