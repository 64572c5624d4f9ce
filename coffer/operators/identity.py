"""Exchange identity: the alias list, canonical names and label-search terms.

The alias list is fixed-size reference data (one row per known exchange), so
its lookups are broadcast.  Its first line is the CSV header loaded as data
and is skipped everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coffer.functions.keys import exchange_key, strip_ws

SEARCH_TERMS = (
    # term kind, suffix appended to the exchange's search name
    ("name", ""),
    ("name_space", " "),
    ("hot", ": Hot Wallet"),
    ("cold", ": Cold Wallet"),
)


def _alias_rows(venue_aliases: DataFrame) -> DataFrame:
    header = (strip_ws("exchange") == "exchange") & (strip_ws("search_name") == "search_name")
    return venue_aliases.where(~header)


def load_venue_aliases(venue_aliases: DataFrame) -> DataFrame:
    """One alias per exchange (trimmed, lower case); a repeated exchange keeps its last line."""
    rows = _alias_rows(venue_aliases).select(
        "seq", exchange_key("exchange").alias("exchange"), exchange_key("search_name").alias("search_name")
    )
    return rows.groupBy("exchange").agg(F.max_by("search_name", "seq").alias("search_name"))


def alias_lookup(venue_aliases: DataFrame) -> DataFrame:
    """``(name, canonical)``: every exchange name and alias mapped to its exchange.

    When a name matches several alias rows, the row with the highest seq wins.
    """
    rows = _alias_rows(venue_aliases).select(
        "seq",
        exchange_key("exchange").alias("canonical"),
        F.array(exchange_key("exchange"), exchange_key("search_name")).alias("names"),
    )
    names = rows.select("seq", "canonical", F.explode(F.array_distinct("names")).alias("name"))
    return names.groupBy("name").agg(F.max_by("canonical", "seq").alias("canonical"))


def canonical_name(df: DataFrame, column: str, lookup: DataFrame, out: str = "exchange") -> DataFrame:
    """Add ``out``: the canonical exchange for raw names in ``column``; unknown names pass through lower-cased."""
    key = f"_key_{out}"
    keyed = df.withColumn(key, exchange_key(column))
    # the alias list has one row per known exchange name: small and fixed
    joined = keyed.join(F.broadcast(lookup.withColumnRenamed("name", key)), key, "left")
    return joined.withColumn(out, F.coalesce(F.col("canonical"), F.col(key))).drop("canonical", key)


def canonicalize_exchange_names(exchange_snapshots: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """Each distinct raw exchange spelling of the exchange snapshots, its canonical name and row count."""
    raw = exchange_snapshots.groupBy(F.col("exchange").alias("raw_name")).agg(F.count("*").alias("rows"))
    return canonical_name(raw, "raw_name", alias_lookup(venue_aliases)).select("raw_name", "exchange", "rows")


def search_worklist(venue_aliases: DataFrame) -> DataFrame:
    """Four label searches per exchange: its search name, with a space, and the hot and cold wallet labels."""
    rows = _alias_rows(venue_aliases).select(
        "seq", exchange_key("exchange").alias("exchange"), strip_ws("search_name").alias("search_name")
    )
    latest = rows.groupBy("exchange").agg(F.max_by("search_name", "seq").alias("match_name"))
    terms = F.array(
        *[F.struct(F.lit(kind).alias("term_kind"), F.lit(suffix).alias("suffix")) for kind, suffix in SEARCH_TERMS]
    )
    out = latest.select("exchange", "match_name", F.explode(terms).alias("t"))
    return out.select(
        "exchange",
        F.col("t.term_kind").alias("term_kind"),
        F.concat(F.col("match_name"), F.col("t.suffix")).alias("term"),
        "match_name",
    )


def suggest_aliases(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exchange names in use that the alias list lacks, each with the nearest known exchange.

    ``names`` has a row for each use of a ``name``.  The distance counts inserted, deleted and replaced
    characters.  The alias list is small and fixed, so it goes to every task as one row.
    """
    used = names.select(exchange_key("name").alias("name")).where(F.length("name") > 0)
    used = used.groupBy("name").agg(F.count("*").alias("uses")).join(F.broadcast(lookup.select("name")), "name", "left_anti")
    known = lookup.where(F.length("name") > 0).agg(F.collect_list(F.struct("name", "canonical")).alias("known"))
    distance = F.transform("known", lambda k: F.struct(F.levenshtein(F.col("name"), k["name"]).alias("distance"), k["canonical"].alias("nearest")))
    nearest = used.join(F.broadcast(known)).withColumn("found", F.array_min(distance))
    return nearest.select("name", "uses", "found.nearest", "found.distance")
