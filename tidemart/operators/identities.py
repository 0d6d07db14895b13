"""Persons: the devices and accounts that were used together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.components import connected_components
from tidemart.functions.lineage import materialize


def identities(records: DataFrame) -> DataFrame:
    """One row per device (``mid``) and account (non-empty ``uid``) with its ``person``.

    A record with both links them; whatever a chain of links connects is one person, named
    by its smallest device.  ``devices`` and ``accounts`` count the person's members.

    Every account is tied to its smallest device, so links only run between devices, one
    per device and account.  An account on very many devices costs no more than
    its links: nothing is gathered per account or person.
    """
    uid = F.when(F.col("uid") != "", F.col("uid"))
    used = materialize(records.select("mid", uid.alias("uid")).distinct(), "devices_and_accounts")
    links = used.where("uid IS NOT NULL")
    accounts = materialize(links.groupBy("uid").agg(F.min("mid").alias("first_mid")), "accounts")
    edges = links.join(accounts, "uid").where("mid <> first_mid").select(F.col("mid").alias("a"), F.col("first_mid").alias("b"))
    persons = connected_components(edges.distinct()).select(F.col("a").alias("mid"), F.col("b").alias("person"))

    def members(kind: str, things: DataFrame) -> DataFrame:
        """``things`` has ``id`` and the device ``mid`` that leads to its person."""
        return things.join(persons, "mid", "left").select(F.lit(kind).alias("kind"), "id", F.coalesce("person", "mid").alias("person"))

    rows = materialize(members("device", used.select("mid", F.col("mid").alias("id")).distinct())
                       .union(members("account", accounts.select(F.col("first_mid").alias("mid"), F.col("uid").alias("id")))),
                       "person_members")
    sizes = rows.groupBy("person").agg(F.count_if(F.col("kind") == "device").alias("devices"),
                                       F.count_if(F.col("kind") == "account").alias("accounts"))
    return rows.join(sizes, "person").select("kind", "id", "person", "devices", "accounts")
