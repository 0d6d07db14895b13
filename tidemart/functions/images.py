"""Typed fields out of change images (``map<string,string>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.time import local_text_to_instant

MONEY = "decimal(16,2)"


def text(name: str, image: str = "data") -> Column:
    return F.col(image)[name]


def long_(name: str, image: str = "data") -> Column:
    return F.col(image)[name].try_cast("bigint")


def money(name: str, image: str = "data") -> Column:
    """Exact decimal(16,2): 12.5 becomes 12.50."""
    return F.col(image)[name].try_cast(MONEY)


def local_time(name: str, image: str = "data") -> Column:
    """Business time text at the shop's offset -> instant."""
    return local_text_to_instant(F.col(image)[name])


def date_(name: str, image: str = "data") -> Column:
    return F.to_date(F.try_to_timestamp(F.col(image)[name], F.lit("yyyy-MM-dd")))
