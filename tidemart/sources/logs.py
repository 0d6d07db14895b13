"""App click-log lines: schema, parsing and the validity rule.

A line is usable ("valid") when it is a JSON object whose ``common`` is an
object with a non-empty *string* ``mid`` and whose ``ts`` is a JSON integer
(epoch milliseconds).  Everything else - null or empty lines, broken JSON,
arrays, ``null``, objects without ``common``/``mid``, a missing or non-integer
``ts`` - is dirty and goes to quarantine verbatim.

Parsing uses ``from_json`` with a declared schema (Jackson streaming parse,
unneeded keys skipped).  The line is read as the first of two elements of an array, of
which the second is known, so text after the object, a second object or a line cut short
make the whole line broken.
Two fields are read as ``variant`` because their JSON
*type* matters: ``common.mid`` (a number is not a device id) and ``start``
(a ``"start": null`` key still makes a start record).  ``ts`` is declared
``bigint``, which already rejects strings and fractional numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.time import local_date

COMMON_FIELDS = ["ar", "ba", "ch", "is_new", "md", "os", "uid", "vc"]
START_FIELDS = {"entry": "string", "loading_time": "bigint", "open_ad_id": "bigint",
                "open_ad_ms": "bigint", "open_ad_skip_ms": "bigint"}
PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "source_type"]

DISPLAY_TYPE = ("array<struct<display_type:string,item:string,item_type:string,"
                "order:int,pos_id:int>>")

LOG_SCHEMA = (
    "struct<"
    "common:struct<ar:string,ba:string,ch:string,is_new:string,md:string,mid:variant,"
    "os:string,uid:string,vc:string>,"
    "start:variant,"
    "page:struct<page_id:string,last_page_id:string,item:string,item_type:string,"
    "source_type:string,during_time:bigint>,"
    f"displays:{DISPLAY_TYPE},"
    "ts:bigint>"
)


# Time of the element behind each line; no record has it.
END_MARK = -(2**63) + 1


def _start_field(name: str, dtype: str) -> Column:
    return F.expr(f"try_variant_get(j.start, '$.{name}', '{dtype}')")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines (``seq``, ``line``, optional ``received_at``) into typed records.

    Keeps every input row and adds ``valid``.  For valid rows: device and app
    fields from ``common``; ``claimed`` = the ``is_new`` claim as sent;
    ``kind`` 'start' or 'page'; start and page fields; ``displays``;
    ``ts`` as an instant and ``ts_ms``; ``n_displays``; ``is_entry``
    (``last_page_id`` absent or null - an empty string is not an entry) and
    the local day ``dt``.  Field values of dirty rows are null.
    """
    # What follows the line shows whether its JSON ended there.  Exploding keeps the parse
    # in one place, so it runs once a line.
    both = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(f',{{"ts":{END_MARK}}}]')), f"array<{LOG_SCHEMA}>",
                       {"allowSingleQuotes": "false"})
    whole = (F.size("_both") == 2) & (F.get("_both", F.lit(1))["ts"] == END_MARK)
    parsed = (lines.select("*", F.explode(F.array(both)).alias("_both"))
              .withColumn("j", F.when(whole, F.get("_both", F.lit(0)))))
    mid_is_text = F.expr("schema_of_variant(j.common.mid)") == F.lit("STRING")
    mid = F.col("j.common.mid").cast("string")
    valid = F.coalesce(mid_is_text & (F.length(mid) > 0) & F.col("j.ts").isNotNull(),
                       F.lit(False))
    keep = [c for c in lines.columns if c not in ("j",)]
    cols = [F.col(c) for c in keep] + [valid.alias("valid")]

    def v(expr: Column, name: str) -> Column:
        return F.when(valid, expr).alias(name)

    cols.append(v(mid, "mid"))
    for f in COMMON_FIELDS:
        name = "claimed" if f == "is_new" else f
        cols.append(v(F.col(f"j.common.{f}"), name))
    is_start = F.col("j.start").isNotNull()
    cols.append(v(F.when(is_start, "start").otherwise("page"), "kind"))
    for f, dtype in START_FIELDS.items():
        cols.append(v(_start_field(f, dtype), f))
    for f in PAGE_FIELDS:
        cols.append(v(F.col(f"j.page.{f}"), f))
    cols.append(v(F.col("j.page.during_time"), "during_time"))
    cols.append(v(F.col("j.displays"), "displays"))
    cols.append(v(F.when(F.col("j.displays").isNull(), F.lit(0))
                  .otherwise(F.size("j.displays")).cast("int"), "n_displays"))
    cols.append(v(F.col("j.ts"), "ts_ms"))
    cols.append(v(F.timestamp_millis(F.col("j.ts")), "ts"))
    cols.append(v(F.col("j.page.last_page_id").isNull(), "is_entry"))
    out = parsed.select(*cols)
    return out.withColumn("dt", local_date(F.col("ts")))


def valid_records(lines: DataFrame) -> DataFrame:
    """Parsed, valid records only (starts and pages)."""
    return parse_log_lines(lines).where(F.col("valid"))


def page_records(lines: DataFrame) -> DataFrame:
    """Valid records without a start key."""
    return valid_records(lines).where(F.col("kind") == "page")
