"""Click-log jobs: landing, parsing, quarantine, the detail split, the
new-visitor repair, unique visits, bounces and late rows."""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.lineage import materialize
from tidemart.functions.time import local_date
from tidemart.operators import clickstream as C
from tidemart.plans.common import log_lines
from tidemart.sources.logs import parse_log_lines

UV_FIELDS = ["page_id", "uid", "ar", "ch", "vc", "is_new", "ts", "is_entry", "during_time"]


class ClickFlow:
    """Parsed log lines of one log topic and the per-device derivations.

    ``records`` - the valid records - are materialised once, as parsing a line
    costs far more than reading its record back.  So is ``repaired``, the records
    with the repaired new-visitor flag, because visit, bounce and summary jobs read
    it in several branches.  ``with_displays=False`` leaves the impression arrays
    out of both for jobs that never read them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, with_displays: bool = True):
        self.with_displays = with_displays
        self.lines = log_lines(spark, base_dir)
        self.parsed = parse_log_lines(self.lines)
        self.valid = self.parsed.where(F.col("valid"))
        self._records: DataFrame | None = None
        self._repaired: DataFrame | None = None

    @property
    def records(self) -> DataFrame:
        if self._records is None:
            drop = ["line"] if self.with_displays else ["line", "displays"]
            self._records = materialize(self.valid.drop(*drop), "log_records")
        return self._records

    @property
    def repaired(self) -> DataFrame:
        if self._repaired is None:
            self._repaired = materialize(C.repair_new_flag(self.records), "repaired_records")
        return self._repaired

    def without_displays(self) -> ClickFlow:
        """The same stored records for jobs that never read the impressions."""
        flow = copy(self)
        flow.with_displays, flow._records, flow._repaired = False, self.records.drop("displays"), None
        return flow

    @property
    def pages(self) -> DataFrame:
        """Page records with the repaired new-visitor flag."""
        return C.page_rows(self.repaired)

    def unique_visits(self, pages: DataFrame | None = None) -> DataFrame:
        return C.daily_unique_visits(self.pages if pages is None else pages, UV_FIELDS)

    def bounces(self, pages: DataFrame | None = None) -> DataFrame:
        return C.bounces(self.pages if pages is None else pages)


def log_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line, verbatim, with its arrival day (UTC+08:00) - the landing
    copy of the log topic (the landing stream writes it one folder per day)."""
    lines = log_lines(spark, base_dir)
    return lines.select(local_date(F.col("received_at")).alias("dt"), "seq", "line")


def log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines as typed records; ``is_new`` is the claim as sent."""
    v = ClickFlow(spark, base_dir).valid
    return v.select("seq", "ts", "kind", "mid", "uid", "ar", "ch", "vc", "ba", "md", "os",
                    F.col("claimed").alias("is_new"), "page_id", "last_page_id", "item",
                    "item_type", "source_type", "during_time", "loading_time", "n_displays")


def log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable lines, verbatim, for inspection and replay."""
    return C.quarantine(ClickFlow(spark, base_dir).parsed)


def log_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """All outputs of the log split in one frame, told apart by ``kind``:
    'dirty' lines (verbatim), 'start' and 'page' records and one 'display'
    row per impression of a page, all with the repaired new-visitor flag."""
    flow = ClickFlow(spark, base_dir)
    rec = flow.repaired
    recs = rec.select(F.col("kind"), "seq", F.lit(0).alias("pos"), "mid", "ts", "is_new",
                      "page_id", "item", "item_type", F.lit(None).cast("string").alias("line"))
    disp = C.display_rows(C.page_rows(rec)).select(
        F.lit("display").alias("kind"), "seq", "pos", "mid", "ts", "is_new", "page_id",
        F.col("d.item").alias("item"), F.col("d.item_type").alias("item_type"),
        F.lit(None).cast("string").alias("line"))
    dirty = flow.parsed.where(~F.col("valid")).select(
        F.lit("dirty").alias("kind"), "seq", F.lit(0).alias("pos"),
        *[F.lit(None).alias(c) for c in ["mid", "ts", "is_new", "page_id", "item", "item_type"]],
        "line")
    out = recs.unionByName(disp).unionByName(dirty)
    return out.withColumn("pos", F.col("pos").cast("int"))


def log_start_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """App start records with device, time and the repaired new-visitor flag."""
    r = C.start_rows(ClickFlow(spark, base_dir, with_displays=False).repaired)
    return r.select("seq", "mid", "uid", "ar", "ch", "vc", "is_new", "ts", "entry", "loading_time",
                    "open_ad_id", "open_ad_ms", "open_ad_skip_ms")


PAGE_COLUMNS = ["seq", "mid", "uid", "ar", "ch", "vc", "is_new", "ts", "page_id", "last_page_id",
                "item", "item_type", "source_type", "during_time", "n_displays", "is_entry"]


def log_page_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-view records with the repaired new-visitor flag and the entry mark."""
    return ClickFlow(spark, base_dir, with_displays=False).pages.select(*PAGE_COLUMNS)


def log_display_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per impression on a page, tagged with the page and its time."""
    pages = C.page_rows(ClickFlow(spark, base_dir).valid)
    d = C.display_rows(pages)
    return d.select("seq", "pos", "mid", "ts", "page_id", F.col("d.display_type").alias("display_type"),
                    F.col("d.item").alias("item"), F.col("d.item_type").alias("item_type"),
                    F.col("d.order").alias("display_order"), F.col("d.pos_id").alias("pos_id"))


def is_new_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new-visitor claim and its repair: only a device's first "1" stays."""
    return ClickFlow(spark, base_dir, with_displays=False).repaired.select("seq", "mid", "claimed", "is_new")


def is_new_repair_day_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair variant: "1" claims stand through the device's first claimed day."""
    return C.repair_new_flag_day_scope(ClickFlow(spark, base_dir).valid) \
        .select("seq", "mid", "claimed", "is_new")


def late_page_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page records more than 10 s behind the running event-time high mark of
    everything that arrived before them - what a 10-second watermark drops."""
    late = C.late_records(ClickFlow(spark, base_dir).valid)
    return late.where(F.col("kind") == "page").select("seq", "mid", "ts", "received_at", "lag_ms")


def daily_unique_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first entry page of each local day."""
    uv = ClickFlow(spark, base_dir, with_displays=False).unique_visits()
    return uv.select("mid", "dt", "seq", "ts", "page_id", "uid", "ar", "ch", "vc", "is_new")


def bounce_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry pages not followed by another page of the visit within 10 s."""
    pages = materialize(C.page_rows(ClickFlow(spark, base_dir).valid).drop("line", "displays"), "pages")
    b = C.bounces(pages)
    return b.select("seq", "mid", "ts", "dt", "page_id", "ar", "ch", "vc")
