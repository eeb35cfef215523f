"""The landed feed: validation and parsing of response bodies into delivery records.

A feed response is one landed file of a weekly run and supply type; large runs
come in pages. The rules:

* the supply-type label must be exactly one of the two request labels, which
  also gives the record's ``IsFromSupplier`` flag;
* of responses sharing (run_id, supply_type, page) only the earliest landed
  counts, ties to the lower response_id;
* a counted body, ignoring one leading byte-order mark, must be a JSON array of
  objects, ``[]`` included;
* each record must carry a real ``yyyy-MM-ddTHH:mm:ss`` receipt date, and an
  order date in that form when it has one.

Everything rejected goes to a quarantine with its reason. Bodies are parsed
with ``from_json`` inside the JVM; the earliest-landing rule reads only the
small metadata columns, and the join that applies it lets adaptive execution
broadcast the winners when they are small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.functions.timestamps import parse_iso
from leadtime.schema import FEED_FIELDS, FEED_RECORD_SCHEMA, HISTORY_COLUMNS, SUPPLIER_LABEL, TRANSFER_LABEL

RECORD_COLUMNS = ("response_id", "run_id") + FEED_FIELDS + ("IsFromSupplier",)
QUARANTINE_COLUMNS = ("response_id", "run_id", "record_index", "reason")

_BOM = "\ufeff"  # byte-order mark
_SPACE = " \t\n\r"


def supply_flag(label: Column | str = "supply_type") -> Column:
    """IsFromSupplier of an exact supply-type label; null for any other label."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == F.lit(SUPPLIER_LABEL), F.lit(1)).when(c == F.lit(TRANSFER_LABEL), F.lit(0))


def strip_bom(body: Column | str = "body") -> Column:
    """The body without one leading byte-order mark."""
    c = F.col(body) if isinstance(body, str) else body
    return F.when(c.startswith(_BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)


def is_array_of_objects(text: Column) -> Column:
    """True when ``text`` is one JSON array whose elements are all objects.

    Wrapped in an array of its own, the text must parse strictly and be its
    only element; text after the first array fails that. The brackets are looked
    up at both ends only: a pattern over the whole text takes longer than parsing it.
    """
    trimmed = F.btrim(text, F.lit(_SPACE))
    elements = F.from_json(text, T.ArrayType(T.StringType()))
    all_objects = F.forall(elements, lambda e: e.isNotNull() & F.ltrim(e).startswith("{"))
    strict = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    kind = F.schema_of_variant(strict)
    one_array = kind.startswith("ARRAY<ARRAY<OBJECT<") | (kind == "ARRAY<ARRAY<VOID>>")
    alone = F.try_variant_get(strict, "$[1]", "variant").isNull()
    return F.coalesce(trimmed.startswith("[") & trimmed.endswith("]") & all_objects & one_array & alone, F.lit(False))


def counted_responses(responses: DataFrame, keys: tuple[str, ...] = ("run_id", "supply_type", "page")) -> DataFrame:
    """response_id of the earliest landing of each (run_id, supply_type, page) with a known label."""
    first = (
        responses.where(supply_flag("supply_type").isNotNull())
        .groupBy(*keys)
        .agg(F.min(F.struct("landed_at", "response_id")).alias("first"))
    )
    return first.select(F.col("first.response_id").alias("response_id"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with its flag, a rejection ``reason`` (null when counted) and its cleaned text.

    Parsing a body costs far more than moving it, and a feed table is often a
    few large files, so the responses are first hash-partitioned by
    response_id; the join with the winners then reuses that partitioning, and
    adaptive execution chooses the number of partitions.
    """
    winners = counted_responses(responses).withColumn("counted", F.lit(True))
    spread = responses.repartition("response_id")
    flagged = spread.withColumn("IsFromSupplier", supply_flag("supply_type")).join(
        winners, "response_id", "left"
    )
    text = strip_bom("body")
    reason = (
        F.when(F.col("IsFromSupplier").isNull(), F.lit("unknown_supply_type"))
        .when(F.col("counted").isNull(), F.lit("duplicate_landing"))
        .when(~is_array_of_objects(text), F.lit("not_json_array"))
    )
    return flagged.select(
        "response_id", "run_id", "supply_type", "page", "landed_at", "IsFromSupplier",
        reason.alias("reason"), text.alias("text"),
    )


def explode_records(good: DataFrame) -> DataFrame:
    """One row per record of each accepted body, with its 0-based position and its check result."""
    recs = good.select(
        "response_id", "run_id", "IsFromSupplier",
        F.posexplode(F.from_json("text", T.ArrayType(FEED_RECORD_SCHEMA))).alias("record_index", "r"),
    )
    receipt = parse_iso(F.col("r.date_receipt"))
    order = parse_iso(F.col("r.date_orders"))
    reason = F.when(receipt.isNull(), F.lit("bad_date_receipt")).when(
        F.col("r.date_orders").isNotNull() & order.isNull(), F.lit("bad_date_orders")
    )
    fields = [F.col(f"r.{f}").alias(f) for f in FEED_FIELDS[2:]]
    return recs.select(
        "response_id", "run_id", F.col("record_index").cast("int").alias("record_index"),
        receipt.alias("date_receipt"), order.alias("date_orders"), *fields,
        F.col("IsFromSupplier").cast("int").alias("IsFromSupplier"), reason.alias("reason"),
    )


@dataclass
class FeedParse:
    """Parsed feed: accepted records, the quarantine, and per-response status."""

    responses: DataFrame
    checked_records: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.checked_records.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        rejected = self.responses.where(F.col("reason").isNotNull()).select(
            "response_id", "run_id", F.lit(None).cast("int").alias("record_index"), "reason"
        )
        bad = self.checked_records.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        return rejected.unionByName(bad)

    def materialize(self, spark, path: str) -> "FeedParse":
        """Write the parse once and read it back: each body is validated and parsed one time.

        The response status is stored with the cleaned text of accepted bodies
        only; the records are exploded from that stored text.
        """
        kept = self.responses.withColumn("text", F.when(F.col("reason").isNull(), F.col("text")))
        kept.write.mode("errorifexists").parquet(f"{path}/responses")
        stored = spark.read.parquet(f"{path}/responses")
        explode_records(stored.where(F.col("reason").isNull())).write.mode("errorifexists").parquet(
            f"{path}/records")
        return FeedParse(stored.drop("text"), spark.read.parquet(f"{path}/records"))

    def run_status(self) -> DataFrame:
        """Per run: whether any counted body was rejected, and the number of valid records."""
        bodies = self.responses.where(F.col("reason").isNull() | (F.col("reason") == "not_json_array")).groupBy(
            "run_id").agg(F.max((F.col("reason") == "not_json_array").cast("int")).alias("bad_body"))
        counts = self.records.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("n_records"))
        return bodies.join(counts, "run_id", "full").select(
            "run_id",
            F.coalesce(F.col("bad_body"), F.lit(0)).alias("bad_body"),
            F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
        ).withColumn("is_new", (F.col("bad_body") == 0) & (F.col("n_records") > 0))


def feed_coverage(feed: FeedParse) -> DataFrame:
    """Per run and supply-type label: what landed, what counted and what was kept.

    pages = distinct pages landed; responses = files landed; duplicates,
    unknown_label and rejected_bodies count the rejected files by reason;
    records_kept and records_quarantined count the records of counted bodies.
    """
    resp = feed.responses.groupBy("run_id", "supply_type").agg(
        F.count_distinct("page").cast("long").alias("pages"),
        F.count(F.lit(1)).cast("long").alias("responses"),
        F.sum((F.col("reason") == "duplicate_landing").cast("long")).alias("duplicates"),
        F.sum((F.col("reason") == "unknown_supply_type").cast("long")).alias("unknown_label"),
        F.sum((F.col("reason") == "not_json_array").cast("long")).alias("rejected_bodies"),
    )
    labels = feed.responses.select("response_id", "supply_type")
    recs = feed.checked_records.join(labels, "response_id").groupBy("run_id", "supply_type").agg(
        F.sum(F.col("reason").isNull().cast("long")).alias("records_kept"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("records_quarantined"),
    )
    out = resp.join(recs, ["run_id", "supply_type"], "left")
    return out.select(
        "run_id", "supply_type", "pages", "responses",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("duplicates", "unknown_label", "rejected_bodies", "records_kept", "records_quarantined")],
    )


def parse_feed(responses: DataFrame) -> FeedParse:
    """Validate and parse landed feed responses."""
    classified = classify_responses(responses)
    checked = explode_records(classified.where(F.col("reason").isNull()))
    return FeedParse(classified, checked)


def record_date_texts(responses: DataFrame) -> DataFrame:
    """Raw receipt and order date texts of every object of every array body, parsed strictly.

    Any supply type or landing counts here. A text is null unless the JSON
    value is a string.
    """
    text = strip_bom("body")
    bodies = responses.select("response_id", text.alias("text")).where(is_array_of_objects(F.col("text")))
    elems = bodies.select("response_id", F.posexplode(F.from_json("text", "array<variant>")).alias("record_index", "e"))

    def raw(name: str) -> Column:
        v = F.variant_get("e", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get("e", f"$.{name}", "string"))

    out = elems.select(
        "response_id", F.col("record_index").cast("int").alias("record_index"),
        raw("date_receipt").alias("date_receipt_text"), raw("date_orders").alias("date_orders_text"),
    )
    return out.select(
        "response_id", "record_index",
        "date_receipt_text", parse_iso("date_receipt_text").alias("date_receipt"),
        "date_orders_text", parse_iso("date_orders_text").alias("date_orders"),
    )


@dataclass
class FeedFileScan:
    """Records of landed feed files as text, and the files that are not JSON arrays of objects."""

    records: DataFrame
    rejected: DataFrame


def read_feed_files(spark, path: str) -> FeedFileScan:
    """Read a landing folder with one response per file, below ``response_id=<id>`` folders.

    Each file is read whole. A file holding a JSON array of objects (one
    leading byte-order mark ignored) gives one row per object, every field as
    text; any other file, empty ones included, gives no rows and is listed in
    ``rejected`` instead of turning into an all-null row.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("response_id").cast("long").alias("response_id"),
        F.col("_metadata.file_path").alias("file_path"),
        strip_bom("value").alias("text"),
    )
    ok = is_array_of_objects(F.col("text"))
    records = files.where(ok).select(
        "response_id", F.explode(F.from_json("text", T.ArrayType(FEED_RECORD_SCHEMA))).alias("r")
    ).select("response_id", *[F.col(f"r.{f}").alias(f) for f in FEED_FIELDS])
    rejected = files.where(~ok).select("response_id", "file_path", F.lit("not_json_array").alias("reason"))
    return FeedFileScan(records, rejected)
