"""Parsers of the raw text logs: auction queues, request lists, user profile lines,
delimited and whitespace-separated files.

Each parser is a projection plus ``explode``/``inline`` over built-in string
functions, so parsing is spread over the scan tasks with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PROFILE_SCALARS = ["age", "gender", "education", "consumptionAbility", "LBS", "carrier", "house"]
PROFILE_BAGS = ["marriageStatus", "interest1", "interest2", "interest3", "interest4", "interest5", "kw1", "kw2", "kw3",
                "topic1", "topic2", "topic3", "appIdInstall", "appIdAction", "ct", "os"]


def read_delimited(spark: SparkSession, paths, schema: StructType, sep: str = ",", header: bool = False,
                   quote: bool = True) -> DataFrame:
    """Comma or tab separated files with a fixed schema; quoting can be switched off."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", header)
    if not quote:
        reader = reader.option("quote", "\u0000")
    return reader.csv(paths)


def read_whitespace_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header-first text file split on white space runs; columns are cast to the schema, bad values NULL."""
    lines = spark.read.text(path)
    fields = F.split(F.trim(F.col("value")), r"\s+")
    header = F.lit(" ".join(f.name for f in schema.fields))
    body = lines.filter(F.regexp_replace(F.trim(F.col("value")), r"\s+", " ") != header)
    return body.select(*[F.get(fields, F.lit(i)).try_cast(f.dataType).alias(f.name)
                         for i, f in enumerate(schema.fields)])


def _tab_fields(line: Column) -> Column:
    return F.split(line, "\t")


def parse_auction_log(log: DataFrame, line: str = "line", day: str = "log_day", prices: bool = False) -> DataFrame:
    """One row per queue entry of the auction lines; with ``prices`` also its whole-number ``bid``.

    Tab field 0 is the request id, 1 the request time, 3 the slot and the last
    field the ``;`` queue of ``ad,bid,pctr,quality,total,filtered[,won]``
    entries.  Lines with fewer than 5 fields or an empty queue give no rows.
    """
    f = _tab_fields(F.col(line))
    queue = F.element_at(f, -1)
    usable = (F.size(f) >= 5) & (queue != "")
    entries = F.transform(F.split(queue, ";"), lambda e, i: F.struct(i.alias("entry_pos"), F.split(e, ",").alias("p")))
    parsed = log.select(
        F.col(day).alias("log_day"),
        F.get(f, 0).try_cast("bigint").alias("request_id"),
        F.get(f, 1).try_cast("bigint").alias("request_time"),
        F.get(f, 3).try_cast("bigint").alias("slot_id"),
        F.when(usable, entries).alias("_entries"))
    return parsed.select("log_day", "request_id", "request_time", "slot_id", F.inline("_entries")).select(
        "log_day", "request_id", "request_time", "slot_id", "entry_pos",
        F.get("p", 0).try_cast("bigint").alias("ad_id"),
        F.get("p", 5).try_cast("int").alias("filtered"),
        F.get("p", 6).try_cast("int").alias("won"),
        *[F.when(F.get("p", 1).rlike(r"^\s*[+-]?\d+\s*$"), F.get("p", 1).try_cast("bigint")).alias("bid")] * prices)


def parse_auction_bids(log: DataFrame, line: str = "line") -> DataFrame:
    """One row per auction line with its ``queue``: ``ad_id``, ``bid``, ``pctr`` and ``total`` of each unfiltered entry.

    Amounts are exact decimals of up to 8 places.  Entries with a negative, missing or unreadable amount are left
    out; lines that keep no entry give no row.
    """
    f = _tab_fields(F.col(line))

    def amount(entry: Column, place: int) -> Column:
        return F.get(entry, place).try_cast("decimal(18,8)")

    usable = F.filter(F.transform(F.split(F.element_at(f, -1), ";"), lambda e: F.split(e, ",")), lambda p: (
        F.get(p, 5).try_cast("int") == 0) & (amount(p, 1) >= 0) & (amount(p, 2) >= 0) & (amount(p, 4) >= 0))
    queue = F.transform(usable, lambda p: F.struct(F.get(p, 0).try_cast("bigint").alias("ad_id"), amount(p, 1).alias("bid"),
                                                   amount(p, 2).alias("pctr"), amount(p, 4).alias("total")))
    return log.where(F.size(f) >= 5).select(queue.alias("queue")).where(F.size("queue") > 0)


def auction_lines_without_queue(line: str = "line") -> Column:
    """Predicate of auction lines that carry no usable queue."""
    f = _tab_fields(F.col(line))
    return (F.size(f) < 5) | (F.element_at(f, -1) == "")


def queue_report_metrics(log: DataFrame, line: str = "line") -> list[Column]:
    """Aggregates for ``DataFrame.observe``: lines read and lines without a usable queue."""
    return [F.count(F.lit(1)).alias("lines"),
            F.count_if(auction_lines_without_queue(line)).alias("lines_without_queue")]


def parse_request_lists(lists: DataFrame, line: str = "line", day: str = "log_day") -> DataFrame:
    """One row per (ad, request time, slot) pair of the request-list lines."""
    f = _tab_fields(F.col(line))
    pairs = F.split(F.element_at(f, -1), r"\|")
    parsed = lists.select(F.col(day).alias("log_day"), F.get(f, 0).try_cast("bigint").alias("ad_id"),
                          F.explode(pairs).alias("_pair"))
    p = F.split("_pair", ",")
    return parsed.select("log_day", "ad_id", F.get(p, 0).try_cast("bigint").alias("request_time"),
                         F.get(p, 1).try_cast("bigint").alias("slot_id"))


def parse_profiles(lines: DataFrame, line: str = "line", scalars=PROFILE_SCALARS, bags=PROFILE_BAGS) -> DataFrame:
    """Pipe-separated ``name v1 v2 ...`` groups to one wide row per user id.

    Scalars become bigint, bags arrays of their tokens in line order (repeats
    kept).  An absent group is NULL.  Repeated lines collapse to one row; the
    grouping by uid keeps ids unique.
    """
    uid = F.regexp_extract(F.col(line), r"(?:^|\|)uid (\d+)", 1).try_cast("bigint")
    one = lines.select(uid.alias("uid"), F.col(line).alias("_line")).groupBy("uid").agg(F.max("_line").alias("_line"))
    groups = F.transform(F.split(F.col("_line"), r"\|"), lambda g: F.struct(
        F.substring_index(g, " ", 1).alias("name"),
        F.when(F.instr(g, " ") > 0, F.substring(g, F.instr(g, " ") + 1, F.length(g))).otherwise(F.lit("")).alias("rest")))
    staged = one.select("uid", groups.alias("_g"))

    def rest_of(name):
        return F.get(F.filter(F.col("_g"), lambda g: g["name"] == name), 0)["rest"]

    cols = [F.col("uid")]
    cols += [rest_of(s).try_cast("bigint").alias(s) for s in scalars]
    cols += [F.filter(F.split(rest_of(b), " "), lambda t: t != "").alias(b) for b in bags]
    return staged.filter(F.col("uid").isNotNull()).select(*cols)
