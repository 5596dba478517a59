"""Jobs over the exposure market (how many impressions will an ad win tomorrow at a bid?).

Raw auction lines are parsed into queue entries and rolled up to one row per
(ad, log day).  Bid settings are forward-filled over a spine of active days,
each sample is labelled with the next day's wins, and history features are
taken from one row per ad that holds its daily counters.  That row has at most
one entry per log day, so its size is bounded by the calendar, never by the
number of auctions; every per-sample history feature is then a higher-order
function over it instead of a window over the log.
"""

from __future__ import annotations

import datetime
import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.columns import array_stats, date_of_int, day_end_epoch, one_row, repaired_stamp_date
from adlens.functions.hashing import hash_fold
from adlens.operators import encoding, metrics, models, ranking
from adlens.session import new_output_dir
from adlens.sources.logs import parse_auction_bids, parse_auction_log, parse_request_lists, queue_report_metrics
from adlens.sources.sinks import format_fixed, materialize, write_delimited, write_table
from adlens.sources.store import stored_table
from adlens.sources.tables import read_table

log = logging.getLogger(__name__)

AUCTIONS = "auction_log"
REQUEST_LISTS = "request_lists"
CHANGES = "bid_changes"
ADS = "exposure_ads"
REQUESTS = "forecast_requests"

# The day forecasts are made for: the day after the last log day.
TARGET_DAY = "2026-03-23"
RECENT_ADS_FROM = "2026-01-01"
LAGS = 7
SETTINGS = ["conversion_type", "billing_type", "bid"]


# ---------------------------------------------------------------------------
# Parsing and daily counters
# ---------------------------------------------------------------------------

def auction_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue entries of every auction line, stored as a table; lines without a queue are counted and logged.

    The count is an observed metric of the same pass that parses the lines,
    so reporting costs no second scan of the log.
    """
    lines = read_table(spark, data_dir, AUCTIONS)
    report = Observation("auction_queue_report")
    entries = parse_auction_log(lines.observe(report, *queue_report_metrics(lines)))
    path = new_output_dir(spark, "auction_entries")
    stored = materialize(entries, "auction_entries", f"{path}/entries")
    counts = report.get
    log.warning("auction log: %d lines, %d without a usable queue", counts["lines"], counts["lines_without_queue"])
    write_table(spark.createDataFrame([(counts["lines"], counts["lines_without_queue"])],
                                      "lines bigint, lines_without_queue bigint"), f"{path}/report")
    return stored


DUCK_ENTRIES = r"""
  SELECT log_day, TRY_CAST(f[1] AS BIGINT) AS request_id, TRY_CAST(f[2] AS BIGINT) AS request_time,
         TRY_CAST(f[4] AS BIGINT) AS slot_id, CAST(pos - 1 AS INTEGER) AS entry_pos,
         TRY_CAST(string_split(entry, ',')[1] AS BIGINT) AS ad_id,
         TRY_CAST(string_split(entry, ',')[6] AS INTEGER) AS filtered,
         TRY_CAST(string_split(entry, ',')[7] AS INTEGER) AS won
  FROM (
    SELECT log_day, f, unnest(string_split(f[len(f)], ';')) AS entry,
           generate_subscripts(string_split(f[len(f)], ';'), 1) AS pos
    FROM (SELECT log_day, string_split(line, chr(9)) AS f FROM auction_log)
    WHERE len(f) >= 5 AND f[len(f)] <> '')
"""

AUCTION_ENTRIES_SQL = DUCK_ENTRIES


def request_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (ad, request time, slot) pair of the request-list lines."""
    return parse_request_lists(read_table(spark, data_dir, REQUEST_LISTS))


REQUEST_ENTRIES_SQL = r"""
SELECT log_day, TRY_CAST(f[1] AS BIGINT) AS ad_id,
       TRY_CAST(string_split(pair, ',')[1] AS BIGINT) AS request_time,
       TRY_CAST(string_split(pair, ',')[2] AS BIGINT) AS slot_id
FROM (SELECT log_day, f, unnest(string_split(f[len(f)], '|')) AS pair
      FROM (SELECT log_day, string_split(line, chr(9)) AS f FROM request_lists))
"""


def rollup_entries(entries: DataFrame) -> DataFrame:
    """Per (ad, log day) over unfiltered entries: coverage and wins (NULL when no entry carries a won field).

    A partial aggregate on the map side collapses a hot ad to one row per
    task before the shuffle.
    """
    won = F.when(F.col("won").isNull(), F.lit(None)).when(F.col("won") == 1, F.lit(1)).otherwise(F.lit(0))
    return (entries.filter(F.col("filtered") != 1).groupBy("ad_id", "log_day")
            .agg(F.count(F.lit(1)).alias("coverage"), F.sum(won).cast("bigint").alias("wins")))


def _rollup(spark, data_dir) -> DataFrame:
    return rollup_entries(parse_auction_log(read_table(spark, data_dir, AUCTIONS)))


def auction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and wins of every ad on every log day."""
    return _rollup(spark, data_dir)


DUCK_ROLLUP = f"""
  SELECT ad_id, log_day, count(*) AS coverage,
         CAST(sum(CASE WHEN won IS NULL THEN NULL WHEN won = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins
  FROM ({DUCK_ENTRIES}) WHERE filtered <> 1 GROUP BY ad_id, log_day
"""

AUCTION_ROLLUP_SQL = DUCK_ROLLUP


def slot_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (ad, log day): how many unfiltered entries fell in each slot."""
    entries = parse_auction_log(read_table(spark, data_dir, AUCTIONS)).filter(F.col("filtered") != 1)
    per_slot = entries.groupBy("ad_id", "log_day", "slot_id").agg(F.count(F.lit(1)).alias("_n"))
    hist = per_slot.groupBy("ad_id", "log_day").agg(
        F.map_from_entries(F.collect_list(F.struct("slot_id", "_n"))).alias("slots"))
    return hist.select("ad_id", "log_day", "slots", F.size("slots").alias("n_slots"))


SLOT_HISTOGRAM_SQL = f"""
WITH s AS (
  SELECT ad_id, log_day, slot_id, count(*) AS n FROM ({DUCK_ENTRIES}) WHERE filtered <> 1 GROUP BY ALL
)
SELECT ad_id, log_day, map_from_entries(list({{'k': slot_id, 'v': n}})) AS slots, CAST(count(*) AS INTEGER) AS n_slots
FROM s GROUP BY ad_id, log_day
"""


BID_STEP = 100


def bid_steps(entries: DataFrame) -> DataFrame:
    """Per slot and bid step: entries, wins, the share of entries that won, and the share of the slot's wins up to there.

    ``entries`` are queue entries with their bid; filtered ones and those without a won field or a whole-number bid don't
    count.  A slot's window runs over its steps, not over its entries.
    """
    known = entries.where("filtered <> 1 AND won IS NOT NULL AND bid IS NOT NULL")
    step = F.floor(F.col("bid") / BID_STEP) * BID_STEP
    steps = known.groupBy("slot_id", step.alias("bid_from")).agg(F.count("*").alias("entries"), F.count_if(F.col("won") == 1).alias("wins"))
    slot = Window.partitionBy("slot_id")
    upto = slot.orderBy("bid_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("wins").over(slot)
    return steps.select("slot_id", "bid_from", "entries", "wins", (F.col("wins") / F.col("entries")).alias("win_rate"),
                        F.when(total > 0, F.sum("wins").over(upto) / total).alias("win_share"))


def bid_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bids of each size win in each ad slot, and which share of the slot's wins they reach."""
    return bid_steps(parse_auction_log(read_table(spark, data_dir, AUCTIONS), prices=True))


BID_LANDSCAPE_SQL = """
WITH e AS (
  SELECT TRY_CAST(f[4] AS BIGINT) AS slot_id, string_split(unnest(string_split(f[len(f)], ';')), ',') AS p
  FROM (SELECT string_split(line, chr(9)) AS f FROM auction_log) WHERE len(f) >= 5 AND f[len(f)] <> ''
), s AS (
  SELECT slot_id, CAST(floor(TRY_CAST(p[2] AS BIGINT) / 100.0) * 100 AS BIGINT) AS bid_from, count(*) AS entries,
         count_if(TRY_CAST(p[7] AS INTEGER) = 1) AS wins
  FROM e
  WHERE TRY_CAST(p[6] AS INTEGER) <> 1 AND TRY_CAST(p[7] AS INTEGER) IS NOT NULL AND regexp_full_match(p[2], '[+-]?[0-9]+')
  GROUP BY ALL
)
SELECT slot_id, bid_from, entries, wins, wins / entries AS win_rate,
       CASE WHEN sum(wins) OVER (PARTITION BY slot_id) > 0 THEN
         sum(wins) OVER (PARTITION BY slot_id ORDER BY bid_from) / sum(wins) OVER (PARTITION BY slot_id) END AS win_share
FROM s
"""


def least_winning_bids(auctions: DataFrame) -> DataFrame:
    """For each ad of each auction the smallest whole bid that wins it against the other ads' totals.

    An entry's total moves by its click rate per unit of bid, so a bid wins from some amount on.  ``least_bid`` is 0
    where any bid wins (also where no other ad takes part) and NULL where none does; a tie is lost.  Of several
    entries of an ad, the one that wins first counts.  Everything happens inside the auction's row.
    """
    best = F.array_max(F.transform("queue", lambda e: F.struct(e["total"].alias("total"), e["ad_id"].alias("ad_id"))))
    ranked = auctions.withColumn("best", best)
    others = F.filter("queue", lambda e: ~e["ad_id"].eqNullSafe(F.col("best.ad_id")))
    ranked = ranked.withColumn("runner_up", F.array_max(F.transform(others, lambda e: e["total"])))

    def least_bid(entry: Column) -> Column:
        rival = F.when(entry["ad_id"].eqNullSafe(F.col("best.ad_id")), F.col("runner_up")).otherwise(F.col("best.total"))
        gap = rival - entry["total"] + entry["bid"] * entry["pctr"]
        return F.when(gap.isNull() | (gap < 0), F.lit(0).cast("bigint")).when(
            entry["pctr"] > 0, F.call_function("div", gap, entry["pctr"]) + 1)

    bids = ranked.select(F.transform("queue", lambda e: F.struct(e["ad_id"].alias("ad_id"), least_bid(e).alias("least_bid"))).alias("bids"))
    ads = F.array_compact(F.array_distinct(F.transform("bids", lambda b: b["ad_id"])))
    per_ad = F.transform(ads, lambda ad: F.struct(ad.alias("ad_id"), F.array_min(
        F.transform(F.filter("bids", lambda b: b["ad_id"] == ad), lambda b: b["least_bid"])).alias("least_bid")))
    return bids.select(F.inline(per_ad))


def replayed_bids(requests: DataFrame, auctions: DataFrame) -> DataFrame:
    """How many auctions of its ad each request's ``bid`` wins.

    Auctions are counted per ad and least winning bid first.  One running count over an ad's distinct amounts
    then answers all its requests, so no request meets single auctions.
    """
    never = (1 << 63) - 1
    counts = (least_winning_bids(auctions).groupBy("ad_id", F.coalesce("least_bid", F.lit(never)).alias("amount"))
              .agg(F.count("*").alias("n")))
    asked = requests.select("sample_id", "ad_id", "bid")
    counts = counts.join(asked.select("ad_id").distinct(), "ad_id", "left_semi")
    rows = asked.withColumn("amount", F.col("bid")).withColumn("n", F.lit(0).cast("bigint")).unionByName(
        counts.withColumn("sample_id", F.lit(None).cast("bigint")), allowMissingColumns=True).withColumn("asked", F.col("bid").isNotNull())
    ad = Window.partitionBy("ad_id")
    won = rows.withColumn("auctions", F.sum("n").over(ad)).withColumn("wins", F.sum("n").over(ad.orderBy("amount")))
    return won.where("asked").select("sample_id", "ad_id", "bid", "auctions", "wins", F.try_divide("wins", "auctions").alias("win_share"))


def bid_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auctions of the log that each requested bid would have won, so that price can be weighed against exposure."""
    return replayed_bids(read_table(spark, data_dir, REQUESTS), parse_auction_bids(read_table(spark, data_dir, AUCTIONS)))


BID_REPLAY_SQL = """
WITH lines AS (
  SELECT row_number() OVER () AS auction, string_split(line, chr(9)) AS f FROM auction_log
), split AS (
  SELECT auction, string_split(unnest(string_split(f[len(f)], ';')), ',') AS p FROM lines WHERE len(f) >= 5
), e AS (
  SELECT auction, TRY_CAST(p[1] AS BIGINT) AS ad_id, TRY_CAST(p[2] AS DECIMAL(18, 8)) AS bid,
         TRY_CAST(p[3] AS DECIMAL(12, 8)) AS pctr, TRY_CAST(p[5] AS DECIMAL(18, 8)) AS total
  FROM split WHERE TRY_CAST(p[6] AS INTEGER) = 0
), usable AS (SELECT * FROM e WHERE bid >= 0 AND pctr >= 0 AND total >= 0
), replay AS (
  SELECT r.sample_id, o.auction, max(o.total + CAST(r.bid - o.bid AS DECIMAL(20, 8)) * o.pctr) AS own,
         (SELECT max(x.total) FROM usable x WHERE x.auction = o.auction AND x.ad_id IS DISTINCT FROM o.ad_id) AS rival
  FROM forecast_requests r JOIN usable o ON o.ad_id = r.ad_id GROUP BY r.sample_id, o.auction, o.ad_id
), counted AS (
  SELECT sample_id, count(*) AS auctions, count_if(rival IS NULL OR own > rival) AS wins FROM replay GROUP BY sample_id
)
SELECT r.sample_id, r.ad_id, r.bid, coalesce(auctions, 0) AS auctions, coalesce(wins, 0) AS wins, wins / auctions AS win_share
FROM forecast_requests r LEFT JOIN counted USING (sample_id)
"""


def override_counters(auction: DataFrame, requests: DataFrame) -> DataFrame:
    """Daily counters where a request-list record replaces the auction record of the same (ad, day)."""
    req = (requests.groupBy("ad_id", "log_day").agg(F.count(F.lit(1)).alias("coverage"))
           .select("ad_id", "log_day", "coverage", F.lit(None).cast("bigint").alias("wins"),
                   F.lit("request").alias("source")))
    kept = (auction.join(req.select("ad_id", "log_day"), ["ad_id", "log_day"], "left_anti")
            .select("ad_id", "log_day", "coverage", "wins", F.lit("auction").alias("source")))
    return kept.unionByName(req)


def override_by_request_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auction counters with request-list counts taking over whole (ad, day) records."""
    return override_counters(_rollup(spark, data_dir), request_entries(spark, data_dir))


OVERRIDE_BY_REQUEST_LISTS_SQL = f"""
WITH a AS ({DUCK_ROLLUP}),
r AS (SELECT ad_id, log_day, count(*) AS coverage FROM ({REQUEST_ENTRIES_SQL}) GROUP BY ad_id, log_day)
SELECT ad_id, log_day, coverage, wins, 'auction' AS source FROM a
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ad_id = a.ad_id AND r.log_day = a.log_day)
UNION ALL
SELECT ad_id, log_day, coverage, CAST(NULL AS BIGINT), 'request' FROM r
"""


# ---------------------------------------------------------------------------
# Ads table
# ---------------------------------------------------------------------------

def portfolio_sizes(ads: DataFrame) -> DataFrame:
    return ads.groupBy("account_id").agg(F.count_distinct("ad_id").alias("n_ads"),
                                         F.count_distinct("product_id").alias("n_products"))


def portfolio_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ads and distinct products of every advertiser account."""
    return portfolio_sizes(read_table(spark, data_dir, ADS))


PORTFOLIO_SIZE_SQL = """
SELECT account_id, count(DISTINCT ad_id) AS n_ads, count(DISTINCT product_id) AS n_products
FROM exposure_ads GROUP BY account_id
"""


def creation_ranks(ads: DataFrame) -> DataFrame:
    """Average rank of each ad's creation time in its account, and of its product's earliest creation.

    Both ranks are computed over counts per distinct time, so a large account
    costs one window row per distinct creation time.  A missing rank is 1.
    """
    ad_rank = ranking.average_rank(ads.select("ad_id", "account_id", "product_id", "created_at"),
                                   ["account_id"], "created_at", "ad_rank")
    products = (ads.filter(F.col("product_id").isNotNull()).groupBy("account_id", "product_id")
                .agg(F.min("created_at").alias("_first")))
    product_rank = ranking.average_rank(products, ["account_id"], "_first", "product_rank")
    out = ad_rank.join(product_rank.select("account_id", "product_id", "product_rank"),
                       ["account_id", "product_id"], "left")
    return out.select("ad_id", F.coalesce("ad_rank", F.lit(1.0)).alias("ad_rank"),
                      F.coalesce("product_rank", F.lit(1.0)).alias("product_rank"))


def creation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-time rank of every ad and of its product within the advertiser account."""
    return creation_ranks(read_table(spark, data_dir, ADS))


CREATION_RANK_SQL = """
WITH p AS (
  SELECT account_id, product_id, min(created_at) AS first FROM exposure_ads
  WHERE product_id IS NOT NULL GROUP BY ALL
), pr AS (
  SELECT account_id, product_id,
         CASE WHEN account_id IS NOT NULL AND first IS NOT NULL
              THEN rank() OVER (PARTITION BY account_id ORDER BY first)
                   + (count(*) OVER (PARTITION BY account_id, first) - 1) / 2.0 END AS product_rank
  FROM p
), ar AS (
  SELECT ad_id, account_id, product_id,
         CASE WHEN account_id IS NOT NULL AND created_at IS NOT NULL
              THEN rank() OVER (PARTITION BY account_id ORDER BY created_at)
                   + (count(*) OVER (PARTITION BY account_id, created_at) - 1) / 2.0 END AS ad_rank
  FROM exposure_ads
)
SELECT ar.ad_id, coalesce(ar.ad_rank, 1.0) AS ad_rank, coalesce(pr.product_rank, 1.0) AS product_rank
FROM ar LEFT JOIN pr ON pr.account_id = ar.account_id AND pr.product_id = ar.product_id
"""


def creative_ages(requests: DataFrame, ads: DataFrame, cutoff_day: str = TARGET_DAY) -> DataFrame:
    """Age in whole days and weeks of each requested ad at max(creation, cutoff); unknown creation gives NULL."""
    cutoff = F.unix_date(F.lit(cutoff_day).cast("date")).cast("bigint") * 86400
    created = F.when(F.col("created_at") != 0, F.col("created_at"))
    joined = requests.select("sample_id", "ad_id").join(ads.select("ad_id", "created_at"), "ad_id", "left")
    age_days = F.floor((F.greatest(created, cutoff) - created) / 86400)
    return joined.select("sample_id", age_days.alias("age_days"), F.floor(age_days / 7).alias("age_weeks"))


def creative_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of every requested ad when the forecast is made."""
    return creative_ages(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ADS))


CREATIVE_AGE_SQL = f"""
WITH j AS (
  SELECT r.sample_id, CASE WHEN a.created_at <> 0 THEN a.created_at END AS created,
         epoch(DATE '{TARGET_DAY}')::BIGINT AS cutoff
  FROM forecast_requests r LEFT JOIN exposure_ads a ON a.ad_id = r.ad_id
)
SELECT sample_id, CAST(floor((greatest(created, cutoff) - created) / 86400) AS BIGINT) AS age_days,
       CAST(floor(floor((greatest(created, cutoff) - created) / 86400) / 7) AS BIGINT) AS age_weeks
FROM j
"""


# ---------------------------------------------------------------------------
# Bid settings and samples
# ---------------------------------------------------------------------------

def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and end-of-day epoch of every bid change stamp (day 00 and February overflow repaired)."""
    changes = read_table(spark, data_dir, CHANGES)
    day = repaired_stamp_date("changed_at")
    return changes.select("ad_id", "changed_at", day.alias("change_day"), day_end_epoch(day).alias("day_end"))


DUCK_CHANGE_DAY = """TRY_STRPTIME(printf('%04d-%02d-%02d',
    TRY_CAST(substr(changed_at, 1, 4) AS INTEGER), TRY_CAST(substr(changed_at, 5, 2) AS INTEGER),
    CASE WHEN TRY_CAST(substr(changed_at, 5, 2) AS INTEGER) = 2 AND TRY_CAST(substr(changed_at, 7, 2) AS INTEGER) > 28
         THEN 28
         WHEN TRY_CAST(substr(changed_at, 7, 2) AS INTEGER) = 0 THEN 1
         ELSE TRY_CAST(substr(changed_at, 7, 2) AS INTEGER) END), '%Y-%m-%d')::DATE"""

REPAIR_DATES_SQL = f"""
SELECT ad_id, changed_at, {DUCK_CHANGE_DAY} AS change_day,
       CAST(epoch({DUCK_CHANGE_DAY}) AS BIGINT) + 86399 AS day_end
FROM bid_changes
"""


def daily_counters(rollup: DataFrame) -> DataFrame:
    """The rollup with the log day as a date (rows whose day is no date are dropped)."""
    return (rollup.withColumn("day", date_of_int("log_day")).filter(F.col("day").isNotNull())
            .select("ad_id", "day", "coverage", "wins"))


def log_day_bounds(lines: DataFrame) -> DataFrame:
    """One row: the first and last log day of the auction log, as dates."""
    return lines.agg(F.min("log_day").alias("_first"), F.max("log_day").alias("_last")).select(
        date_of_int("_first").alias("first_day"), date_of_int("_last").alias("last_day"))


def settings_as_of(changes: DataFrame, daily: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each ad's conversion type, billing type and bid as of every change and every active day.

    The spine adds (ad, d - 1) for each log day d after the first on which an ad
    with change records has unfiltered entries.  Per ad, rows are ordered by day
    with spine rows after that day's changes, every setting takes its last
    non-NULL value so far, rows before the first bid are dropped and repeated
    states removed.  The per-ad window holds the ad's changes plus at most one
    row per log day.
    """
    ch = changes.select("ad_id", repaired_stamp_date("changed_at").alias("day"), F.lit(0).alias("_spine"),
                        "changed_at", *SETTINGS).filter(F.col("day").isNotNull())
    with_changes = changes.select("ad_id").distinct()
    first_day = one_row(bounds)["first_day"]
    spine = (daily.select("ad_id", "day").filter(F.col("day") > first_day)
             .join(with_changes, "ad_id", "left_semi")
             .select("ad_id", F.date_sub("day", 1).alias("day"), F.lit(1).alias("_spine"),
                     F.lit(None).cast("string").alias("changed_at"),
                     *[F.lit(None).cast("bigint").alias(c) for c in SETTINGS]))
    rows = ch.unionByName(spine)
    w = _running("ad_id", ["day", "_spine", "changed_at", *SETTINGS])
    filled = rows.select("ad_id", "day", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in SETTINGS])
    return filled.filter(F.col("bid").isNotNull()).distinct()


def _running(key: str, order: list[str]):
    """Rows of ``key`` from the first up to the current one, ordered with NULLs first."""
    return (Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


class ExposureInputs:
    """The shared derivations of one run: daily counters, log-day bounds and bid-setting samples.

    With ``stored``, the daily counters come from the table store, so that jobs with many steps parse the log once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, stored: bool = False):
        lines = read_table(spark, data_dir, AUCTIONS)
        self.rollup = rollup_entries(parse_auction_log(lines))
        if stored:
            self.rollup = stored_table(self.rollup, "auction_rollup")
        self.daily = daily_counters(self.rollup)
        self.bounds = log_day_bounds(lines)
        self.changes = read_table(spark, data_dir, CHANGES)
        self.samples = settings_as_of(self.changes, self.daily, self.bounds)

    def history(self) -> DataFrame:
        return ad_history(self.daily)


def bid_settings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid settings of every ad on every day it changed or was active."""
    return ExposureInputs(spark, data_dir).samples


DUCK_DAILY = f"""
  SELECT ad_id, strptime(CAST(log_day AS VARCHAR), '%Y%m%d')::DATE AS day, coverage, wins FROM ({DUCK_ROLLUP})
"""

DUCK_BOUNDS = """
  SELECT strptime(CAST(min(log_day) AS VARCHAR), '%Y%m%d')::DATE AS first_day,
         strptime(CAST(max(log_day) AS VARCHAR), '%Y%m%d')::DATE AS last_day FROM auction_log
"""

DUCK_SETTINGS = f"""
  WITH ch AS (
    SELECT ad_id, {DUCK_CHANGE_DAY} AS day, 0 AS spine, changed_at, conversion_type, billing_type, bid
    FROM bid_changes
  ), spine AS (
    SELECT ad_id, day - 1 AS day, 1 AS spine, CAST(NULL AS VARCHAR) AS changed_at,
           CAST(NULL AS BIGINT) AS conversion_type, CAST(NULL AS BIGINT) AS billing_type, CAST(NULL AS BIGINT) AS bid
    FROM ({DUCK_DAILY}) d
    WHERE day > (SELECT first_day FROM ({DUCK_BOUNDS})) AND ad_id IN (SELECT ad_id FROM bid_changes)
  ), u AS (SELECT * FROM ch WHERE day IS NOT NULL UNION ALL SELECT * FROM spine),
  f AS (
    SELECT ad_id, day,
           last_value(conversion_type IGNORE NULLS) OVER w AS conversion_type,
           last_value(billing_type IGNORE NULLS) OVER w AS billing_type,
           last_value(bid IGNORE NULLS) OVER w AS bid
    FROM u
    WINDOW w AS (PARTITION BY ad_id ORDER BY day NULLS FIRST, spine NULLS FIRST, changed_at NULLS FIRST,
                 conversion_type NULLS FIRST, billing_type NULLS FIRST, bid NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  )
  SELECT DISTINCT ad_id, day, conversion_type, billing_type, bid FROM f WHERE bid IS NOT NULL
"""

BID_SETTINGS_AS_OF_SQL = DUCK_SETTINGS


def label_next_day(samples: DataFrame, daily: DataFrame) -> DataFrame:
    """Wins of the sample's ad on the next day (0 without a rollup row); samples whose next day
    is not a log day with won fields are dropped.

    The set of such days is one row per calendar day, so it is broadcast.
    """
    won_days = daily.filter(F.col("wins").isNotNull()).select(F.col("day").alias("_next")).distinct()
    nxt = samples.withColumn("_next", F.date_add("day", 1)).join(F.broadcast(won_days), "_next", "left_semi")
    wins = daily.select("ad_id", F.col("day").alias("_next"), F.col("wins").alias("_w"))
    return (nxt.join(wins, ["ad_id", "_next"], "left")
            .select("ad_id", "day", *SETTINGS, F.coalesce("_w", F.lit(0)).cast("bigint").alias("label")))


def next_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bid setting sample labelled with its ad's wins on the following day."""
    inp = ExposureInputs(spark, data_dir)
    return label_next_day(inp.samples, inp.daily)


DUCK_LABELS = f"""
  WITH d AS ({DUCK_DAILY}), s AS ({DUCK_SETTINGS})
  SELECT s.ad_id, s.day, s.conversion_type, s.billing_type, s.bid, CAST(coalesce(d.wins, 0) AS BIGINT) AS label
  FROM s LEFT JOIN d ON d.ad_id = s.ad_id AND d.day = s.day + 1
  WHERE s.day + 1 IN (SELECT day FROM d WHERE wins IS NOT NULL)
"""

NEXT_DAY_LABEL_SQL = DUCK_LABELS


# ---------------------------------------------------------------------------
# History features
# ---------------------------------------------------------------------------

def ad_history(daily: DataFrame) -> DataFrame:
    """One row per ad: ``hist``, its daily (day, coverage, wins) entries sorted by day.

    The array has at most one entry per log day of the input.
    """
    return daily.groupBy("ad_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "coverage", "wins"))).alias("hist"))


def _on_day(hist, day, field: str):
    return F.get(F.filter(hist, lambda e: e["day"] == day), 0)[field]


def _has_day(hist, day):
    return F.exists(hist, lambda e: e["day"] == day)


def coverage_of_samples(samples: DataFrame, history: DataFrame, bounds: DataFrame) -> DataFrame:
    """Coverage of each sample's ad on min(day, last log day) and min(day + 1, last log day); 0 when missing."""
    last_day = one_row(bounds)["last_day"]
    s = (samples.join(history, "ad_id", "left")
         .withColumn("_today", F.least(F.col("day"), last_day))
         .withColumn("_tomorrow", F.least(F.date_add("day", 1), last_day)))
    hist = F.coalesce(F.col("hist"), F.array())
    today, tomorrow = F.col("_today"), F.col("_tomorrow")
    cover_today = F.coalesce(_on_day(hist, today, "coverage"), F.lit(0)).cast("bigint")
    cover_tomorrow = F.coalesce(_on_day(hist, tomorrow, "coverage"), F.lit(0)).cast("bigint")
    return s.select("ad_id", "day", "bid", cover_today.alias("cover_today"),
                    cover_tomorrow.alias("cover_tomorrow"), (cover_tomorrow - cover_today).alias("cover_change"))


def coverage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's and tomorrow's coverage of every sample's ad, capped at the last log day."""
    inp = ExposureInputs(spark, data_dir)
    return coverage_of_samples(inp.samples, inp.history(), inp.bounds)


DUCK_COVERAGE = f"""
  WITH d AS ({DUCK_DAILY}), s AS ({DUCK_SETTINGS}), b AS ({DUCK_BOUNDS})
  SELECT s.ad_id, s.day, s.bid, coalesce(t.coverage, 0) AS cover_today, coalesce(n.coverage, 0) AS cover_tomorrow,
         coalesce(n.coverage, 0) - coalesce(t.coverage, 0) AS cover_change
  FROM s CROSS JOIN b
  LEFT JOIN d t ON t.ad_id = s.ad_id AND t.day = least(s.day, b.last_day)
  LEFT JOIN d n ON n.ad_id = s.ad_id AND n.day = least(s.day + 1, b.last_day)
"""

COVERAGE_LOOKUP_SQL = DUCK_COVERAGE


def lag_features(days: DataFrame, history: DataFrame, n: int = LAGS) -> DataFrame:
    """Wins on each of the ``n`` days before each (ad, day) and their statistics.

    ``lag{k+1}`` holds the wins of day - k: NULL when the ad has no counters
    that day.  lag statistics skip NULLs; the differences (older minus newer)
    use zero-filled lags.
    """
    s = days.join(history, "ad_id", "left")
    hist = F.coalesce(F.col("hist"), F.array())
    lags = [_on_day(hist, F.date_sub("day", k), "wins").cast("bigint").alias(f"lag{k + 1}") for k in range(1, n + 1)]
    staged = s.select("ad_id", "day", *lags)
    names = [f"lag{k + 1}" for k in range(1, n + 1)]
    stats = array_stats(F.array_compact(F.array(*[F.col(c).cast("double") for c in names])))
    zero = [F.coalesce(F.col(c), F.lit(0)) for c in names]
    diffs = array_stats(F.array(*[(zero[i + 1] - zero[i]).cast("double") for i in range(n - 1)]))
    return staged.select(
        "ad_id", "day", *names,
        stats["mean"].alias("lag_mean"), stats["sum"].cast("bigint").alias("lag_sum"),
        stats["std_samp"].alias("lag_std"), stats["count"].alias("lag_count"),
        stats["min"].cast("bigint").alias("lag_min"), stats["max"].cast("bigint").alias("lag_max"),
        diffs["mean"].alias("diff_mean"), diffs["sum"].cast("bigint").alias("diff_sum"),
        diffs["std_samp"].alias("diff_std"))


def _sample_days(samples: DataFrame) -> DataFrame:
    return samples.select("ad_id", "day").distinct()


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins on the seven days before every sample day, with their statistics and differences."""
    inp = ExposureInputs(spark, data_dir)
    return lag_features(_sample_days(inp.samples), inp.history())


CALENDAR_LAGS_SQL = f"""
WITH d AS ({DUCK_DAILY}), s AS (SELECT DISTINCT ad_id, day FROM ({DUCK_SETTINGS})),
l AS (
  SELECT s.ad_id, s.day, k, d.wins FROM s CROSS JOIN range(1, 8) t(k)
  LEFT JOIN d ON d.ad_id = s.ad_id AND d.day = s.day - CAST(k AS INTEGER)
), p AS (
  SELECT ad_id, day, {", ".join(f"max(CASE WHEN k = {k} THEN wins END) AS lag{k + 1}" for k in range(1, 8))},
         avg(wins) AS lag_mean, CAST(sum(wins) AS BIGINT) AS lag_sum, stddev_samp(wins) AS lag_std,
         CAST(count(wins) AS INTEGER) AS lag_count, min(wins) AS lag_min, max(wins) AS lag_max
  FROM l GROUP BY ad_id, day
), z AS (
  SELECT *, [{", ".join(f"coalesce(lag{k + 1}, 0) - coalesce(lag{k}, 0)" for k in range(2, 8))}] AS diffs FROM p
)
SELECT ad_id, day, {", ".join(f"lag{k}" for k in range(2, 9))}, lag_mean, lag_sum, lag_std, lag_count, lag_min, lag_max,
       list_avg(diffs) AS diff_mean, CAST(list_sum(diffs) AS BIGINT) AS diff_sum,
       list_aggregate(diffs, 'stddev_samp') AS diff_std
FROM z
"""


def expanding_mean(days: DataFrame, history: DataFrame) -> DataFrame:
    """Mean wins over the ad's earlier log days with at least one win; 0 when there is none."""
    s = days.join(history, "ad_id", "left")
    before = F.filter(F.coalesce(F.col("hist"), F.array()), lambda e: (e["day"] < F.col("day")) & (e["wins"] > 0))
    stats = array_stats(F.transform(before, lambda e: e["wins"].cast("double")))
    return s.select("ad_id", "day", F.coalesce(stats["mean"], F.lit(0.0)).alias("mean_wins"))


def expanding_win_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wins over the winning days before every sample day."""
    inp = ExposureInputs(spark, data_dir)
    return expanding_mean(_sample_days(inp.samples), inp.history())


EXPANDING_WIN_MEAN_SQL = f"""
WITH d AS ({DUCK_DAILY}), s AS (SELECT DISTINCT ad_id, day FROM ({DUCK_SETTINGS}))
SELECT s.ad_id, s.day, coalesce(avg(d.wins), 0) AS mean_wins
FROM s LEFT JOIN d ON d.ad_id = s.ad_id AND d.day < s.day AND d.wins > 0
GROUP BY s.ad_id, s.day
"""


def win_rates(days: DataFrame, history: DataFrame, impute: bool = True) -> DataFrame:
    """Mean, sum, population std, max and min of the ad's daily wins / coverage before each day.

    Only days with known wins count.  A row without such days has NULL
    statistics, except ``rate_mean`` which takes the mean of ``rate_mean`` over
    the rows that have one (a single global aggregate, evaluated once as a scalar subquery).
    """
    s = days.join(history, "ad_id", "left")
    before = F.filter(F.coalesce(F.col("hist"), F.array()), lambda e: (e["day"] < F.col("day")) & e["wins"].isNotNull())
    stats = array_stats(F.transform(before, lambda e: e["wins"] / e["coverage"]))
    rates = s.select("ad_id", "day", stats["mean"].alias("rate_mean"), stats["sum"].alias("rate_sum"),
                     stats["std_pop"].alias("rate_std"), stats["max"].alias("rate_max"),
                     stats["min"].alias("rate_min"))
    if not impute:
        return rates
    fill = one_row(rates.agg(F.avg("rate_mean").alias("m")))["m"]
    return rates.withColumn("rate_mean", F.coalesce(F.col("rate_mean"), fill))


def win_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every sample ad's daily win rate before the sample day."""
    inp = ExposureInputs(spark, data_dir)
    return win_rates(_sample_days(inp.samples), inp.history())


DUCK_WIN_RATES = f"""
  WITH d AS ({DUCK_DAILY}), s AS (SELECT DISTINCT ad_id, day FROM ({DUCK_SETTINGS})),
  r AS (
    SELECT s.ad_id, s.day, avg(d.wins / d.coverage) AS rate_mean, sum(d.wins / d.coverage) AS rate_sum,
           stddev_pop(d.wins / d.coverage) AS rate_std, max(d.wins / d.coverage) AS rate_max,
           min(d.wins / d.coverage) AS rate_min
    FROM s LEFT JOIN d ON d.ad_id = s.ad_id AND d.day < s.day AND d.wins IS NOT NULL
    GROUP BY s.ad_id, s.day
  )
  SELECT ad_id, day, coalesce(rate_mean, avg(rate_mean) OVER ()) AS rate_mean, rate_sum, rate_std, rate_max, rate_min
  FROM r
"""

WIN_RATE_HISTORY_SQL = DUCK_WIN_RATES


def exposure_estimates(samples: DataFrame, history: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rule estimates: coverage x mean win rate today and tomorrow, and tomorrow corrected by today's residual."""
    cover = coverage_of_samples(samples, history, bounds)
    rates = win_rates(_sample_days(samples), history).select("ad_id", "day", "rate_mean")
    yesterday = (_sample_days(samples).join(history, "ad_id", "left")
                 .select("ad_id", "day", F.coalesce(_on_day(F.coalesce(F.col("hist"), F.array()),
                                                            F.date_sub("day", 1), "wins"), F.lit(0)).alias("_prev")))
    per_day = rates.join(yesterday, ["ad_id", "day"])
    j = cover.join(per_day, ["ad_id", "day"], "left")
    est_today = F.col("cover_today") * F.col("rate_mean")
    est_tomorrow = F.col("cover_tomorrow") * F.col("rate_mean")
    residual = est_today - F.col("_prev")
    return j.select("ad_id", "day", "bid", est_today.alias("est_today"), est_tomorrow.alias("est_tomorrow"),
                    residual.alias("residual"), (est_tomorrow + residual).alias("adjusted"))


def expected_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule estimate of every sample's wins from coverage and historical win rate."""
    inp = ExposureInputs(spark, data_dir)
    return exposure_estimates(inp.samples, inp.history(), inp.bounds)


EXPECTED_EXPOSURE_SQL = f"""
WITH c AS ({DUCK_COVERAGE}), r AS ({DUCK_WIN_RATES}), d AS ({DUCK_DAILY})
SELECT c.ad_id, c.day, c.bid, c.cover_today * r.rate_mean AS est_today, c.cover_tomorrow * r.rate_mean AS est_tomorrow,
       c.cover_today * r.rate_mean - coalesce(d.wins, 0) AS residual,
       c.cover_tomorrow * r.rate_mean + c.cover_today * r.rate_mean - coalesce(d.wins, 0) AS adjusted
FROM c JOIN r ON r.ad_id = c.ad_id AND r.day = c.day
LEFT JOIN d ON d.ad_id = c.ad_id AND d.day = c.day - 1
"""


def smape_of_labels(labelled: DataFrame, history: DataFrame) -> DataFrame:
    """SMAPE of forecasting the next day's wins by the sample day's own wins (0 when unknown)."""
    j = labelled.join(history, "ad_id", "left")
    p = F.coalesce(_on_day(F.coalesce(F.col("hist"), F.array()), F.col("day"), "wins"), F.lit(0))
    return metrics.smape(j.select(F.col("label").alias("y"), p.alias("p")), "y", "p")


def smape_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMAPE and score of the 'same as today' forecast against next-day wins."""
    inp = ExposureInputs(spark, data_dir)
    return smape_of_labels(label_next_day(inp.samples, inp.daily), inp.history())


SMAPE_SCORE_SQL = f"""
WITH l AS ({DUCK_LABELS}), d AS ({DUCK_DAILY}),
t AS (
  SELECT CAST(l.label AS DOUBLE) AS y, CAST(coalesce(d.wins, 0) AS DOUBLE) AS p
  FROM l LEFT JOIN d ON d.ad_id = l.ad_id AND d.day = l.day
)
SELECT avg(CASE WHEN y = 0 AND p = 0 THEN 0 ELSE abs(y - p) / ((y + p) / 2) END) AS smape,
       1 - avg(CASE WHEN y = 0 AND p = 0 THEN 0 ELSE abs(y - p) / ((y + p) / 2) END) / 2 AS score,
       count(*) AS n
FROM t
"""


# ---------------------------------------------------------------------------
# Forecast requests and post-processing
# ---------------------------------------------------------------------------

def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of requested bids per billing type."""
    req = read_table(spark, data_dir, REQUESTS)
    q = F.percentile("bid", [0.25, 0.5, 0.75])
    agg = req.groupBy("billing_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("bid").alias("mean"), F.stddev_samp("bid").alias("std"),
        F.min("bid").alias("min"), q.alias("_q"), F.max("bid").alias("max"))
    return agg.select("billing_type", "n", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


SCORE_SUMMARY_SQL = """
SELECT billing_type, count(*) AS n, avg(bid) AS mean, stddev_samp(bid) AS std, min(bid) AS min,
       quantile_cont(bid, 0.25) AS q25, quantile_cont(bid, 0.5) AS median, quantile_cont(bid, 0.75) AS q75,
       max(bid) AS max
FROM forecast_requests GROUP BY billing_type
"""


def stand_in_forecast(requests: DataFrame) -> DataFrame:
    """A deterministic placeholder forecast per request, ``(sample_id mod 1000) / 100``, for the
    post-processing jobs when no model scores are supplied."""
    return requests.withColumn("forecast", (F.col("sample_id") % 1000) / 100.0)


def rearrange_by_bid(scored: DataFrame, key: str = "ad_id", bid: str = "bid", score: str = "forecast",
                     row_id: str = "sample_id") -> DataFrame:
    """Per ad, the k-th lowest bid receives the k-th lowest forecast (a permutation, not a fit)."""
    out = ranking.kth_value_exchange(scored, [key], [bid, score, row_id], score, [score, row_id], "_sorted")
    return out.withColumn(score, F.col("_sorted")).drop("_sorted")


def monotone_rearrange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in forecasts rearranged so that they never fall as an ad's bid rises."""
    req = stand_in_forecast(read_table(spark, data_dir, REQUESTS).select("sample_id", "ad_id", "bid"))
    return rearrange_by_bid(req).select("sample_id", "ad_id", "bid", "forecast")


DUCK_STAND_IN = "SELECT sample_id, ad_id, bid, (sample_id % 1000) / 100.0 AS f FROM forecast_requests"


def _duck_rearranged(source: str) -> str:
    return f"""
  WITH r AS ({source}),
  a AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY bid, f, sample_id) AS k FROM r),
  b AS (SELECT ad_id, f AS forecast, row_number() OVER (PARTITION BY ad_id ORDER BY f, sample_id) AS k FROM r)
  SELECT a.sample_id, a.ad_id, a.bid, b.forecast FROM a JOIN b ON b.ad_id = a.ad_id AND b.k = a.k
"""


MONOTONE_REARRANGE_SQL = _duck_rearranged(DUCK_STAND_IN)


def adjust_values(scored: DataFrame, score: str = "forecast", bid: str = "bid") -> DataFrame:
    """Forecast post-processing rules, in order: values in (1, 2.7) become 0.95; values above 4 within
    0.2 below the next integer become that integer; add sqrt(bid) / 800; round half to even to 4 places."""
    f = F.col(score)
    f = F.when((f > 1) & (f < 2.7), F.lit(0.95)).otherwise(f)
    f = F.when((f > 4) & (F.ceil(f) - f <= 0.2), F.ceil(f).cast("double")).otherwise(f)
    f = F.bround(f + F.sqrt(F.col(bid)) / 800, 4)
    return scored.withColumn(score, f)


def adjusted_forecasts(requests: DataFrame) -> DataFrame:
    return rearrange_by_bid(adjust_values(stand_in_forecast(requests.select("sample_id", "ad_id", "bid"))))


def adjust_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in forecasts after the rounding and bid rules, rearranged by bid."""
    return adjusted_forecasts(read_table(spark, data_dir, REQUESTS)).select("sample_id", "forecast")


DUCK_ADJUSTED = _duck_rearranged("""
  SELECT sample_id, ad_id, bid,
         round_even(CASE WHEN g > 4 AND ceil(g) - g <= 0.2 THEN ceil(g) ELSE g END + sqrt(bid) / 800, 4) AS f
  FROM (SELECT sample_id, ad_id, bid,
               CASE WHEN f > 1 AND f < 2.7 THEN 0.95 ELSE f END AS g
        FROM (SELECT sample_id, ad_id, bid, (sample_id % 1000) / 100.0 AS f FROM forecast_requests))
""")

ADJUST_FORECAST_SQL = f"SELECT sample_id, forecast FROM ({DUCK_ADJUSTED})"


def forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The submission file: ``sample_id,forecast`` with 4 decimals, one CSV file without header,
    ordered by sample id.  Returns the file as read back."""
    final = adjusted_forecasts(read_table(spark, data_dir, REQUESTS))
    text = final.select("sample_id", format_fixed("forecast", 4).alias("forecast_text"))
    path = new_output_dir(spark, "forecast_submission")
    write_delimited(text, path, sep=",", header=False, single_file=True, order_by=["sample_id"])
    return (spark.read.schema("sample_id bigint, forecast_text string").option("sep", ",").csv(path)
            .orderBy("sample_id"))


FORECAST_SUBMISSION_SQL = f"""
SELECT sample_id, printf('%.4f', forecast) AS forecast_text FROM ({DUCK_ADJUSTED}) ORDER BY sample_id
"""


# ---------------------------------------------------------------------------
# Next-day exposure model
# ---------------------------------------------------------------------------

EXPOSURE_FEATURES = [*SETTINGS, *[f"lag{k}" for k in range(2, LAGS + 2)], "lag_mean", "lag_sum", "lag_std",
                     "lag_count", "lag_min", "lag_max", "diff_mean", "diff_sum", "diff_std", "rate_mean", "rate_sum",
                     "rate_std", "rate_max", "rate_min", "cover_today", "cover_tomorrow", "cover_change"]
AD_FEATURES = ["ad_rank", "product_rank", "n_ads", "n_products", "ad_age"]
SEEDS = list(range(10))
FITS_AT_ONCE = 4


def day_features(days: DataFrame, history: DataFrame, bounds: DataFrame, impute: bool = True) -> DataFrame:
    """Per distinct (ad, day): calendar lags, win-rate history (see ``win_rates``), coverage and the day's own wins."""
    cover = coverage_of_samples(days.withColumn("bid", F.lit(None).cast("bigint")), history, bounds).drop("bid")
    today = (days.join(history, "ad_id", "left")
             .select("ad_id", "day", F.coalesce(_on_day(F.coalesce(F.col("hist"), F.array()), F.col("day"), "wins"),
                                                F.lit(0)).alias("wins_today")))
    return (lag_features(days, history).join(win_rates(days, history, impute), ["ad_id", "day"])
            .join(cover, ["ad_id", "day"]).join(today, ["ad_id", "day"]))


def exposure_model_rows(inp: ExposureInputs) -> DataFrame:
    """Labelled samples with calendar lags, win-rate history, coverage and the sample day's own wins."""
    labelled = label_next_day(inp.samples, inp.daily)
    days = _sample_days(inp.samples)
    history = ad_history(inp.daily)
    return labelled.join(day_features(days, history, inp.bounds), ["ad_id", "day"], "left")


@dataclass(frozen=True)
class ExposureEnsemble:
    """Fitted regressors of ln(1 + wins) and the names of their features."""
    models: dict
    features: list[str]

    def forecast(self, rows: DataFrame) -> DataFrame:
        """The rows with ``forecast``, the mean over the models of max(0, exp(prediction) - 1)."""
        scored = models.score_with(self.models, models.assemble(rows, self.features), prob=False)
        wins = [F.greatest(F.expm1(f"p_{name}"), F.lit(0.0)) for name in self.models]
        return scored.withColumn("forecast", models.mean_of_columns(wins)).drop(*[f"p_{name}" for name in self.models], "features")

    def save(self, spark: SparkSession, path: str) -> None:
        for name, model in self.models.items():
            model.write().save(f"{path}/model_seed{name}")
        write_table(spark.createDataFrame([(self.features,)], "features array<string>"), f"{path}/ensemble")


def fit_exposure_models(train: DataFrame, seeds: list[int] = SEEDS, max_iter: int = 15,
                        features: list[str] = EXPOSURE_FEATURES) -> ExposureEnsemble:
    """One boosted regressor of ln(1 + label) per seed, each on its own row subsample per tree; a few fits run at once."""
    feats = models.assemble(train, features).withColumn("_target", F.log1p(F.col("label").cast("double")))
    fitted = models.fit_seed_models(feats, seeds, lambda s: models.boosted_regressor("_target", max_iter=max_iter, step=0.2, seed=s),
                                    parallelism=FITS_AT_ONCE)
    return ExposureEnsemble(fitted, features)


def forecast_errors(rows: DataFrame, forecasts: list[str], by: list[str] = ()) -> DataFrame:
    """``n``, and for each forecast column its SMAPE and the root of the mean squared error of ln(1 + wins), against ``label``."""
    y = F.col("label").cast("double")
    columns = [F.avg(metrics.smape_term(y, F.col(f).cast("double"))).alias(f"smape_{f}") for f in forecasts]
    columns += [F.sqrt(F.avg(F.pow(F.log1p(f) - F.log1p(y), 2))).alias(f"log_rmse_{f}") for f in forecasts]
    return rows.groupBy(*by).agg(F.count("*").alias("n"), *columns)


def fit_exposure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day wins of every labelled bid-setting sample from a ten-seed boosted ensemble on log scale.

    The samples of the last labelled day take no part in the fit.  The errors on that day, beside those of
    forecasting the day's own wins again, are logged and written with the fitted models under the shared folder.
    """
    base = new_output_dir(spark, "exposure_model")
    rows = stored_table(exposure_model_rows(ExposureInputs(spark, data_dir)), "exposure_samples")
    last_day = rows.agg(F.max("day")).scalar()
    fitted = fit_exposure_models(materialize(rows.where(F.col("day") < last_day), "exposure_model", f"{base}/training"))
    fitted.save(spark, base)
    scored = materialize(fitted.forecast(rows).select("ad_id", "day", "bid", "label", "wins_today", "forecast"), "exposure_model", f"{base}/scores")
    errors = materialize(forecast_errors(scored.where(F.col("day") == last_day), ["forecast", "wins_today"]), "exposure_model", f"{base}/errors")
    log.warning("exposure model on the last labelled day: %s", errors.first())
    return scored.select("ad_id", "day", "bid", "forecast")


EARLIER_LOG_DAYS = 7
BACKTEST_SEEDS = [0, 1, 2]


def backtest_rows(inp: ExposureInputs) -> DataFrame:
    """Labelled samples with their ``target_day``, the model's features and two plain forecasts.

    ``last`` is what the ad won on the sample's day, and ``rule`` its mean share of won auctions up to that day times its
    coverage on the target day.  Of the target day itself only the coverage is used.
    """
    labelled, history = label_next_day(inp.samples, inp.daily), inp.history()
    days = _sample_days(inp.samples)
    seen = F.filter(F.coalesce(F.col("hist"), F.array()), lambda e: (e["day"] <= F.col("day")) & e["wins"].isNotNull())
    rates = days.join(history, "ad_id", "left").select("ad_id", "day", array_stats(F.transform(seen, lambda e: e["wins"] / e["coverage"]))["mean"].alias("_rate"))
    rows = labelled.join(day_features(days, history, inp.bounds, impute=False), ["ad_id", "day"]).join(rates, ["ad_id", "day"])
    return rows.withColumn("target_day", F.date_add("day", 1)).withColumn("last", F.col("wins_today")).withColumn(
        "rule", F.coalesce(F.col("_rate") * F.col("cover_tomorrow"), F.lit(0.0))).drop("_rate")


def replayed_forecasts(rows: DataFrame, first_day: datetime.date) -> DataFrame:
    """The rows of every target day with enough log days before it, and ``model``: the forecast of regressors fitted
    on the samples of earlier target days only."""
    least = first_day + datetime.timedelta(days=EARLIER_LOG_DAYS)
    targets = [r.target_day for r in rows.where(F.col("target_day") >= F.lit(least)).select("target_day").distinct().orderBy("target_day").collect()]
    result = rows.where("false").withColumn("model", F.lit(0.0))
    for day in targets:
        earlier = rows.where(F.col("target_day") < F.lit(day))
        if earlier.isEmpty():
            continue
        fitted = fit_exposure_models(earlier, BACKTEST_SEEDS)
        result = result.unionByName(fitted.forecast(rows.where(F.col("target_day") == F.lit(day))).withColumnRenamed("forecast", "model"))
    return result


def exposure_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the exposure model, the history rule and yesterday's wins, replayed for past target days."""
    inp = ExposureInputs(spark, data_dir, stored=True)
    rows = stored_table(backtest_rows(inp), "exposure_backtest")
    first_day = inp.bounds.first().first_day
    return forecast_errors(replayed_forecasts(rows, first_day), ["last", "rule", "model"], ["target_day"])


def with_ad_features(rows: DataFrame, ads: DataFrame) -> DataFrame:
    """Adds each ad's creation ranks, the size of its account's portfolio and its age in days on the row's day."""
    ads = ads.dropDuplicates(["ad_id"])
    created = F.when(F.col("created_at") != 0, F.floor(F.col("created_at") / 86400)).alias("_created")
    known = (ads.select("ad_id", "account_id", created).join(creation_ranks(ads), "ad_id")
             .join(portfolio_sizes(ads), "account_id", "left").drop("account_id"))
    age = F.greatest(F.unix_date("day") - F.col("_created"), F.lit(0))
    return rows.join(known, "ad_id", "left").withColumn("ad_age", F.when(F.col("_created").isNotNull(), age)).drop("_created")


def request_rows(inp: ExposureInputs, requests: DataFrame, counters: DataFrame) -> DataFrame:
    """Every forecast request as a sample on the last log day, so that its next day is the target day.

    Besides the features of the training samples it has ``rule``, what the ad's history says: its mean share of won
    auctions over the days with known wins, times its coverage on the last log day in ``counters``.  ``rule`` is NULL
    for an ad that lacks one of them.
    """
    last_day = one_row(inp.bounds)["last_day"]
    req = requests.select("sample_id", "ad_id", *SETTINGS).withColumn("day", last_day)
    days = req.select("ad_id", "day").distinct()
    history = ad_history(inp.daily)
    known = inp.daily.where("wins IS NOT NULL").groupBy("ad_id").agg(F.avg(F.col("wins") / F.col("coverage")).alias("_rate"))
    covered = counters.where(date_of_int("log_day") == last_day).select("ad_id", F.col("coverage").alias("_coverage"))
    return (req.join(day_features(days, history, inp.bounds), ["ad_id", "day"], "left").join(known, "ad_id", "left")
            .join(covered, "ad_id", "left").withColumn("rule", F.col("_rate") * F.col("_coverage")).drop("_rate", "_coverage"))


def combine_forecasts(rows: DataFrame) -> DataFrame:
    """``forecast`` from ``model`` and ``rule``: the smaller of the two, or the model's where there is no rule,
    after the adjustment rules and rearranged by bid."""
    return rearrange_by_bid(adjust_values(rows.withColumn("forecast", F.least("rule", "model"))))


def _stored_forecast_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled samples and forecast requests with the same features, from the table store."""
    inp, ads = ExposureInputs(spark, data_dir, stored=True), read_table(spark, data_dir, ADS)
    train = with_ad_features(exposure_model_rows(inp), ads)
    counters = override_counters(inp.rollup, request_entries(spark, data_dir))
    requests = with_ad_features(request_rows(inp, read_table(spark, data_dir, REQUESTS), counters), ads)
    return stored_table(train, "exposure_training"), stored_table(requests, "exposure_requests")


def _request_forecasts(spark: SparkSession, train: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """``forecast`` of every request from models fitted on ``train`` and the history rule; models and scores lie in ``path``."""
    fitted = fit_exposure_models(train, features=[*EXPOSURE_FEATURES, *AD_FEATURES])
    fitted.save(spark, path)
    scored = fitted.forecast(requests).withColumnRenamed("forecast", "model")
    return combine_forecasts(materialize(scored, "exposure_forecast", f"{path}/scores"))


def _write_submission(final: DataFrame, path: str) -> None:
    write_delimited(final.select("sample_id", format_fixed("forecast", 4).alias("forecast")), path,
                    single_file=True, order_by=["sample_id"])


def exposure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end forecast of the target day's wins for every request, written as the submission file.

    A ten-seed model is fitted on the labelled bid-setting samples, the
    requests get the same features as samples on the last log day, and the
    model and the history rule are merged, adjusted and made monotone in bid.
    The fitted models and ``sample_id,forecast`` with 4 decimals (one file,
    ordered by sample id) are written under the shared folder.
    """
    base = new_output_dir(spark, "exposure_forecast")
    train, requests = _stored_forecast_rows(spark, data_dir)
    combined = _request_forecasts(spark, train, requests, f"{base}/all_days")
    final = materialize(combined.select("sample_id", "ad_id", "bid", "rule", "model", "forecast"),
                        "exposure_forecast", f"{base}/forecast")
    _write_submission(final, f"{base}/submission")
    return final


def samples_of_dated_ads(samples: DataFrame, ads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two training sets of samples whose ad has a creation time other than 0: one without the samples
    that won nothing of ads created before ``RECENT_ADS_FROM``, and one with all of them."""
    created = ads.where("created_at <> 0").groupBy("ad_id").agg(F.min("created_at").alias("_created"))
    dated = samples.join(created, "ad_id")
    old = F.col("_created") < F.unix_date(F.lit(RECENT_ADS_FROM).cast("date")).cast("bigint") * 86400
    return dated.where(~(old & (F.col("label") == 0))).drop("_created"), dated.drop("_created")


def exposure_blend(spark: SparkSession, data_dir: str, recent_weight: float = 0.4) -> DataFrame:
    """Forecast of every request blended from two models, fitted on samples of all days whose ad has a creation time.

    The first model leaves out samples without wins of older ads, and ``recent_weight`` is its share.
    Both forecasts never fall as an ad's bid rises, so neither does the blend.  It is rounded to 4 places
    and written as the submission file.
    """
    base = new_output_dir(spark, "exposure_blend")
    train, requests = _stored_forecast_rows(spark, data_dir)
    lively, train = samples_of_dated_ads(train, read_table(spark, data_dir, ADS))
    recent = _request_forecasts(spark, lively, requests, f"{base}/recent_ads").select("sample_id", F.col("forecast").alias("recent"))
    both = _request_forecasts(spark, train, requests, f"{base}/all_ads").join(recent, "sample_id")
    blend = F.bround(recent_weight * F.col("recent") + (1 - recent_weight) * F.col("forecast"), 4)
    final = materialize(both.select("sample_id", blend.alias("forecast")), "exposure_blend", f"{base}/forecast")
    _write_submission(final, f"{base}/submission")
    return final


# ---------------------------------------------------------------------------
# Feature table of samples and requests
# ---------------------------------------------------------------------------

SINGLES = ["account_id", "product_id", "product_type", "industry_id", "creative_size"]
PAIRS = list(itertools.combinations([*SINGLES, "conversion_type", "billing_type"], 2))
ROW_KEY = ["sample_id", "ad_id", "day", *SETTINGS]
RARE_PAIR_ROWS = 10


def value_means(rows: DataFrame, k: int = 5) -> DataFrame:
    """Out-of-fold means of ``label`` by ad attribute and by pair of attributes, summed up per row.

    ``rows`` have ``row``, ``fold`` (-1 on rows without a label), ``label`` and the attributes.  Returns ``row`` and the mean,
    sum and sample deviation over the single attributes and over the pairs.  NULL is a value like any other; pairs of values
    on few rows count as one value; values that no other fold has seen are left out.
    """
    def value(*names: str) -> Column:
        return F.to_json(F.struct(*[F.col(n).cast("string").alias(f"v{i}") for i, n in enumerate(names)]))

    features = F.array(*[F.struct(F.lit("single").alias("kind"), F.lit(n).alias("feature"), value(n).alias("value")) for n in SINGLES],
                       *[F.struct(F.lit("pair").alias("kind"), F.lit(f"{a} {b}").alias("feature"), value(a, b).alias("value")) for a, b in PAIRS])
    long = rows.select("row", "fold", "label", F.inline(features))
    rare = long.where("kind = 'pair'").groupBy("feature", "value").count().where(F.col("count") < RARE_PAIR_ROWS).select(
        "feature", "value", F.lit(True).alias("_rare"))
    long = long.join(rare, ["feature", "value"], "left").withColumn("value", F.when(F.col("_rare"), F.lit("rare")).otherwise(F.col("value"))).drop("_rare")
    sums = encoding.out_of_fold_sums(long.where("label IS NOT NULL"), ["feature", "value"], "fold", {"wins": F.col("label"), "n": F.lit(1)}, k)
    means = long.join(sums.select("feature", "value", "fold", (F.col("wins") / F.col("n")).alias("mean")), ["feature", "value", "fold"], "left")
    own = {kind: F.when(F.col("kind") == kind, F.col("mean")) for kind in ("single", "pair")}
    return means.groupBy("row").agg(*[f(c).alias(f"{kind}_{name}") for kind, c in own.items()
                                      for name, f in (("mean", F.avg), ("sum", F.sum), ("std", F.stddev_samp))])


def exposure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per labelled sample of a dated ad and per forecast request, from the table store.

    History, coverage, account ranks and the ad's age, and out-of-fold means of the next day's wins over ads with equal attributes.
    """
    inp, ads = ExposureInputs(spark, data_dir, stored=True), read_table(spark, data_dir, ADS).dropDuplicates(["ad_id"])
    attributes = (ads.withColumn("industry_id", F.substring_index("industry_id", ",", 1)).join(creation_ranks(ads), "ad_id")
                  .join(portfolio_sizes(ads), "account_id", "left"))
    last_day = F.date_sub(F.lit(TARGET_DAY).cast("date"), 1)
    samples = label_next_day(inp.samples, inp.daily).withColumn("sample_id", F.lit(None).cast("bigint"))
    requests = read_table(spark, data_dir, REQUESTS).select("sample_id", "ad_id", *SETTINGS, last_day.alias("day"), F.lit(None).cast("bigint").alias("label"))
    rows = samples.join(attributes.where("created_at <> 0"), "ad_id").unionByName(requests.join(attributes, "ad_id", "left"))
    asked, created = F.col("sample_id").isNotNull(), F.when(F.col("created_at") != 0, F.col("created_at"))
    target = F.unix_date(F.lit(TARGET_DAY).cast("date")).cast("bigint") * 86400
    age = F.floor((F.when(asked, F.greatest(created, target)).otherwise(day_end_epoch("day")) - created) / 86400)
    sample = F.concat_ws("_", "ad_id", F.date_format("day", "yyyyMMdd"), *SETTINGS)
    rows = stored_table(rows.withColumn("age_days", age).withColumn("fold", F.when(asked, F.lit(encoding.SCORE_FOLD)).otherwise(hash_fold(sample, 5)))
                       .withColumn("row", F.to_json(F.struct(*ROW_KEY))), "exposure_rows")
    days, history = _sample_days(rows), inp.history()
    by_day = day_features(days, history, inp.bounds, impute=False).drop("wins_today").join(expanding_mean(days, history), ["ad_id", "day"])
    wide = rows.join(by_day, ["ad_id", "day"]).join(value_means(rows), "row")
    return stored_table(wide.select(
        *ROW_KEY, "label", *[f"lag{k}" for k in range(2, LAGS + 2)], "lag_mean", "lag_sum", "lag_std", "lag_count", "lag_min", "lag_max",
        "diff_mean", "diff_sum", "diff_std", "mean_wins", "rate_mean", "rate_sum", "rate_std", "rate_max", "rate_min", "cover_today",
        "cover_tomorrow", "cover_change", "ad_rank", "product_rank", "n_ads", "n_products", "age_days", "single_mean", "single_sum",
        "single_std", "pair_mean", "pair_sum", "pair_std"), "exposure_features")


QUERIES = [
    "auction_entries", "request_entries", "auction_rollup", "slot_histogram", "bid_landscape", "bid_replay", "override_by_request_lists",
    "portfolio_size", "creation_rank", "creative_age", "repair_dates", "bid_settings_as_of", "next_day_label",
    "coverage_lookup", "calendar_lags", "expanding_win_mean", "win_rate_history", "expected_exposure",
    "smape_score", "score_summary", "monotone_rearrange", "adjust_forecast", "forecast_submission",
    "fit_exposure_model", "exposure_backtest", "exposure_features", "exposure_forecast", "exposure_blend",
]
