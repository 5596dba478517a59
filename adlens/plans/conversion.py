"""Jobs over the sponsored-search conversion log (will this click become a purchase?).

The log has one row per click with item, user and shop attributes inline.
``is_trade`` is NULL on the rows to score.  -1 marks a missing level or score.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import columns
from adlens.functions.columns import epoch_day, epoch_hour, list_piece, one_row, sentinel_null
from adlens.functions.hashing import hash_fold
from adlens.operators import encoding, models, sequences
from adlens.operators.encoding import SCORE_FOLD, cross_key, oof_rate_long
from adlens.session import new_output_dir
from adlens.sources.sinks import format_fixed, materialize, write_delimited, write_table
from adlens.sources.store import stored_table
from adlens.sources.tables import read_table

LOG = "conversion_log"
FOLDS = 5


def with_folds(log: DataFrame, k: int = FOLDS) -> DataFrame:
    """Fold of each row from its instance id; score rows (no label) get fold -1."""
    return log.withColumn("fold", F.when(F.col("is_trade").isNull(), F.lit(SCORE_FOLD))
                          .otherwise(hash_fold(F.col("instance_id"), k)))


def category_age_rate(log: DataFrame, k: int = FOLDS) -> DataFrame:
    """Leakage-free purchase rate of the (second category, user age) cross of every row.

    A training row only sees labelled rows of the other folds, a score row all
    labelled rows; a key with no such rows gets NULL.
    """
    key = cross_key(list_piece("item_category_list", ";", 1), "user_age_level")
    rows = with_folds(log.select("instance_id", "item_category_list", "user_age_level", "is_trade"), k)
    long = oof_rate_long(rows, {"category_age": key}, "is_trade", "fold", ["instance_id"], k)
    return long.select("instance_id", F.col("key").alias("cross_key"), "fold", "rate")


def oof_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold purchase rate of each conversion row's (item category, user age) cross."""
    return category_age_rate(read_table(spark, data_dir, LOG))


OOF_RATE_SQL = """
WITH rows AS (
  SELECT instance_id, is_trade,
         coalesce(CASE WHEN item_category_list IS NULL THEN NULL
                       ELSE coalesce(split_part(item_category_list, ';', 2), '') END, 'null')
           || '_' || coalesce(CAST(user_age_level AS VARCHAR), 'null') AS cross_key,
         CASE WHEN is_trade IS NULL THEN -1
              ELSE CAST(('0x' || substr(md5('2018:' || CAST(instance_id AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER)
         END AS fold,
         row_number() OVER () AS rn
  FROM conversion_log
)
SELECT r.instance_id, r.cross_key, r.fold,
       CASE WHEN count(s.instance_id) > 0
            THEN 100.0 * (sum(s.is_trade) + 0.001) / (count(s.instance_id) + 0.001) END AS rate
FROM rows r
LEFT JOIN rows s
  ON s.cross_key = r.cross_key AND s.is_trade IS NOT NULL AND (r.fold = -1 OR s.fold <> r.fold)
GROUP BY r.rn, r.instance_id, r.cross_key, r.fold
"""


# ---------------------------------------------------------------------------
# Shared derivations
# ---------------------------------------------------------------------------

FIRST_DAY = "2026-08-31"
RECENT_DAY = "2026-09-07"
HISTORY_END = "2026-09-06"
LEVELS = ["item_price_level", "item_sales_level", "item_collected_level", "item_pv_level"]
SHOP_SCORES = ["shop_score_service", "shop_score_delivery", "shop_score_description"]
ENTITIES = {"user": "user_id", "item": "item_id", "shop": "shop_id"}
ITEM_COLUMNS = ["item_category_list", "item_brand_id", "item_city_id", *LEVELS, "shop_id"]
USER_COLUMNS = ["user_gender_id", "user_age_level", "user_occupation_id", "user_star_level"]
SHOP_COLUMNS = ["shop_review_num_level", "shop_review_positive_rate", "shop_star_level", *SHOP_SCORES]

DUCK_DAY = "(DATE '1970-01-01' + CAST(floor(context_timestamp / 86400) AS INTEGER))"
DUCK_HOUR = "CAST(floor((context_timestamp % 86400) / 3600) AS INTEGER)"


def _day_index(ts: str = "context_timestamp"):
    return F.datediff(epoch_day(ts), F.lit(FIRST_DAY).cast("date"))


def _entities_long(log: DataFrame, extra: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(n).alias("entity"), F.col(c).alias("entity_id")) for n, c in ENTITIES.items()])
    return log.select(*extra, F.inline(entries))


# ---------------------------------------------------------------------------
# Cleaning, dimensions and folds
# ---------------------------------------------------------------------------

def clean_log(log: DataFrame) -> DataFrame:
    """Drops rows whose sales level is -1 and tags day, hour and split.

    split: 'score' without a label, 'valid' for labelled rows at hour 11 of the
    last labelled day, else 'train'.  The last labelled day is one global
    aggregate, evaluated once as a scalar subquery.
    """
    kept = log.filter(~F.col("item_sales_level").eqNullSafe(-1))
    kept = kept.withColumn("day", epoch_day("context_timestamp")).withColumn("hour", epoch_hour("context_timestamp"))
    last = one_row(kept.filter(F.col("is_trade").isNotNull()).agg(F.max("day").alias("d")))["d"]
    split = (F.when(F.col("is_trade").isNull(), F.lit("score"))
             .when((F.col("day") == last) & (F.col("hour") == 11), F.lit("valid"))
             .otherwise(F.lit("train")))
    return kept.withColumn("split", split)


def clean_conversion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid conversion rows with UTC day, hour and train/valid/score split."""
    return clean_log(read_table(spark, data_dir, LOG)).select("instance_id", "day", "hour", "split", "is_trade")


CLEAN_CONVERSION_LOG_SQL = f"""
WITH kept AS (
  SELECT instance_id, is_trade, {DUCK_DAY} AS day, {DUCK_HOUR} AS hour
  FROM conversion_log WHERE item_sales_level IS DISTINCT FROM -1
), last AS (SELECT max(day) AS d FROM kept WHERE is_trade IS NOT NULL)
SELECT instance_id, day, hour,
       CASE WHEN is_trade IS NULL THEN 'score'
            WHEN day = (SELECT d FROM last) AND hour = 11 THEN 'valid' ELSE 'train' END AS split,
       is_trade
FROM kept
"""


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0-4 of each distinct instance id from a seeded md5 hash."""
    ids = read_table(spark, data_dir, LOG).select("instance_id").distinct()
    return ids.select("instance_id", hash_fold(F.col("instance_id"), FOLDS).alias("fold"))


FOLD_ASSIGNMENT_SQL = """
SELECT instance_id,
       CAST(('0x' || substr(md5('2018:' || CAST(instance_id AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold
FROM (SELECT DISTINCT instance_id FROM conversion_log)
"""


def dedupe_conversion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row distinct conversion log with the number of copies each row stands for.

    The distinct rows are written with all columns; the returned frame reads
    that table back.
    """
    log = read_table(spark, data_dir, LOG)
    distinct = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    stored = materialize(distinct, "dedupe_conversion_log")
    return stored.select("instance_id", "context_timestamp", "item_id", "copies")


LOG_COLUMNS = [
    "instance_id", "item_id", "item_category_list", "item_property_list", "item_brand_id", "item_city_id",
    "item_price_level", "item_sales_level", "item_collected_level", "item_pv_level", "user_id", "user_gender_id",
    "user_age_level", "user_occupation_id", "user_star_level", "context_id", "context_timestamp",
    "context_page_id", "predict_category_property", "shop_id", "shop_review_num_level",
    "shop_review_positive_rate", "shop_star_level", "shop_score_service", "shop_score_delivery",
    "shop_score_description", "is_trade"]

DEDUPE_CONVERSION_LOG_SQL = f"""
SELECT instance_id, context_timestamp, item_id, count(*) AS copies
FROM conversion_log GROUP BY {", ".join(LOG_COLUMNS)}
"""


def extract_dimensions(log: DataFrame) -> dict[str, DataFrame]:
    """Latest item attributes, first-seen user attributes and distinct shop-day states."""
    order = F.struct("context_timestamp", "instance_id")
    item = (log.groupBy("item_id").agg(F.max_by(F.struct(*ITEM_COLUMNS), order).alias("_r"))
            .select("item_id", "_r.*"))
    user = (log.groupBy("user_id").agg(F.min_by(F.struct(*USER_COLUMNS), order).alias("_r"))
            .select("user_id", "_r.*"))
    shop_day = log.select("shop_id", epoch_day("context_timestamp").alias("day"), *SHOP_COLUMNS).distinct()
    return {"item": item, "user": user, "shop_day": shop_day}


def item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest attributes of every item; the user and shop-day dimensions are written beside it."""
    dims = extract_dimensions(read_table(spark, data_dir, LOG))
    base = new_output_dir(spark, "conversion_dimensions")
    for name in ("user", "shop_day"):
        write_table(dims[name], f"{base}/{name}")
    return materialize(dims["item"], "conversion_dimensions", f"{base}/item")


ITEM_DIMENSION_SQL = """
SELECT item_id, r.item_category_list, r.item_brand_id, r.item_city_id, r.item_price_level, r.item_sales_level,
       r.item_collected_level, r.item_pv_level, r.shop_id
FROM (
  SELECT item_id,
         arg_max({'item_category_list': item_category_list, 'item_brand_id': item_brand_id,
                  'item_city_id': item_city_id, 'item_price_level': item_price_level,
                  'item_sales_level': item_sales_level, 'item_collected_level': item_collected_level,
                  'item_pv_level': item_pv_level, 'shop_id': shop_id},
                 {'t': context_timestamp, 'i': instance_id}) AS r
  FROM conversion_log GROUP BY item_id)
"""


# ---------------------------------------------------------------------------
# Column jobs
# ---------------------------------------------------------------------------

def split_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces 0-2 of the category and property lists ('' past the end); ``industry_levels`` does the same for industries."""
    log = read_table(spark, data_dir, LOG)
    return log.select("instance_id",
                      *[list_piece("item_category_list", ";", i).alias(f"cat{i}") for i in range(3)],
                      *[list_piece("item_property_list", ";", i).alias(f"prop{i}") for i in range(3)])


SPLIT_LEVELS_SQL = """
SELECT instance_id,
  CASE WHEN item_category_list IS NOT NULL THEN coalesce(split_part(item_category_list, ';', 1), '') END AS cat0,
  CASE WHEN item_category_list IS NOT NULL THEN coalesce(split_part(item_category_list, ';', 2), '') END AS cat1,
  CASE WHEN item_category_list IS NOT NULL THEN coalesce(split_part(item_category_list, ';', 3), '') END AS cat2,
  CASE WHEN item_property_list IS NOT NULL THEN coalesce(split_part(item_property_list, ';', 1), '') END AS prop0,
  CASE WHEN item_property_list IS NOT NULL THEN coalesce(split_part(item_property_list, ';', 2), '') END AS prop1,
  CASE WHEN item_property_list IS NOT NULL THEN coalesce(split_part(item_property_list, ';', 3), '') END AS prop2
FROM conversion_log
"""


def property_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of predicted category pieces whose property is known."""
    log = read_table(spark, data_dir, LOG)
    return log.select("instance_id", columns.property_hit_ratio("predict_category_property").alias("ratio"))


PROPERTY_HIT_RATIO_SQL = """
SELECT instance_id,
  1 - (length(predict_category_property) - length(replace(predict_category_property, '-1', ''))) / 2
      / len(string_split(predict_category_property, ';')) AS ratio
FROM conversion_log
"""


def log_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed logarithmic buckets of the three shop scores."""
    log = read_table(spark, data_dir, LOG)
    return log.select("instance_id", *[columns.log_bucket(c).alias(c.replace("shop_score_", "") + "_bucket")
                                       for c in SHOP_SCORES])


def _duck_log_bucket(c: str) -> str:
    return (f"CAST(CASE WHEN {c} IS NULL THEN 0 WHEN {c} >= 2 THEN ceil(ln({c} * {c})) "
            f"WHEN {c} >= 0 THEN ceil({c}) WHEN {c} >= -2 THEN -ceil({c}) ELSE -ceil(ln({c} * {c})) END AS INTEGER)")


LOG_BUCKETS_SQL = f"""
SELECT instance_id, {_duck_log_bucket('shop_score_service')} AS service_bucket,
       {_duck_log_bucket('shop_score_delivery')} AS delivery_bucket,
       {_duck_log_bucket('shop_score_description')} AS description_bucket
FROM conversion_log
"""


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop review rate (-1 as missing) cut into 100 equal-width right-closed bins."""
    log = read_table(spark, data_dir, LOG)
    rate = log.select("instance_id", sentinel_null("shop_review_positive_rate").alias("x"))
    return encoding.equal_width_bins(rate, "x", 100, "bin").select("instance_id", "bin")


EQUAL_WIDTH_BINS_SQL = """
WITH v AS (SELECT instance_id, CASE WHEN shop_review_positive_rate = -1 THEN NULL
                                    ELSE shop_review_positive_rate END AS x FROM conversion_log),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v)
SELECT instance_id,
       CAST(CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0
            ELSE least(greatest(ceil((x - lo) / ((hi - lo) / 100)) - 1, 0), 99) END AS INTEGER) AS bin
FROM v, b
"""


IMPUTE_COLUMNS = ["user_age_level", "user_star_level", "item_sales_level", "shop_review_positive_rate"]


def impute_median(df: DataFrame, cols: list[str], sentinel=-1) -> DataFrame:
    """Missing values (NULL or the sentinel) take the exact median of the known values.

    The medians are one global aggregate, evaluated once as a scalar subquery;
    the exact median keeps one counter per distinct value, and levels and rates
    have few distinct values.
    """
    known = {c: sentinel_null(c, sentinel).cast("double") for c in cols}
    stats = one_row(df.agg(*[F.median(known[c]).alias(c) for c in cols]))
    return df.select("instance_id", *[F.coalesce(known[c], stats[c]).alias(c) for c in cols])


def impute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item levels with missing values replaced by the column median."""
    return impute_median(read_table(spark, data_dir, LOG), IMPUTE_COLUMNS)


IMPUTE_LEVELS_SQL = """
WITH m AS (SELECT {meds} FROM conversion_log)
SELECT instance_id, {outs} FROM conversion_log, m
""".format(
    meds=", ".join(f"median(CASE WHEN {c} = -1 THEN NULL ELSE {c} END::DOUBLE) AS m_{c}" for c in IMPUTE_COLUMNS),
    outs=", ".join(f"coalesce(CASE WHEN {c} = -1 THEN NULL ELSE {c} END::DOUBLE, m_{c}) AS {c}"
                   for c in IMPUTE_COLUMNS))


# ---------------------------------------------------------------------------
# Aggregates
# ---------------------------------------------------------------------------

def item_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sum and sample std of each item level per item and per shop (-1 skipped)."""
    log = read_table(spark, data_dir, LOG)
    entries = F.array(*[F.struct(F.lit(e).alias("entity"), F.col(e).alias("entity_id"), F.lit(c).alias("column"),
                                 sentinel_null(c).alias("x"))
                        for e in ("item_id", "shop_id") for c in LEVELS])
    long = log.select(F.inline(entries))
    return (long.groupBy("entity", "entity_id", "column")
            .agg(F.avg("x").alias("mean"), F.sum("x").cast("bigint").alias("sum"),
                 F.coalesce(F.stddev_samp("x"), F.lit(0.0)).alias("std")))


ITEM_GROUP_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{e}' AS entity, {e} AS entity_id, '{c}' AS column,
       avg(NULLIF({c}, -1)) AS mean, CAST(sum(NULLIF({c}, -1)) AS BIGINT) AS sum,
       coalesce(stddev_samp(NULLIF({c}, -1)), 0) AS std
FROM conversion_log GROUP BY {e}""" for e in ("item_id", "shop_id") for c in LEVELS)


PEER_COLUMNS = [*SHOP_SCORES, "shop_review_positive_rate"]


def peer_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of shop scores over the shops of each item city, one latest row per shop."""
    log = read_table(spark, data_dir, LOG)
    latest = (log.groupBy("item_city_id", "shop_id")
              .agg(F.max_by(F.struct(*PEER_COLUMNS), F.struct("context_timestamp", "instance_id")).alias("_r"))
              .select("item_city_id", "shop_id", "_r.*"))
    entries = F.array(*[F.struct(F.lit(c).alias("column"), sentinel_null(c).alias("x")) for c in PEER_COLUMNS])
    long = latest.select("item_city_id", F.inline(entries))
    return (long.groupBy("item_city_id", "column")
            .agg(F.count(F.lit(1)).alias("n_shops"), F.min("x").alias("min"), F.avg("x").alias("mean"),
                 F.max("x").alias("max"), F.median("x").alias("median"), F.sum("x").alias("sum"),
                 F.stddev_samp("x").alias("std")))


PEER_GROUP_STATS_SQL = """
WITH latest AS (
  SELECT item_city_id, shop_id,
         arg_max({cols}, {{'t': context_timestamp, 'i': instance_id}}) AS r
  FROM conversion_log GROUP BY item_city_id, shop_id
)
{unions}
""".format(
    cols="{" + ", ".join(f"'{c}': {c}" for c in PEER_COLUMNS) + "}",
    unions=" UNION ALL ".join(
        f"""SELECT item_city_id, '{c}' AS column, count(*) AS n_shops, min(NULLIF(r.{c}, -1)) AS min,
       avg(NULLIF(r.{c}, -1)) AS mean, max(NULLIF(r.{c}, -1)) AS max, median(NULLIF(r.{c}, -1)) AS median,
       sum(NULLIF(r.{c}, -1)) AS sum, stddev_samp(NULLIF(r.{c}, -1)) AS std
FROM latest GROUP BY item_city_id""" for c in PEER_COLUMNS))


def daily_activity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """User x day matrix (d0 = first log day ... d7) of click counts; NULL where none."""
    log = read_table(spark, data_dir, LOG)
    days = log.select("user_id", _day_index().alias("_d"))
    pivoted = days.groupBy("user_id").pivot("_d", list(range(8))).count()
    return pivoted.select("user_id", *[F.col(str(i)).alias(f"d{i}") for i in range(8)])


DAILY_ACTIVITY_PIVOT_SQL = f"""
SELECT user_id, {", ".join(f"CAST(sum(CASE WHEN d = {i} THEN 1 END) AS BIGINT) AS d{i}" for i in range(8))}
FROM (SELECT user_id, {DUCK_DAY} - DATE '{FIRST_DAY}' AS d FROM conversion_log) GROUP BY user_id
"""


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, item and shop: activity on the seven base days against the recent day (0 where none)."""
    log = read_table(spark, data_dir, LOG)
    base_from = F.lit(FIRST_DAY).cast("date")
    recent = F.lit(RECENT_DAY).cast("date")
    long = _entities_long(log.select(*ENTITIES.values(), epoch_day("context_timestamp").alias("_day")), ["_day"])
    daily = long.groupBy("entity", "entity_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    is_base, is_recent = (F.col("_day") >= base_from) & (F.col("_day") < recent), F.col("_day") == recent
    agg = daily.groupBy("entity", "entity_id").agg(
        F.count_if(is_base).cast("int").alias("active_days"),
        F.coalesce(F.sum(F.when(is_base, F.col("_n"))), F.lit(0)).alias("base_sum"),
        F.coalesce(F.sum(F.when(is_base, F.col("_n") * F.col("_n"))), F.lit(0)).alias("_sq"),
        F.coalesce(F.sum(F.when(is_recent, F.col("_n"))), F.lit(0)).alias("_recent"))
    mean = F.col("base_sum") / 7.0
    var = (F.col("_sq") - F.col("base_sum") * F.col("base_sum") / 7.0) / 6.0
    return agg.select(
        "entity", "entity_id", "active_days", mean.alias("base_mean"), F.col("base_sum").cast("bigint"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("base_std"),
        (F.col("base_sum") + F.col("_recent")).cast("bigint").alias("total"),
        (F.col("_recent") - mean).alias("recent_minus_mean"),
        F.try_divide(F.col("_recent"), F.col("base_sum") + F.col("_recent")).cast("double").alias("recent_share"))


ACTIVITY_TREND_SQL = f"""
WITH long AS (
  SELECT 'user' AS entity, user_id AS entity_id, {DUCK_DAY} AS day FROM conversion_log
  UNION ALL SELECT 'item', item_id, {DUCK_DAY} FROM conversion_log
  UNION ALL SELECT 'shop', shop_id, {DUCK_DAY} FROM conversion_log
), ids AS (
  SELECT DISTINCT entity, entity_id FROM long
), grid AS (
  SELECT entity, entity_id, DATE '{FIRST_DAY}' + CAST(i AS INTEGER) AS day FROM ids, range(7) t(i)
), base AS (
  SELECT g.entity, g.entity_id, g.day, count(l.day) AS n
  FROM grid g LEFT JOIN long l ON l.entity = g.entity AND l.entity_id = g.entity_id AND l.day = g.day
  GROUP BY ALL
), b AS (
  SELECT entity, entity_id, CAST(count_if(n > 0) AS INTEGER) AS active_days, avg(n) AS base_mean,
         CAST(sum(n) AS BIGINT) AS base_sum, stddev_samp(n) AS base_std
  FROM base GROUP BY ALL
), r AS (
  SELECT entity, entity_id, count(*) AS recent FROM long WHERE day = DATE '{RECENT_DAY}' GROUP BY ALL
)
SELECT b.entity, b.entity_id, active_days, base_mean, base_sum, base_std,
       base_sum + coalesce(recent, 0) AS total, coalesce(recent, 0) - base_mean AS recent_minus_mean,
       coalesce(recent, 0) / nullif(base_sum + coalesce(recent, 0), 0) AS recent_share
FROM b LEFT JOIN r ON r.entity = b.entity AND r.entity_id = b.entity_id
"""


def smoothed_history_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed purchase rate per user, item and shop over labelled history before the latest labelled day."""
    log = read_table(spark, data_dir, LOG)
    hist = log.filter(F.col("is_trade").isNotNull() & (epoch_day("context_timestamp") < F.lit(HISTORY_END).cast("date")))
    long = _entities_long(hist, ["is_trade"])
    agg = long.groupBy("entity", "entity_id").agg(F.sum("is_trade").cast("bigint").alias("positives"),
                                                  F.count(F.lit(1)).alias("rows"))
    return agg.withColumn("rate", encoding.smoothed_rate("positives", "rows"))


SMOOTHED_HISTORY_RATE_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS entity, {c} AS entity_id, CAST(sum(is_trade) AS BIGINT) AS positives, count(*) AS rows,
       100 * (sum(is_trade) + 0.001) / (count(*) + 0.001) AS rate
FROM conversion_log WHERE is_trade IS NOT NULL AND {DUCK_DAY} < DATE '{HISTORY_END}' GROUP BY {c}"""
    for n, c in ENTITIES.items())


def unconverted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks without a purchase per (user, item) and (user, shop)."""
    log = read_table(spark, data_dir, LOG).filter(F.col("is_trade") == 0)
    entries = F.array(F.struct(F.lit("item").alias("kind"), F.col("item_id").alias("other_id")),
                      F.struct(F.lit("shop").alias("kind"), F.col("shop_id").alias("other_id")))
    long = log.select("user_id", F.inline(entries))
    return long.groupBy("kind", "user_id", "other_id").agg(F.count(F.lit(1)).alias("clicks"))


UNCONVERTED_PAIRS_SQL = """
SELECT 'item' AS kind, user_id, item_id AS other_id, count(*) AS clicks FROM conversion_log
WHERE is_trade = 0 GROUP BY user_id, item_id
UNION ALL
SELECT 'shop', user_id, shop_id, count(*) FROM conversion_log WHERE is_trade = 0 GROUP BY user_id, shop_id
"""


def time_bucket_counts(spark: SparkSession, data_dir: str, weighted_day: int = 3, weight: int = 4) -> DataFrame:
    """Rows per (day index, hour, item); the counts of day ``weighted_day`` are multiplied by ``weight``."""
    log = read_table(spark, data_dir, LOG)
    rows = log.select(_day_index().alias("day"), epoch_hour("context_timestamp").alias("hour"), "item_id")
    agg = rows.groupBy("day", "hour", "item_id").agg(F.count(F.lit(1)).alias("rows"))
    return agg.withColumn("rows", F.when(F.col("day") == weighted_day, F.col("rows") * weight)
                          .otherwise(F.col("rows")).cast("bigint"))


TIME_BUCKET_COUNTS_SQL = f"""
SELECT day, hour, item_id, CAST(CASE WHEN day = 3 THEN 4 * count(*) ELSE count(*) END AS BIGINT) AS rows
FROM (SELECT CAST({DUCK_DAY} - DATE '{FIRST_DAY}' AS INTEGER) AS day, {DUCK_HOUR} AS hour, item_id
      FROM conversion_log)
GROUP BY day, hour, item_id
"""


# ---------------------------------------------------------------------------
# Sequences
# ---------------------------------------------------------------------------

def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap since the user's previous click, page advance and duration ratio per row."""
    log = read_table(spark, data_dir, LOG).select("instance_id", "user_id", "context_timestamp", "context_page_id")
    gaps = sequences.event_gaps(log, "user_id", "context_timestamp", "context_page_id", "instance_id")
    return gaps.select("instance_id", "user_id", "gap", "advance", "duration")


EVENT_GAPS_SQL = """
WITH s AS (
  SELECT instance_id, user_id, context_timestamp AS ts, context_page_id AS page,
         lag(context_timestamp) OVER w AS pts, lag(context_page_id) OVER w AS ppage
  FROM conversion_log WINDOW w AS (PARTITION BY user_id ORDER BY context_timestamp, instance_id)
)
SELECT instance_id, user_id,
       CASE WHEN pts IS NULL OR ts - pts > 1800 THEN 0 ELSE ts - pts END AS gap,
       CAST(CASE WHEN ppage IS NULL OR page - ppage < 0 THEN 0 ELSE page - ppage END AS INTEGER) AS advance,
       ((CASE WHEN pts IS NULL OR ts - pts > 1800 THEN 0 ELSE ts - pts END) + 1.0)
         / ((CASE WHEN ppage IS NULL OR page - ppage < 0 THEN 0 ELSE page - ppage END) + 1.0) AS duration
FROM s
"""


def event_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each row in its user's click sequence, and the user's row count."""
    log = read_table(spark, data_dir, LOG).select("instance_id", "user_id", "context_timestamp")
    seq = sequences.sequence_positions(log, ["user_id"], "context_timestamp", "instance_id")
    return seq.select("instance_id", "user_id", F.col("ord").alias("ordinal"), F.col("count").alias("n_user"))


EVENT_ORDINAL_SQL = """
SELECT instance_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY context_timestamp, instance_id) AS ordinal,
       count(*) OVER (PARTITION BY user_id) AS n_user
FROM conversion_log
"""


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicks in sessions that end after half an hour without one, with what was looked at and bought.

    Exact repeats of a row are one click.  ``purchases`` is NULL where no click of the session has a known outcome, and
    ``seconds_to_purchase`` where none is a purchase.
    """
    clicks = sequences.with_session_start(read_table(spark, data_dir, LOG).distinct(), "user_id", "context_timestamp")
    bought = F.col("is_trade") == 1
    return clicks.groupBy("user_id", "session_start").agg(
        F.max("context_timestamp").alias("session_end"), F.count("*").alias("clicks"),
        F.count_distinct("item_id").alias("n_items"), F.count_distinct("shop_id").alias("n_shops"),
        F.sum(bought.cast("bigint")).alias("purchases"),
        (F.min(F.when(bought, F.col("context_timestamp"))) - F.col("session_start")).alias("seconds_to_purchase"))


CLICK_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM conversion_log),
g AS (SELECT *, context_timestamp - lag(context_timestamp) OVER (PARTITION BY user_id ORDER BY context_timestamp) AS gap FROM c),
s AS (
  SELECT *, max(CASE WHEN gap IS NULL OR gap > 1800 THEN context_timestamp END)
              OVER (PARTITION BY user_id ORDER BY context_timestamp) AS session_start
  FROM g
)
SELECT user_id, session_start, max(context_timestamp) AS session_end, count(*) AS clicks, count(DISTINCT item_id) AS n_items,
       count(DISTINCT shop_id) AS n_shops, CAST(sum(CAST(is_trade = 1 AS BIGINT)) AS BIGINT) AS purchases,
       min(CASE WHEN is_trade = 1 THEN context_timestamp END) - session_start AS seconds_to_purchase
FROM s GROUP BY user_id, session_start
"""


def visit_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward and reverse click ordinals of each row within its (user, shop) and (user, item)."""
    log = read_table(spark, data_dir, LOG).select("instance_id", "user_id", "shop_id", "item_id", "context_timestamp")
    # Exact repeats share every ordering column; a copy number makes the k-th
    # copy take the k-th position in both the shop and the item sequence.
    copy = Window.partitionBy("instance_id", "user_id", "shop_id", "item_id", "context_timestamp").orderBy("instance_id")
    log = log.withColumn("_order", F.struct("instance_id", F.row_number().over(copy).alias("copy")))
    seq = sequences.sequence_positions(log, ["user_id", "shop_id"], "context_timestamp", "_order", prefix="shop_")
    seq = sequences.sequence_positions(seq, ["user_id", "item_id"], "context_timestamp", "_order", prefix="item_")
    return seq.select("instance_id", F.col("shop_ord"), (F.col("shop_count") - F.col("shop_ord") + 1).alias("shop_rev"),
                      F.col("item_ord"), (F.col("item_count") - F.col("item_ord") + 1).alias("item_rev"))


VISIT_ORDINALS_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id, user_id, shop_id, item_id, context_timestamp) AS copy
  FROM conversion_log
), o AS (
  SELECT instance_id,
    row_number() OVER (PARTITION BY user_id, shop_id ORDER BY context_timestamp, instance_id, copy) AS shop_ord,
    count(*) OVER (PARTITION BY user_id, shop_id) AS shop_n,
    row_number() OVER (PARTITION BY user_id, item_id ORDER BY context_timestamp, instance_id, copy) AS item_ord,
    count(*) OVER (PARTITION BY user_id, item_id) AS item_n
  FROM c
)
SELECT instance_id, shop_ord, shop_n - shop_ord + 1 AS shop_rev, item_ord, item_n - item_ord + 1 AS item_rev FROM o
"""


def dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of the click gaps that end at each item's rows."""
    log = read_table(spark, data_dir, LOG).select("instance_id", "user_id", "item_id", "context_timestamp",
                                                  "context_page_id")
    gaps = sequences.event_gaps(log, "user_id", "context_timestamp", "context_page_id", "instance_id")
    return (gaps.groupBy("item_id").agg(F.sum("gap").cast("bigint").alias("gap_sum"),
                                        F.count(F.lit(1)).alias("gap_count"))
            .withColumn("gap_mean", F.col("gap_sum") / F.col("gap_count")))


DWELL_STATS_SQL = """
WITH s AS (
  SELECT item_id, context_timestamp - lag(context_timestamp) OVER
         (PARTITION BY user_id ORDER BY context_timestamp, instance_id) AS d
  FROM conversion_log
), g AS (SELECT item_id, CASE WHEN d IS NULL OR d > 1800 THEN 0 ELSE d END AS gap FROM s)
SELECT item_id, CAST(sum(gap) AS BIGINT) AS gap_sum, count(*) AS gap_count, sum(gap) / count(*) AS gap_mean
FROM g GROUP BY item_id
"""


def hour_context_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the same user, item or shop in the previous clock hour and earlier hours of the day."""
    log = read_table(spark, data_dir, LOG)
    return sequences.hour_context_counts(log, ENTITIES, "context_timestamp", ["instance_id"])


HOUR_CONTEXT_COUNTS_SQL = f"""
WITH long AS (
  SELECT instance_id, 'user' AS entity, user_id AS id, {DUCK_DAY} AS day, {DUCK_HOUR} AS hour FROM conversion_log
  UNION ALL SELECT instance_id, 'item', item_id, {DUCK_DAY}, {DUCK_HOUR} FROM conversion_log
  UNION ALL SELECT instance_id, 'shop', shop_id, {DUCK_DAY}, {DUCK_HOUR} FROM conversion_log
), h AS (SELECT entity, id, day, hour, count(*) AS n FROM long GROUP BY ALL)
SELECT l.instance_id, l.entity,
  (SELECT sum(n) FROM h WHERE h.entity = l.entity AND h.id = l.id AND h.day = l.day AND h.hour = l.hour - 1)
    AS prev_hour,
  (SELECT sum(n) FROM h WHERE h.entity = l.entity AND h.id = l.id AND h.day = l.day AND h.hour < l.hour)
    AS earlier
FROM long l
"""


def attribute_versions_of(log: DataFrame) -> DataFrame:
    """Last UTC day of each distinct level state per item (states A, B, A give B then A)."""
    return (log.groupBy("item_id", *LEVELS).agg(F.max(epoch_day("context_timestamp")).alias("day"))
            .select("item_id", "day", *LEVELS))


def attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct level states of every item with the last day each was seen."""
    return attribute_versions_of(read_table(spark, data_dir, LOG))


ATTRIBUTE_VERSIONS_SQL = f"""
SELECT item_id, max({DUCK_DAY}) AS day, {", ".join(LEVELS)} FROM conversion_log GROUP BY item_id, {", ".join(LEVELS)}
"""


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sum, std and variance of successive level changes across each item's versions."""
    versions = attribute_versions_of(read_table(spark, data_dir, LOG))
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in LEVELS])
    w = Window.partitionBy("item_id").orderBy("day", *LEVELS)
    ordered = versions.select("item_id", "day", *LEVELS,
                              F.row_number().over(w).alias("_pos"),
                              F.count(F.lit(1)).over(Window.partitionBy("item_id")).alias("_n"))
    long = ordered.select("item_id", "day", *LEVELS, "_pos", "_n", F.inline(entries))
    wl = Window.partitionBy("item_id", "column").orderBy("_pos")
    diff = (F.when(F.col("_n") == 1, F.lit(0))
            .when(F.col("_pos") == 1, F.lead("x").over(wl) - F.col("x"))
            .otherwise(F.col("x") - F.lag("x").over(wl)))
    diffs = long.select("item_id", "column", diff.alias("d"))
    return diffs.groupBy("item_id", "column").agg(
        F.coalesce(F.avg("d"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("sum"),
        F.coalesce(F.stddev_samp("d"), F.lit(0.0)).alias("std"),
        F.coalesce(F.var_samp("d"), F.lit(0.0)).alias("var"))


ATTRIBUTE_DRIFT_SQL = """
WITH v AS ({versions}),
o AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY day, {order}) AS pos,
         count(*) OVER (PARTITION BY item_id) AS n FROM v
), long AS ({long}),
d AS (
  SELECT item_id, "column",
         CASE WHEN n = 1 THEN 0
              WHEN pos = 1 THEN lead(x) OVER (PARTITION BY item_id, "column" ORDER BY pos) - x
              ELSE x - lag(x) OVER (PARTITION BY item_id, "column" ORDER BY pos) END AS d
  FROM long
)
SELECT item_id, "column", coalesce(avg(d), 0) AS mean, CAST(coalesce(sum(d), 0) AS BIGINT) AS sum,
       coalesce(stddev_samp(d), 0) AS std, coalesce(var_samp(d), 0) AS var
FROM d GROUP BY item_id, "column"
""".format(versions=ATTRIBUTE_VERSIONS_SQL, order=", ".join(f"{c} NULLS FIRST" for c in LEVELS),
           long=" UNION ALL ".join(f"SELECT item_id, pos, n, '{c}' AS \"column\", {c} AS x FROM o" for c in LEVELS))


# ---------------------------------------------------------------------------
# Click-to-purchase model
# ---------------------------------------------------------------------------

MODEL_LEVELS = [*LEVELS, *USER_COLUMNS, "context_page_id", "shop_review_num_level", "shop_star_level",
                "shop_review_positive_rate", *SHOP_SCORES]
PRIOR_ROWS = 20
RATE_KEYS = {"item": "item_id", "shop": "shop_id", "user": "user_id", "brand": "item_brand_id",
             "city": "item_city_id"}


def model_rows(log: DataFrame, k: int = FOLDS) -> DataFrame:
    """One row per instance with split, hour, numeric levels and out-of-fold purchase rates.

    Repeated rows of an instance collapse to the latest one.  The rates of
    item, shop, user, brand, city and the (category, age) cross come from one
    unpivoted out-of-fold aggregation and are pivoted back per instance.  For
    the model, each rate is shrunk towards the overall purchase rate as if
    ``PRIOR_ROWS`` rows at that rate had been added (``rate_<key>``), and the
    number of rows behind it is kept (``n_<key>``), so rare keys do not give
    extreme values.
    """
    one = (clean_log(log).groupBy("instance_id")
           .agg(F.max_by(F.struct(*[c for c in log.columns if c != "instance_id"], "day", "hour", "split"),
                         "context_timestamp").alias("_r"))
           .select("instance_id", "_r.*"))
    keys = {name: F.col(col) for name, col in RATE_KEYS.items()}
    keys["category_age"] = cross_key(list_piece("item_category_list", ";", 1), "user_age_level")
    rows = with_folds(one, k)
    rates = encoding.shrunk_oof_rates(rows, keys, "is_trade", "fold", "instance_id", k, PRIOR_ROWS)
    return rows.join(rates, "instance_id", "left")


def click_model_features() -> list[str]:
    return [*MODEL_LEVELS, "hour", *[f"{s}_{n}" for n in [*RATE_KEYS, "category_age"] for s in ("rate", "n")]]


def train_click_model(rows: DataFrame, max_iter: int = 60):
    """Boosted purchase classifier on the 'train' rows, stopping early on the 'valid' rows.

    The log-odds are shifted by one intercept so that the mean probability on
    the training rows equals their purchase rate.  Returns the fitted model,
    that shift and all rows with ``p``, the purchase probability.
    """
    feats = models.assemble(rows, click_model_features())
    labelled = (feats.filter(F.col("split").isin("train", "valid"))
                .withColumn("_valid", F.col("split") == "valid")
                .withColumn("label", F.col("is_trade").cast("double")))
    model = models.boosted_classifier("label", max_iter=max_iter, valid_col="_valid").fit(labelled)
    train = models.margin_with(model, labelled.filter(~F.col("_valid")), "_logit")
    shift = models.base_rate_offset(train, "_logit", "label")
    scored = models.margin_with(model, feats, "_logit")
    return model, shift, scored.withColumn("p", models.sigmoid(F.col("_logit") + F.lit(shift))).drop("_logit")


def fit_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability of every row to score.  The feature table is stored for further runs; the fitted model
    and a score file (``instance_id,p`` with 6 decimals) are written under the shared folder."""
    base = new_output_dir(spark, "click_model")
    log = read_table(spark, data_dir, LOG)
    rows = stored_table(model_rows(log), "purchase_features")
    model, shift, scored = train_click_model(rows)
    model.write().save(f"{base}/model")
    spark.createDataFrame([(shift,)], "log_odds_shift double").write.parquet(f"{base}/calibration")
    # An instance is scored once, and its score is given for each of its rows.
    copies = clean_log(log).filter(F.col("split") == "score").groupBy("instance_id").agg(F.count(F.lit(1)).alias("_copies"))
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    out = scored.filter(F.col("split") == "score").join(copies, "instance_id").select("instance_id", "p", repeats).drop("_copy")
    write_delimited(out.select("instance_id", format_fixed("p", 6).alias("p")), f"{base}/scores",
                    order_by=["instance_id"])
    return out


def importance_table(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """Features ranked by the fitted trees' importance (gain based), with their share of the total.

    The importances are model metadata with one value per feature, read from
    the driver-side model object."""
    values = [float(v) for v in model.featureImportances.toArray()]
    total = sum(values) or 1.0
    ranked = sorted(zip(names, values), key=lambda nv: (-nv[1], nv[0]))
    return spark.createDataFrame([(n, v, v / total, i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, share double, rank int")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance ranking of the click model's features."""
    rows = stored_table(model_rows(read_table(spark, data_dir, LOG)), "purchase_features")
    model, _, _ = train_click_model(rows)
    return importance_table(spark, model, click_model_features())


def leaf_indices(model, df: DataFrame, out: str = "leaf_ids") -> DataFrame:
    """Adds ``out``: for each tree the index of the leaf the row falls in, shifted by the leaves of the
    earlier trees, so that the array lists the row's active columns of one global one-hot space."""
    leaves_per_tree = [(t.numNodes + 1) // 2 for t in model.trees]
    offsets = [sum(leaves_per_tree[:i]) for i in range(len(leaves_per_tree))]
    m = model.copy()
    m.setLeafCol("_leaves").setPredictionCol("_pred").setProbabilityCol("_prob").setRawPredictionCol("_raw")
    offset_of = F.array(*[F.lit(o) for o in offsets])
    shifted = F.transform(vector_to_array(F.col("_leaves")), lambda leaf, i: leaf.cast("int") + F.get(offset_of, i))
    return (m.transform(df).withColumn(out, shifted)
            .withColumn("n_leaves", F.lit(sum(leaves_per_tree)))
            .drop("_leaves", "_pred", "_prob", "_raw"))


def leaf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active leaf of every tree of the click model for each conversion instance, as global one-hot
    column ids (the input of a stacked linear model) and the size of that one-hot space."""
    rows = stored_table(model_rows(read_table(spark, data_dir, LOG)), "purchase_features")
    model, _, _ = train_click_model(rows)
    feats = models.assemble(rows, click_model_features())
    return leaf_indices(model, feats).select("instance_id", "leaf_ids", "n_leaves")


def conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per conversion instance: split, levels and shrunk out-of-fold purchase rates
    (as used by the click model), click gap, page advance and duration, the user's click ordinal,
    forward and reverse ordinals within the shop and the item, same-user/item/shop counts in the
    previous clock hour and earlier that day, log buckets of the shop scores, the property hit
    ratio and the second category.

    Everything is computed on the one-row-per-instance table, so repeated log
    rows never multiply the result; each part is joined back on the instance id.
    """
    rows = stored_table(model_rows(read_table(spark, data_dir, LOG)), "purchase_features")
    seq = rows.select("instance_id", "user_id", "shop_id", "item_id", "context_timestamp", "context_page_id")
    gaps = sequences.event_gaps(seq, "user_id", "context_timestamp", "context_page_id", "instance_id").select(
        "instance_id", "gap", "advance", "duration")
    user = sequences.sequence_positions(seq, ["user_id"], "context_timestamp", "instance_id").select(
        "instance_id", F.col("ord").alias("user_ordinal"), F.col("count").alias("user_clicks"))
    shop = sequences.sequence_positions(seq, ["user_id", "shop_id"], "context_timestamp", "instance_id",
                                        prefix="shop_").select(
        "instance_id", F.col("shop_ord"), (F.col("shop_count") - F.col("shop_ord") + 1).alias("shop_rev"))
    item = sequences.sequence_positions(seq, ["user_id", "item_id"], "context_timestamp", "instance_id",
                                        prefix="item_").select(
        "instance_id", F.col("item_ord"), (F.col("item_count") - F.col("item_ord") + 1).alias("item_rev"))
    hourly = sequences.hour_context_counts(seq, ENTITIES, "context_timestamp", ["instance_id"])
    hourly = hourly.groupBy("instance_id").pivot("entity", list(ENTITIES)).agg(
        F.first("prev_hour").alias("prev_hour"), F.first("earlier").alias("earlier"))
    columns_part = rows.select(
        "instance_id", *[columns.log_bucket(c).alias(c.replace("shop_score_", "") + "_bucket") for c in SHOP_SCORES],
        columns.property_hit_ratio("predict_category_property").alias("property_hit_ratio"),
        list_piece("item_category_list", ";", 1).alias("category"))
    base = rows.select("instance_id", "split", "day", "hour", "is_trade", *MODEL_LEVELS,
                       *[f"{s}_{n}" for n in [*RATE_KEYS, "category_age"] for s in ("rate", "n")])
    out = base
    for part in (gaps, user, shop, item, hourly, columns_part):
        out = out.join(part, "instance_id", "left")
    return out


QUERIES = [
    "oof_rate", "clean_conversion_log", "fold_assignment", "dedupe_conversion_log", "item_dimension",
    "split_levels", "property_hit_ratio", "log_buckets", "equal_width_bins", "impute_levels",
    "item_group_profile", "peer_group_stats", "daily_activity_pivot", "activity_trend", "smoothed_history_rate",
    "unconverted_pairs", "time_bucket_counts", "event_gaps", "event_ordinal", "click_sessions", "visit_ordinals", "dwell_stats",
    "hour_context_counts", "attribute_versions", "attribute_drift", "fit_click_model", "feature_importance",
    "leaf_features", "conversion_features",
]
