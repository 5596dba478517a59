"""Column expressions for the raw log fields: lists, dates, device strings, buckets.

All helpers take and return ``Column`` objects built from Spark built-ins, so
they compose inside ``select`` without leaving the JVM.  Dates and hours are
computed with integer arithmetic on epoch seconds, which makes them UTC no
matter how the session time zone is set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(col_or(ts) / SECONDS_PER_DAY).cast("int"))


def epoch_hour(ts) -> Column:
    """UTC hour of day (0-23) of an epoch-seconds column."""
    return (F.pmod(col_or(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_text(day) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(col_or(day), "yyyyMMdd")


def date_of_int(yyyymmdd) -> Column:
    """A ``yyyyMMdd`` integer as a date (NULL when it is not a date)."""
    c = col_or(yyyymmdd)
    return F.try_make_timestamp(
        (c / 10000).cast("int"), (F.pmod(c, F.lit(10000)) / 100).cast("int"), F.pmod(c, F.lit(100)),
        F.lit(0), F.lit(0), F.lit(0)).cast("date")


def day_end_epoch(day) -> Column:
    """Epoch seconds of 23:59:59 UTC on ``day``."""
    return F.unix_date(col_or(day)).cast("bigint") * SECONDS_PER_DAY + (SECONDS_PER_DAY - 1)


def repaired_stamp_date(stamp) -> Column:
    """Date of a ``yyyyMMddHHmmss`` stamp; day 00 becomes 01, February days above 28 become 28."""
    s = col_or(stamp)
    year = F.substring(s, 1, 4).try_cast("int")
    month = F.substring(s, 5, 2).try_cast("int")
    day = F.substring(s, 7, 2).try_cast("int")
    day = F.when(day == 0, F.lit(1)).otherwise(day)
    day = F.when((month == 2) & (day > 28), F.lit(28)).otherwise(day)
    return F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def list_piece(c, sep: str, index: int) -> Column:
    """The 0-based ``index``-th piece of a ``sep`` list; '' past the end, NULL for NULL input."""
    src = col_or(c)
    piece = F.coalesce(F.get(F.split(src, _re_quote(sep)), F.lit(index)), F.lit(""))
    return F.when(src.isNull(), F.lit(None).cast("string")).otherwise(piece)


def _strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _re_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$|?*+()[]{}\\" else ch for ch in sep)


def property_hit_ratio(c) -> Column:
    """1 - (occurrences of '-1') / (number of ';' pieces)."""
    src = col_or(c)
    return 1 - F.regexp_count(src, F.lit("-1")) / F.size(F.split(src, ";"))


# Canonical brands recognised in device maker strings, tested in this order
# (substring, canonical name).
MAKE_SUBSTRINGS = [("oppo", "oppo"), ("vivo", "vivo"), ("huawei", "huawei"), ("honor", "huawei"),
                   ("redmi", "xiaomi")]
# First words that stand for the xiaomi brand.
XIAOMI_WORDS = ["mi", "m1", "m2", "m3", "m6"]


def normalize_make(c) -> Column:
    """Canonical brand of a messy device maker string (NULL gives 'n')."""
    src = col_or(c)
    low = F.lower(src)
    spaced = F.regexp_replace(low, ",", " ")
    words = F.split(_strip(spaced), r"\s+")
    first_word = F.get(words, F.lit(0))
    several = F.size(words) > 1
    out = F.when(src.isNull(), F.lit("n")).when(low.startswith("iphone"), F.lit("iphone"))
    for sub, name in MAKE_SUBSTRINGS:
        out = out.when(spaced.contains(sub), F.lit(name))
    out = out.when(several & first_word.isin(XIAOMI_WORDS), F.lit("xiaomi"))
    out = out.when(several, first_word)
    return out.otherwise(spaced)


def normalize_model(c) -> Column:
    """Lower-case; '+' and '-' to spaces; cut before the first '%'; trimmed."""
    src = col_or(c)
    low = F.translate(F.lower(src), "+-", "  ")
    return F.trim(F.substring_index(low, "%", 1))


def os_major(c) -> Column:
    """Major OS version: letters removed, '_' to '.', trimmed, text before the first '.'; '-1' if empty."""
    src = col_or(c)
    cleaned = _strip(F.translate(F.regexp_replace(src, "[A-Za-z]", ""), "_", "."))
    major = F.substring_index(cleaned, ".", 1)
    return F.when(src.isNull() | (major == ""), F.lit("-1")).otherwise(major)


def log_bucket(c) -> Column:
    """Signed log bucket: ceil(ln(x^2)) for x >= 2, ceil(x) on [0, 2), -ceil(x) on [-2, 0),
    -ceil(ln(x^2)) below -2, 0 for NULL."""
    x = col_or(c).cast("double")
    sq_log = F.ceil(F.log(x * x))
    out = (F.when(x.isNull(), F.lit(0))
           .when(x >= 2, sq_log)
           .when(x >= 0, F.ceil(x))
           .when(x >= -2, -F.ceil(x))
           .otherwise(-sq_log))
    return out.cast("int")


def row_stat_struct(cols) -> Column:
    """NULL-skipping mean, sum, sample std, count, min and max across columns of one row."""
    arr = F.array_compact(F.array(*[col_or(c).cast("double") for c in cols]))
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)
    mean = F.try_divide(total, n)
    sq = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    std = F.when(n > 1, F.sqrt(sq / (n - 1)))
    return F.struct(
        F.when(n > 0, mean).alias("mean"), F.when(n > 0, total).alias("sum"), std.alias("std"),
        n.alias("count"), F.array_min(arr).alias("min"), F.array_max(arr).alias("max"))


def sentinel_null(c, sentinel=-1) -> Column:
    """NULL where the column holds its missing-value sentinel."""
    src = col_or(c)
    return F.when(src == sentinel, F.lit(None)).otherwise(src)


def array_stats(arr) -> Column:
    """Statistics of a numeric array (NULL elements must be removed first): count, sum, mean,
    min, max, sample and population std.  Everything but the count is NULL for an empty
    array; the sample std is NULL below two elements."""
    a = col_or(arr)
    n = F.size(a)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    sq = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.struct(
        n.cast("int").alias("count"), F.when(n > 0, total).alias("sum"), F.when(n > 0, mean).alias("mean"),
        F.array_min(a).alias("min"), F.array_max(a).alias("max"),
        F.when(n > 1, F.sqrt(sq / (n - 1))).alias("std_samp"), F.when(n > 0, F.sqrt(sq / n)).alias("std_pop"))


def one_row(df) -> Column:
    """The single row of a one-row aggregate as a struct column.

    This is a scalar subquery: Spark computes it once, before the main plan,
    and uses the value as a constant, so no join is needed to attach global
    statistics (a mean, a maximum, a row count) to every row.
    """
    return df.select(F.struct(*df.columns)).scalar()
