"""Categorical and target encodings.

The out-of-fold encoders share one plan: rows are unpivoted to
``(feature, key)`` pairs, aggregated once per ``(feature, key, fold)`` (a
partial/final hash aggregate, so a hot key costs one row per fold after the
map side), each fold's counts are credited to every *other* fold and to the
score fold ``-1``, and the result is joined back once.  There is no per-feature
loop of joins and no self-join of the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import col_or, one_row
from adlens.sources.sinks import materialize

SCORE_FOLD = -1
NULL_TOKEN = "null"


def cross_key(*parts, sep: str = "_", null_token: str = NULL_TOKEN) -> Column:
    """``a_b`` text key of several columns; NULL parts become an explicit token."""
    return F.concat_ws(sep, *[F.coalesce(col_or(p).cast("string"), F.lit(null_token)) for p in parts])


def unpivot_keys(df: DataFrame, keys: dict, keep: list[str]) -> DataFrame:
    """One row per input row and named key expression: ``keep..., feature, key``."""
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), col_or(expr).cast("string").alias("key"))
                        for name, expr in keys.items()])
    return df.select(*keep, F.inline(entries))


def out_of_fold_sums(long: DataFrame, group: list[str], fold: str, values: dict[str, Column],
                     k: int) -> DataFrame:
    """Per ``group`` and target fold, sums of ``values`` over the labelled rows of the other folds.

    ``long`` holds labelled rows only, with folds ``0 .. k-1``.  Target fold
    ``-1`` (score rows) receives every fold.  One aggregation per group keeps
    the total and each fold's share (a single shuffle, with map-side partial
    sums); each target's value is then the total minus its own fold.  Targets
    without rows in the other folds are left out.  Output columns:
    ``group..., fold, <value names>``.
    """
    f = F.col(fold)
    aggs = [F.count(F.lit(1)).alias("_all")] + [F.sum(v).alias(f"_t_{n}") for n, v in values.items()]
    for i in range(k):
        aggs.append(F.count_if(f == i).alias(f"_c{i}"))
        aggs += [F.sum(F.when(f == i, v)).alias(f"_{n}_{i}") for n, v in values.items()]
    per_group = long.groupBy(*group).agg(*aggs)
    targets = [F.struct(F.lit(SCORE_FOLD).alias(fold), F.col("_all").alias("_others"),
                        *[F.col(f"_t_{n}").alias(n) for n in values])]
    for i in range(k):
        targets.append(F.struct(F.lit(i).alias(fold), (F.col("_all") - F.col(f"_c{i}")).alias("_others"),
                                *[(F.col(f"_t_{n}") - F.coalesce(F.col(f"_{n}_{i}"), F.lit(0))).alias(n)
                                  for n in values]))
    return (per_group.select(*group, F.inline(F.array(*targets)))
            .filter(F.col("_others") > 0).drop("_others"))


def smoothed_rate(positives, rows, scale: float = 100.0, eps: float = 0.001) -> Column:
    """``scale * (positives + eps) / (rows + eps)``; NULL when there are no rows."""
    p, n = col_or(positives), col_or(rows)
    return F.when(n > 0, F.lit(scale) * (p + eps) / (n + eps))


def oof_rate_long(df: DataFrame, keys: dict, label: str, fold: str, keep: list[str], k: int = 5,
                  weight: str | None = None) -> DataFrame:
    """Out-of-fold smoothed rate for many key expressions at once.

    ``df`` carries a ``fold`` column (``-1`` on score rows) and a ``label``
    that is NULL on score rows.  ``weight`` (optional) says how many identical
    rows a row stands for.  Returns ``keep..., feature, key, fold, positives,
    rows, rate`` with one row per input row and key.
    """
    extra = [weight] if weight and weight not in keep else []
    long = unpivot_keys(df, keys, keep + extra + [label, fold])
    labelled = long.filter(F.col(label).isNotNull() & (F.col(fold) != SCORE_FOLD))
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    sums = out_of_fold_sums(labelled, ["feature", "key"], fold,
                            {"positives": F.col(label).cast("bigint") * w, "rows": w}, k)
    joined = long.join(sums, ["feature", "key", fold], "left")
    return joined.select(*keep, "feature", "key", fold, "positives", "rows",
                         smoothed_rate("positives", "rows").alias("rate"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, value, n``: rows per value of each column (NULL is a value), one aggregation."""
    long = unpivot_keys(df, {c: F.col(c) for c in cols}, [])
    return long.groupBy(F.col("feature").alias("column"), F.col("key").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, n_distinct``: exact distinct values per column, NULL counted as a value."""
    return (value_counts(df, cols).groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct")))


def collapse_rare(df: DataFrame, cols: list[str], min_count: int, rare_value=-1) -> DataFrame:
    """Values seen fewer than ``min_count`` times (over all rows) become ``rare_value``; NULL stays NULL.

    Counts come from one unpivoted aggregation (its exchange is reused by
    every column's join).  Each column's rare-value list is joined back on the value.
    """
    counts = value_counts(df, cols).filter(F.col("n") < min_count).select("column", "value")
    out = df
    for c in cols:
        rare = counts.filter(F.col("column") == c).select(F.col("value").alias(f"_rare_{c}"))
        out = out.join(rare, out[c].cast("string") == rare[f"_rare_{c}"], "left")
        out = out.withColumn(c, F.when(F.col(f"_rare_{c}").isNotNull(), F.lit(rare_value).cast(df.schema[c].dataType))
                             .otherwise(F.col(c))).drop(f"_rare_{c}")
    return out


def equal_width_bin(x, lo, hi, bins: int) -> Column:
    """Right-closed equal-width bin in ``[0, bins-1]``; bin 0 also holds ``lo``; all 0 when lo = hi."""
    xv, lov, hiv = col_or(x), col_or(lo), col_or(hi)
    width = (hiv - lov) / bins
    raw = F.ceil((xv - lov) / width) - 1
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    return F.when(xv.isNull(), F.lit(None)).when(hiv == lov, F.lit(0)).otherwise(b).cast("int")


def equal_width_bins(df: DataFrame, col: str, bins: int = 100, out: str = "bin") -> DataFrame:
    """Cut ``col`` into equal-width right-closed bins between its global min and max.

    The bounds are one global aggregate, evaluated once as a scalar subquery.
    """
    bounds = one_row(df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    return df.withColumn(out, equal_width_bin(col, bounds["lo"], bounds["hi"], bins))


def standardize(df: DataFrame, cols: list[str], center: bool = True) -> DataFrame:
    """z-scores with the population standard deviation; std 0 gives 0; NULL stays NULL."""
    stats = one_row(df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]))
    out = df
    for c in cols:
        x = F.col(c).cast("double")
        num = (x - stats[f"m_{c}"]) if center else x
        out = out.withColumn(c, F.when(x.isNull(), F.lit(None).cast("double"))
                             .when(stats[f"s_{c}"] == 0, F.lit(0.0))
                             .otherwise(num / stats[f"s_{c}"]))
    return out


def dense_rank_codes(values: DataFrame, group: str, value: str, code: str = "code",
                     extra: list[str] = ()) -> DataFrame:
    """0-based codes of distinct ``value`` within each ``group`` in sorted order, without a global window.

    The distinct values are range-partitioned and sorted (so one hot group is
    spread over many tasks), ranked inside each partition, and shifted by the
    number of values of the same group in earlier partitions.  The offset
    table has one row per (partition, group), bounded by the partition count
    times the number of groups.
    """
    ordered = values.select(group, value, *extra).distinct().orderBy(group, value)
    # Stored once: a range sort planned twice could draw other bounds, and the offsets would not fit.
    tagged = materialize(ordered.withColumn("_pid", F.spark_partition_id()), "ranks")
    local = tagged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid", group).orderBy(value)) - 1)
    sizes = tagged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", group, "_offset")), ["_pid", group])
            .select(group, value, *extra, (F.col("_local") + F.col("_offset")).cast("int").alias(code)))


def shrunk_oof_rates(rows: DataFrame, keys: dict, label: str, fold: str, row_id, k: int = 5,
                     prior_rows: float = 20.0, weight: str | None = None) -> DataFrame:
    """Model features from out-of-fold label means: one row per ``row_id`` with ``rate_<key>``
    and ``n_<key>`` for every named key expression.

    ``rate`` is the out-of-fold mean shrunk towards the overall label mean as if
    ``prior_rows`` rows at that mean had been added, so keys seen a few times do
    not give extreme values; ``n`` is the number of rows behind it.  ``row_id``
    (a column or a list of columns) must determine the fold and the key values;
    ``weight`` optionally says how many identical rows a row stands for.  All
    keys share one unpivoted aggregation and one pivot.
    """
    ids = [row_id] if isinstance(row_id, str) else list(row_id)
    long = oof_rate_long(rows, keys, label, fold, ids, k, weight=weight)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    y = F.col(label).cast("double")
    prior = one_row(rows.filter(F.col(label).isNotNull()).agg((F.sum(y * w) / F.sum(w)).alias("p")))["p"]
    shrunk = (long
              .withColumn("_rate", (F.coalesce("positives", F.lit(0)) + prior_rows * prior)
                          / (F.coalesce("rows", F.lit(0)) + prior_rows))
              .withColumn("_n", F.coalesce("rows", F.lit(0))))
    wide = shrunk.groupBy(*ids).pivot("feature", list(keys)).agg(F.first("_rate").alias("rate"),
                                                                 F.first("_n").alias("n"))
    return wide.select(*ids, *[F.col(f"{n}_{s}").alias(f"{s}_{n}") for n in keys for s in ("rate", "n")])


def with_shrunk_oof_rates(rows: DataFrame, keys: dict, label: str, fold: str, k: int = 5, prior_rows: float = 20.0,
                          weight: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``rate_<key>`` and ``n_<key>`` of every key expression, as ``shrunk_oof_rates`` defines them.

    The rates are stored per key and joined to the rows one key at a time.  A small table of rates is sent to the rows,
    and a large one costs one shuffle of the rows, never a row per key.  Rates are learned from ``known``, the rows
    themselves by default, which should be a stored table.
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    known = (rows if known is None else known).filter(F.col(label).isNotNull())
    long = unpivot_keys(known.filter(F.col(fold) != SCORE_FOLD).withColumn("_w", w), keys, [label, fold, "_w"])
    sums = materialize(out_of_fold_sums(long, ["feature", "key"], fold, {
        "_positives": F.col(label).cast("bigint") * F.col("_w"), "_rows": F.col("_w")}, k), "key_rates", partition_by=["feature"])
    prior = one_row(known.agg((F.sum(F.col(label).cast("double") * w) / F.sum(w)).alias("p")))["p"]
    out = rows
    for name, expr in keys.items():
        own = sums.filter(F.col("feature") == name).select(F.col("key").alias("_key"), F.col(fold).alias("_fold"), "_positives", "_rows")
        n = F.coalesce("_rows", F.lit(0))
        out = (out.join(own, (col_or(expr).cast("string") == F.col("_key")) & (F.col(fold) == F.col("_fold")), "left")
               .withColumns({f"rate_{name}": (F.coalesce("_positives", F.lit(0)) + prior_rows * prior) / (n + prior_rows), f"n_{name}": n})
               .drop("_key", "_fold", "_positives", "_rows"))
    return out
