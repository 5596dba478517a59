"""Search click decisions and the replay of past exposure forecasts: quality, and what must not change them."""

import datetime

from pyspark.sql import functions as F
from adlens.plans import exposure, search


def test_replay_learns_from_earlier_days_only(spark, sf001):
    inp = exposure.ExposureInputs(spark, sf001, stored=True)
    first_day, last_day = inp.bounds.first()
    errors = exposure.exposure_backtest(spark, sf001).toPandas()
    assert set(errors.target_day) == {first_day + datetime.timedelta(days=k) for k in range(7, (last_day - first_day).days)}
    assert errors.log_rmse_model.mean() < errors.log_rmse_last.mean()
    # Wins logged on a target day or later don't change its forecasts.
    day = first_day + datetime.timedelta(days=7)
    inp.daily = inp.daily.withColumn("wins", F.when(F.col("day") >= F.lit(day), F.col("wins") * 7 + 3).otherwise(F.col("wins")))
    changed, plain = (exposure.replayed_forecasts(rows.where(F.col("target_day") <= F.lit(day)), first_day).select("ad_id", "bid", "last", "rule", "model")
                      for rows in (exposure.backtest_rows(inp), exposure.backtest_rows(exposure.ExposureInputs(spark, sf001, stored=True))))
    key = lambda r: tuple(-1 if v is None else round(v, 9) for v in r)
    assert sorted(map(key, changed.collect())) == sorted(map(key, plain.collect()))
