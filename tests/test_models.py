"""Model helpers on a planted signal, and the quality bars of the model jobs on the sf0.1 tables."""

import math
import random

import pytest
from pyspark.sql import functions as F
from adlens.plans import exposure, lookalike


def _planted(spark, n=4000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rnd.random(), rnd.random()
        p = 0.02 + 0.3 * (x1 > 0.7)
        rows.append((i, x1, x2, 1 if rnd.random() < p else 0, i % 5))
    return spark.createDataFrame(rows, "id bigint, x1 double, x2 double, label int, fold int")


def _log_loss(df, label, score):
    s = F.least(F.greatest(F.col(score), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(label)
    return df.agg(F.avg(-(y * F.log(s) + (1 - y) * F.log(1 - s)))).first()[0]


@pytest.fixture(scope="module")
def sf01():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_exposure_model_beats_yesterday(spark, sf01):
    rows = exposure.exposure_model_rows(exposure.ExposureInputs(spark, sf01, stored=True))
    last = rows.agg(F.max("day")).first()[0]
    fitted = exposure.fit_exposure_models(rows.filter(F.col("day") < last))
    held = fitted.forecast(rows.filter(F.col("day") == last))
    errors = exposure.forecast_errors(held, ["forecast", "wins_today"]).first()
    assert errors.log_rmse_forecast < errors.log_rmse_wins_today


def test_weight_table_scoring_equals_fm_margins(spark):
    from pyspark.ml.functions import vector_to_array
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        toks = sorted({f"t{rnd.randint(0, 30)}" for _ in range(5)})
        y = 1.0 if ("t3" in toks and rnd.random() < 0.8) or rnd.random() < 0.05 else 0.0
        rows.append((i, i % 7, None, 1, y, "train" if i % 5 else "valid", toks))
    df = spark.createDataFrame(rows, "aid bigint, uid bigint, label int, _copies bigint, _y double, part string, "
                                     "tokens array<string>")
    df = df.withColumn("tokens", lookalike.token_slots(F.col("tokens"), 500))
    fm, feats = lookalike.fit_factorization_machine(df, factors=4, max_iter=20, slots=500)
    weights = lookalike.fm_weight_table(spark, fm)
    got = lookalike.factor_margins(df, weights, float(fm.intercept), 4, ["aid", "uid"])
    want = fm.transform(feats).select("aid", "uid", vector_to_array("rawPrediction")[1].alias("m"))
    diff = got.join(want, ["aid", "uid"]).agg(F.max(F.abs(F.col("margin") - F.col("m"))).alias("d"),
                                              F.count(F.lit(1)).alias("n")).first()
    assert diff.n == 600 and diff.d < 1e-9
