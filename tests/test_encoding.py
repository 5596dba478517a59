"""Out-of-fold encoding, rare values and bins on small frames built here."""

import random

import pytest
from pyspark.sql import functions as F

from adlens.operators import encoding


def _rates(spark, rows):
    df = spark.createDataFrame(rows, "id int, key string, label int, fold int")
    long = encoding.oof_rate_long(df, {"k": F.col("key")}, "label", "fold", ["id"], k=3)
    return {r.id: r.rate for r in long.collect()}


def test_worked_example(spark):
    rows = [(1, "a", 1, 0), (2, "a", 0, 0), (3, "a", 1, 1), (4, "a", 1, 2), (5, "b", 0, 1),
            (6, "a", None, -1), (7, "c", None, -1)]
    got = _rates(spark, rows)
    assert got[1] == pytest.approx(100.0) and got[2] == pytest.approx(100.0)
    assert got[3] == pytest.approx(66.677774, abs=1e-6) and got[4] == pytest.approx(66.677774, abs=1e-6)
    assert got[5] is None
    assert got[6] == pytest.approx(75.006248, abs=1e-6) and got[7] is None


def test_own_label_never_leaks(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice("abcd"), rnd.randint(0, 1), rnd.randint(0, 2)) for i in range(60)]
    base = _rates(spark, rows)
    for i in (0, 17, 42):
        flipped = list(rows)
        r = flipped[i]
        flipped[i] = (r[0], r[1], 1 - r[2], r[3])
        assert _rates(spark, flipped)[i] == base[i]


def test_matches_direct_other_fold_sums(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice("abcde"), rnd.randint(0, 1), rnd.randint(0, 2)) for i in range(200)]
    got = _rates(spark, rows)
    for i, key, _, fold in rows:
        others = [y for j, kk, y, f in rows if kk == key and f != fold]
        expected = 100 * (sum(others) + 0.001) / (len(others) + 0.001) if others else None
        assert got[i] == pytest.approx(expected) if expected is not None else got[i] is None


def test_collapse_rare_and_bins(spark):
    df = spark.createDataFrame([(i, "a" if i < 5 else "b") for i in range(9)], "id int, v string")
    kept = {r.v for r in encoding.collapse_rare(df, ["v"], 5, rare_value="-1").collect()}
    assert kept == {"a", "-1"}
    bins = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    assert [r.bin for r in encoding.equal_width_bins(bins, "x", 2).orderBy("x").collect()] == [0, 0, 1]
