"""The exposure feature table against plain Python: out-of-fold means by attribute, and parts that other jobs return."""

import hashlib
import itertools
import statistics

import pytest
from pyspark.sql import functions as F

from adlens.plans import exposure


def fold(r):
    text = f"2018:{r.ad_id}_{r.day:%Y%m%d}_{r.conversion_type}_{r.billing_type}_{r.bid}"
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 5


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_features_by_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = exposure.exposure_features(spark, data_dir)
    assert exposure.exposure_features(spark, data_dir).inputFiles() == table.inputFiles()
    rows = table.collect()
    ads = {r.ad_id: r for r in spark.read.parquet(f"{data_dir}/exposure_ads.parquet").collect()}
    dated = [r for r in exposure.next_day_label(spark, data_dir).collect() if r.ad_id in ads and ads[r.ad_id].created_at]
    assert len(rows) == len(dated) + spark.read.parquet(f"{data_dir}/forecast_requests.parquet").count()

    def values(r):
        ad = ads.get(r.ad_id)
        single = {n: getattr(ad, n, None) for n in exposure.SINGLES}
        if single["industry_id"] is not None:
            single["industry_id"] = single["industry_id"].split(",")[0]
        every = single | {"conversion_type": r.conversion_type, "billing_type": r.billing_type}
        return {n: (v,) for n, v in single.items()}, {p: (every[p[0]], every[p[1]]) for p in itertools.combinations(every, 2)}

    seen, labels = {}, {}
    for r in rows:
        for item in values(r)[1].items():
            seen[item] = seen.get(item, 0) + 1
    items = [[[*own.items()] if at == 0 else [(n, v if seen[n, v] >= 10 else "rare") for n, v in own.items()] for at, own in enumerate(values(r))] for r in rows]
    for r, own in zip(rows, items):
        if r.sample_id is None:
            for item in itertools.chain(*own):
                labels.setdefault(item, []).append((fold(r), r.label))
    for r, own in list(zip(rows, items))[::7]:
        for kind, part in zip(("single", "pair"), own):
            known = [[y for f, y in labels.get(item, []) if r.sample_id is not None or f != fold(r)] for item in part]
            means = [sum(ys) / len(ys) for ys in known if ys]
            assert r[f"{kind}_mean"] == (pytest.approx(sum(means) / len(means)) if means else None)
            assert r[f"{kind}_std"] == (pytest.approx(statistics.stdev(means), abs=1e-9) if len(means) > 1 else None)


def test_features_agree_with_the_single_jobs(spark, sf001):
    table = exposure.exposure_features(spark, sf001)
    lags = exposure.calendar_lags(spark, sf001).select("ad_id", "day", F.col("lag_sum").alias("_sum"), F.col("diff_std").alias("_std"))
    both = table.where("sample_id IS NULL").join(lags, ["ad_id", "day"])
    assert both.count() == table.where("sample_id IS NULL").count() and both.where("NOT lag_sum <=> _sum OR NOT diff_std <=> _std").isEmpty()
    ages = exposure.creative_age(spark, sf001).select("sample_id", F.col("age_days").alias("_age"))
    assert table.join(ages, "sample_id").where("NOT age_days <=> _age").isEmpty()
