"""Worked cases of the exposure jobs on small frames built here, and a brute-force check of the
history features against plain Python over the rollup."""

import datetime as dt

import pytest

from adlens.plans import exposure
from adlens.sources.logs import parse_auction_log


def test_rollup_counts_unfiltered_entries(spark):
    # Four entries of one line: one filtered, one of the other three won.
    line = "1\t100\t7\t3\t" + ";".join(["9,1,0.1,1,1,1,0", "9,1,0.1,1,1,0,1", "9,1,0.1,1,1,0,0", "9,1,0.1,1,1,0,0"])
    lines = spark.createDataFrame([(20260310, line), (20260311, "2\t100\t7\t3\t9,1,0.1,1,1,0"),
                                   (20260311, "cut\tshort"), (20260311, "3\t100\t7\t3\t")], "log_day int, line string")
    got = {(r.log_day, r.coverage, r.wins) for r in exposure.rollup_entries(parse_auction_log(lines)).collect()}
    assert got == {(20260310, 3, 1), (20260311, 1, None)}


def test_settings_forward_fill(spark):
    # Days 1-4 active; bid 10 set on day 2 and 30 on day 4 (the change rows carry no other setting).
    changes = spark.createDataFrame([(1, "20260302120000", 1, 2, 2, 10), (1, "20260304120000", 1, 2, 2, 30)],
                                    "ad_id bigint, changed_at string, op_type bigint, conversion_type bigint, "
                                    "billing_type bigint, bid bigint")
    days = [dt.date(2026, 3, d) for d in (1, 2, 3, 4, 5)]
    daily = spark.createDataFrame([(1, d, 5, 1) for d in days], "ad_id bigint, day date, coverage bigint, wins bigint")
    bounds = spark.createDataFrame([(days[0], days[-1])], "first_day date, last_day date")
    got = sorted((r.day.day, r.bid) for r in exposure.settings_as_of(changes, daily, bounds).collect())
    assert got == [(2, 10), (3, 10), (4, 30)]


def test_lag_statistics(spark):
    # Wins 1..7 on the seven days before day 10, newest first.
    daily = spark.createDataFrame([(1, dt.date(2026, 3, 10 - k), 100, k) for k in range(1, 8)],
                                  "ad_id bigint, day date, coverage bigint, wins bigint")
    days = spark.createDataFrame([(1, dt.date(2026, 3, 10))], "ad_id bigint, day date")
    r = exposure.lag_features(days, exposure.ad_history(daily)).first()
    assert [r[f"lag{k}"] for k in range(2, 9)] == [1, 2, 3, 4, 5, 6, 7]
    assert (r.lag_mean, r.lag_sum, r.lag_count, r.lag_min, r.lag_max) == (4.0, 28, 7, 1, 7)
    assert (r.diff_mean, r.diff_sum, r.diff_std) == (1.0, 6, 0.0)


def test_rank_rules(spark):
    ads = spark.createDataFrame([(1, 10, 5, 100), (2, 10, 5, 100), (3, 20, 5, 101), (4, 30, None, None)],
                                "ad_id bigint, created_at bigint, account_id bigint, product_id bigint")
    got = {r.ad_id: (r.ad_rank, r.product_rank) for r in exposure.creation_ranks(ads).collect()}
    assert got == {1: (1.5, 1.0), 2: (1.5, 1.0), 3: (3.0, 2.0), 4: (1.0, 1.0)}


def test_monotone_rearrange_example(spark):
    df = spark.createDataFrame([(1, 7, 10, 5.0), (2, 7, 20, 2.0), (3, 7, 30, 9.0), (4, 8, 5, 1.0)],
                               "sample_id bigint, ad_id bigint, bid bigint, forecast double")
    got = {r.sample_id: r.forecast for r in exposure.rearrange_by_bid(df).collect()}
    assert got == {1: 2.0, 2: 5.0, 3: 9.0, 4: 1.0}


def test_adjust_example(spark):
    df = spark.createDataFrame([(i, 1, 64, f) for i, f in enumerate([1.0, 2.0, 4.5, 4.85])],
                               "sample_id bigint, ad_id bigint, bid bigint, forecast double")
    got = exposure.rearrange_by_bid(exposure.adjust_values(df)).orderBy("sample_id").collect()
    assert [r.forecast for r in got] == [1.01, 0.96, 4.51, 5.01]


def test_rearrange_keeps_multiset_and_is_monotone(spark, sf001):
    got = exposure.monotone_rearrange(spark, sf001).toPandas()
    stand_in = (got["sample_id"] % 1000) / 100.0
    for _, g in got.assign(orig=stand_in).groupby("ad_id"):
        assert sorted(g["forecast"]) == sorted(g["orig"])
        s = g.sort_values(["bid", "forecast"])
        assert s["forecast"].is_monotonic_increasing


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_features_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    inp = exposure.ExposureInputs(spark, data_dir)
    daily = {(r.ad_id, r.day): (r.coverage, r.wins) for r in inp.daily.collect()}
    means = exposure.expanding_mean(exposure._sample_days(inp.samples), inp.history()).collect()
    assert means
    for r in means:
        wins = [w for (a, d), (_, w) in daily.items() if a == r.ad_id and d < r.day and w is not None and w > 0]
        assert r.mean_wins == pytest.approx(sum(wins) / len(wins) if wins else 0.0)


def test_end_to_end_forecast(spark, sf001):
    out = exposure.exposure_forecast(spark, sf001).toPandas()
    requests = spark.read.parquet(f"{sf001}/forecast_requests.parquet").toPandas()
    assert sorted(out["sample_id"]) == sorted(requests["sample_id"])
    assert (out["forecast"] >= 0).all()
    for _, g in out.groupby("ad_id"):
        assert g.sort_values(["bid", "forecast"])["forecast"].is_monotonic_increasing


def test_blend_trains_on_all_days_of_dated_ads(spark):
    # Ad 1 is from 2025, ad 2 from the first second of 2026, ad 3 has no creation time.
    ads = spark.createDataFrame([(1, 1767225599), (2, 1767225600), (3, 0)], "ad_id bigint, created_at bigint")
    samples = [(ad, dt.date(2026, 3, day), label) for ad in (1, 2, 3) for day in (1, 20) for label in (0, 4)]
    lively, every = exposure.samples_of_dated_ads(spark.createDataFrame(samples, "ad_id bigint, day date, label bigint"), ads)
    assert sorted((r.ad_id, r.day, r.label) for r in every.collect()) == [s for s in samples if s[0] != 3]
    assert sorted((r.ad_id, r.day, r.label) for r in lively.collect()) == [s for s in samples if s[0] == 2 or s[::2] == (1, 4)]


def test_rule_and_model_are_merged_per_request(spark):
    # Ad 1 has no rule, ad 2 never won, ad 3's rule lies below both of its model forecasts.
    rows = [(1, 1, 64, None, 5.0), (2, 1, 100, None, 4.5), (3, 2, 64, 0.0, 9.0), (4, 3, 64, 3.0, 6.0), (5, 3, 100, 3.0, 7.0)]
    found = exposure.combine_forecasts(spark.createDataFrame(rows, "sample_id bigint, ad_id bigint, bid bigint, rule double, model double"))
    assert {r.sample_id: r.forecast for r in found.collect()} == {1: 4.5125, 2: 5.01, 3: 0.01, 4: 3.01, 5: 3.0125}


def history_rule(spark, data_dir):
    """Each requested ad's mean win rate times its coverage on the last log day, in plain Python."""
    counters = exposure.override_by_request_lists(spark, data_dir).collect()
    rates = {}
    for r in exposure.auction_rollup(spark, data_dir).where("wins IS NOT NULL").collect():
        rates.setdefault(r.ad_id, []).append(r.wins / r.coverage)
    last = spark.read.parquet(f"{data_dir}/auction_log.parquet").agg({"log_day": "max"}).first()[0]
    return {r.ad_id: r.coverage * sum(rates[r.ad_id]) / len(rates[r.ad_id]) for r in counters if r.log_day == last and r.ad_id in rates}


def test_blended_forecast_keeps_to_the_rule(spark, sf001):
    blend = exposure.exposure_blend(spark, sf001)
    assert blend.columns == ["sample_id", "forecast"]
    requests = spark.read.parquet(f"{sf001}/forecast_requests.parquet").select("sample_id", "ad_id", "bid")
    out = blend.join(requests, "sample_id").toPandas()
    rule = history_rule(spark, sf001)
    assert len(out) == requests.count() and 0 < sum(ad in rule for ad in set(out.ad_id)) < out.ad_id.nunique()
    for ad, rows in out.groupby("ad_id"):
        assert rows.sort_values(["bid", "forecast"]).forecast.is_monotonic_increasing
        if ad in rule:
            assert rows.forecast.max() <= rule[ad] + 0.2 + rows.bid.max() ** 0.5 / 800 + 1e-4
        if rule.get(ad) == 0:
            assert ((rows.forecast - rows.bid ** 0.5 / 800).abs() < 1e-4).all()
