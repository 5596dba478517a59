import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.functions import text
from adlens.plans import search
from adlens.sources.sinks import materialize
from tests import bruteforce as bf


def _log(data_dir):
    log = pd.read_parquet(f"{data_dir}/search_log.parquet")
    log = log[log["label"].isna() | log["label"].isin(["0", "1"])].copy()
    log["prefix"] = log["prefix"].map(bf.norm_prefix)
    return log


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_worked_examples(spark):
    df = spark.createDataFrame([("ab", "abc"), ("ab", "cab"), ("ab", "cabc"), ("ab", "xyz"), ("aab", "abc"),
                                ("小米手机", "小米6")], "p string, t string")
    got = df.select(text.match_position("p", "t").alias("pos"), text.char_overlap("p", "t").alias("o"),
                    F.levenshtein("p", "t").alias("d")).collect()
    assert [r.pos for r in got[:4]] == [0, 1, 2, -1]
    o = got[4].o
    assert (round(o.recall, 6), round(o.precision, 6), o.accuracy) == (0.664452, 0.664452, 0.5)
    assert got[5].d == 2


def test_rewrite_example(spark):
    # Invented suggestion object for the test.
    df = spark.createDataFrame([("ipone", '{"iphone8": "0.5", "iphonex": "0.4", "ipad": "0.01"}')], "p string, q string")
    staged = df.withColumn("e", text.suggestion_entries("q"))
    assert text.with_rewritten_prefix(staged, "p", "e").select("rewritten").first()[0] == "iphone"


def test_clean_search_log(spark, data_dir):
    got = search.clean_search_log(spark, data_dir).toPandas()
    log = _log(data_dir)
    assert len(got) == len(log)
    exp = {(r.log_id, r.prefix, len(bf.parse_suggestions(r.query_prediction))) for r in log.itertuples()}
    assert {(r.log_id, r.prefix, r.n_suggestions) for r in got.itertuples()} == exp
    for r in got.head(50).itertuples():
        assert r.prefix_len == len(r.prefix)


def test_consensus_and_rewrite(spark, data_dir):
    log = _log(data_dir)
    cons = search.suggestion_consensus(spark, data_dir).toPandas()
    for r in cons.itertuples():
        s = bf.ranked(bf.parse_suggestions(r.query_prediction))
        assert r.consensus == (bf.lcs(s[0][0], s[1][0]) if len(s) >= 2 else ""), r
    rew = search.rewrite_queries(spark, data_dir).toPandas()
    assert len(rew) == len(log[["prefix", "query_prediction"]].drop_duplicates())
    for r in rew.itertuples():
        q = None if r.query_prediction is None else r.query_prediction
        assert r.rewritten == bf.rewrite(r.prefix, q), r


def test_title_matching(spark, data_dir):
    top = search.top_suggestion_overlap(spark, data_dir).toPandas()
    for r in top.itertuples():
        s = bf.ranked(bf.parse_suggestions(r.query_prediction))
        if not s:
            exp = (-1, -1, -1)
        elif (s[0][1] or 0) < 0.1:
            exp = (0, 0, 0)
        else:
            exp = bf.overlap(s[0][0], r.title)
        assert all(bf.isclose(a, b) for a, b in zip((r.recall, r.precision, r.accuracy), exp)), r
    sug = search.title_suggested(spark, data_dir).toPandas()
    for r in sug.itertuples():
        s = bf.parse_suggestions(r.query_prediction)
        exp = int(any(t.lower() == r.title.lower() and p is not None and p > 0.1 for t, p in s))
        assert r.suggested == exp
    dist = search.query_title_distance(spark, data_dir).toPandas()
    for r in dist.head(300).itertuples():
        assert r.distance == bf.edit_distance(r.prefix, r.title)


def test_oof_click_stats(spark, data_dir):
    got = search.oof_click_stats(spark, data_dir).toPandas()
    log = _log(data_dir).reset_index(drop=True)
    log["label"] = log["label"].astype("Int64")
    log["is_train"] = log["source_file"] == "train"
    log["fold"] = [bf.fold_of(i) if t else -1 for i, t in zip(log["log_id"], log["is_train"])]
    assert len(got) == 6 * len(log)
    for name, cols in search.CLICK_KEYS.items():
        log["key"] = log[cols].astype(str).agg("_".join, axis=1)
        src = log[log["is_train"] & log["label"].notna()]
        expected = []
        for fold, grp in log.groupby("fold"):
            pool = src if fold == -1 else src[src["fold"] != fold]
            stats = pool.groupby("key")["label"].agg(["sum", "count"])
            m = grp.join(stats, on="key")
            seen = m["count"].notna()
            ctr = m["sum"] / (m["count"] + 3)
            fill_ctr = ctr[seen].mean()
            fill_c, fill_n = m.loc[seen, "sum"].median(), m.loc[seen, "count"].median()
            for c, n, t, train in zip(m["sum"], m["count"], ctr, m["is_train"]):
                s = not pd.isna(n)
                c = float(c) if s else fill_c
                n = float(n) if s else fill_n
                t = float(t) if s else fill_ctr
                scale = 1.0 if train else 0.8
                expected.append((math.floor(scale * c), math.floor(scale * n), round(t, 9)))
        rows = got[got["key_name"] == name]
        have = sorted((int(r.clicks), int(r.n), round(r.ctr, 9)) for r in rows.itertuples())
        assert have == sorted(expected), name


def test_search_features_agree_with_parts(spark, sf001):
    feats = search.search_features(spark, sf001)
    log = _log(sf001)
    assert feats.count() == log["log_id"].nunique() == feats.select("log_id").distinct().count()
    rows = search.clean_rows(spark.read.parquet(f"{sf001}/search_log.parquet")).select("log_id", "prefix", "title")
    pos = search.match_position(spark, sf001)
    joined = feats.select("log_id", F.col("position").alias("got"), "distance").join(rows.distinct(), "log_id").join(
        pos, ["prefix", "title"])
    assert joined.filter(F.col("position") != F.col("got")).count() == 0
    assert joined.filter(F.col("distance") != F.levenshtein("prefix", "title")).count() == 0
    clicks = search.oof_click_stats(spark, sf001).filter(F.col("key_name") == "prefix").select(
        "log_id", F.col("ctr").alias("_ctr"))
    both = feats.join(clicks, "log_id")
    assert both.filter(~F.col("prefix_ctr").eqNullSafe(F.col("_ctr"))).count() == 0


def test_click_decisions_cover_the_test_rows(spark, data_dir):
    out = search.fit_search_click_model(spark, data_dir).toPandas()
    log = _log(data_dir)
    assert sorted(out.log_id) == sorted(log[log.source_file == "test"].log_id.unique())
    assert out.p.between(0, 1).all() and out.predicted.isin([0, 1]).all()


def test_suggestions_are_read_once_a_row(spark, capsys):
    rows = spark.createDataFrame([('{"a": "0.5", "b": "0.2", "a": "0.1"}',)], "q string").select(text.suggestion_entries("q").alias("entries"))
    capsys.readouterr()
    rows.explain()
    assert len(re.findall("from_json", capsys.readouterr().out)) == 1


def test_click_models_share_stored_feature_vectors(spark, sf001):
    rows = materialize(search.search_features(spark, sf001), "search-features")
    made = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def seen(length):
        made.add(1)
        return length

    search.train_search_model(rows.withColumn("prefix_len", seen("prefix_len")), k=2, max_iter=1)
    assert made.value == rows.count()


def test_repeated_suggestions_are_merged(spark):
    rows = spark.createDataFrame([('{"a": "0.5", "b": "0.2", "a": "0.1"}',), ('{"c": "0.3", "d": "x"}',), ("{}",), (None,)], "q string")
    got = [[tuple(e) for e in r.e] for r in rows.select(text.suggestion_entries("q").alias("e")).collect()]
    assert got == [[("a", 0.1, 0), ("b", 0.2, 1)], [("c", 0.3, 0), ("d", None, 1)], [], []]
