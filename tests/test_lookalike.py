"""Lookalike jobs checked against plain Python over the raw tables."""

import re

import pandas as pd
import pytest

from adlens.plans import lookalike
from tests import bruteforce as bf


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_worked_hash(spark):
    df = spark.createDataFrame([("age_1",)], "t string")
    got = df.select(lookalike.field_entry(0, df["t"]).alias("e")).first().e
    assert got == "0:151914:1"


def test_hash_token_crosses(spark, data_dir):
    got = lookalike.hash_token_crosses(spark, data_dir).toPandas()
    pairs = pd.read_parquet(f"{data_dir}/audience_pairs.parquet")
    ads = pd.read_parquet(f"{data_dir}/audience_ads.parquet").set_index("aid")
    lines = pd.read_parquet(f"{data_dir}/user_profiles.parquet")["line"]
    profiles = {}
    for line in sorted(lines):
        groups = bf.profile_groups(line)
        profiles[int(groups["uid"][0])] = groups
    assert len(got) == len(pairs[pairs["aid"].isin(ads.index)])
    first = len(lookalike.HASH_SCALARS) + len(lookalike.HASH_BAGS)
    for r in got.sample(n=min(200, len(got)), random_state=1).itertuples():
        prof = profiles.get(r.uid, {})
        ad = ads.loc[r.aid]
        expected = []
        for j, bag in enumerate(lookalike.INTEREST_BAGS):
            for tok in prof.get(bag, []):
                for anchor, value in (("aid", r.aid), ("ad_category_id", ad["ad_category_id"]),
                                      ("product_type", ad["product_type"])):
                    expected.append(bf.field_entry(first + j, f"{anchor}_{value}_{bag}_{tok}"))
        assert r.crosses == " ".join(expected)


def _profiles(data_dir):
    lines = pd.read_parquet(f"{data_dir}/user_profiles.parquet")["line"]
    profiles = {}
    for line in sorted(lines):
        groups = bf.profile_groups(line)
        profiles[int(groups["uid"][0])] = groups
    return profiles


def test_pad_sequences(spark, data_dir):
    got = lookalike.pad_sequences(spark, data_dir).toPandas()
    pairs = pd.read_parquet(f"{data_dir}/audience_pairs.parquet")
    profiles = _profiles(data_dir)
    counts = {}
    for uid in pairs["uid"]:
        for j, bag in enumerate(lookalike.SEQUENCE_BAGS):
            for tok in profiles.get(uid, {}).get(bag, []):
                key = f"{j}_{tok}"
                counts[key] = counts.get(key, 0) + 1
    vocab = {t: i + 1 for i, t in enumerate(sorted(t for t, n in counts.items() if n >= 101))}
    unknown = len(vocab) + 1
    assert len(got) == len(pairs)
    for r in got.sample(n=min(300, len(got)), random_state=2).itertuples():
        prof = profiles.get(r.uid, {})
        for j, bag in enumerate(lookalike.SEQUENCE_BAGS):
            toks = sorted(prof.get(bag, [])[:6])
            ids = [vocab.get(f"{j}_{t}", unknown) for t in toks]
            assert list(r.sequences[j]) == ids + [0] * (6 - len(ids))


def test_index_features_space(spark, data_dir):
    got = lookalike.index_features(spark, data_dir).toPandas()
    assert len(got) == len(pd.read_parquet(f"{data_dir}/audience_pairs.parquet"))
    n = len(lookalike.INDEX_FIELDS)
    assert all(len(ix) == n and list(ix) == sorted(ix) and len(set(ix)) == n for ix in got["indices"])
    assert all(list(v) == [1.0] * n for v in got["values"].head(50))
    firsts = got["indices"].map(lambda ix: ix[0])
    assert firsts.min() == 0


def test_hash_fields_lines(spark, data_dir):
    got = lookalike.hash_fields(spark, data_dir).toPandas()
    pairs = pd.read_parquet(f"{data_dir}/audience_pairs.parquet")
    ads = pd.read_parquet(f"{data_dir}/audience_ads.parquet").set_index("aid")
    profiles = _profiles(data_dir)
    assert len(got) == len(pairs[pairs["aid"].isin(ads.index)])
    labels = pairs.groupby(["aid", "uid"])["label"].apply(set).to_dict()
    for r in got.sample(n=min(200, len(got)), random_state=3).itertuples():
        prof = profiles.get(r.uid, {})
        ad = ads.loc[r.aid]
        entries = []
        for i, name in enumerate(lookalike.HASH_SCALARS):
            if name == "aid":
                value = r.aid
            elif name in ad.index:
                value = ad[name]
            else:
                text = " ".join(prof.get(name, []))
                value = int(text) if text.lstrip("-").isdigit() else None
            if value is not None and not (isinstance(value, float) and pd.isna(value)):
                entries.append(bf.field_entry(i, f"{name}_{int(value)}"))
        for j, bag in enumerate(lookalike.HASH_BAGS):
            entries += [bf.field_entry(len(lookalike.HASH_SCALARS) + j, f"{bag}_{t}") for t in prof.get(bag, [])]
        label, _, rest = r.line.partition(" ")
        assert rest == " ".join(entries)
        assert int(label) in {1 if lab == 1 else 0 for lab in labels[(r.aid, r.uid)]}


def test_lookalike_features_keep_pair_rows(spark, odd):
    feats = lookalike.lookalike_features(spark, odd)
    pairs = pd.read_parquet(f"{odd}/audience_pairs.parquet")
    ads = pd.read_parquet(f"{odd}/audience_ads.parquet")
    assert feats.count() == len(pairs[pairs["aid"].isin(ads["aid"])])
    got = feats.groupBy("part").count().toPandas().set_index("part")["count"].to_dict()
    assert got.get("score", 0) == int(pairs["label"].isna().sum())


def _plan_nodes(df, capsys, node: str) -> list[str]:
    """The texts of all nodes of one kind in the physical plan."""
    capsys.readouterr()
    df.explain("formatted")
    return [part for part in capsys.readouterr().out.split("\n\n") if re.match(rf"\(\d+\) {node}\b", part.strip())]


def test_cross_stats_shuffle_no_row_per_cross(spark, sf001, capsys):
    rows = lookalike.cross_stats_table(lookalike._pairs(spark, sf001), lookalike._ads(spark, sf001), lookalike.profiles_of(spark, sf001))
    moved = [n for kind in ("Exchange", "Sort") for n in _plan_nodes(rows, capsys, kind)]
    assert moved and not [n for n in moved if "uid#" in n and re.search(r"(raw_key|cross_key)#", n)]


def test_token_crosses_are_made_without_a_row_per_token(spark, sf001, capsys):
    # The only rows multiplied are repeats of a pair.
    assert len(_plan_nodes(lookalike.hash_token_crosses(spark, sf001), capsys, "Generate")) == 1


def test_token_rates_shuffle_no_token_per_pair(spark, sf001, capsys):
    rows = lookalike.lookalike_features(spark, sf001)
    moved = [n for kind in ("Exchange", "Sort") for n in _plan_nodes(rows, capsys, kind)]
    assert moved and not [n for n in moved if "aid#" in n and re.search(r"(token|feature)#", n)]


def test_hashed_lines_hash_nothing_per_pair(spark, sf001, capsys):
    lines = lookalike.field_aware_lines(lookalike._pairs(spark, sf001), lookalike._ads(spark, sf001), lookalike.profiles_of(spark, sf001))
    steps = _plan_nodes(lines, capsys, "Project")
    assert [n for n in steps if "md5(" in n] and not [n for n in steps if "md5(" in n and "label#" in n]


def test_token_rates_of_a_user_stay_in_place(spark, sf001, capsys):
    assert not [n for n in _plan_nodes(lookalike.lookalike_features(spark, sf001), capsys, "Exchange") if "bag#" in n]


@pytest.mark.parametrize("job", [lookalike.prune_tokens_per_group, lookalike.index_features])
def test_pair_rows_are_not_put_together_again(spark, sf001, capsys, job):
    assert not [n for n in _plan_nodes(job(spark, sf001), capsys, "Exchange") if re.search(r"hashpartitioning\(aid#\d+L?, uid#", n)]
