"""The conversion feature table against plain Python over its own one-row-per-instance input."""

from adlens.plans import conversion
from adlens.sources.tables import read_table


def test_conversion_features(spark, odd):
    feats = conversion.conversion_features(spark, odd).toPandas().set_index("instance_id")
    rows = conversion.model_rows(read_table(spark, odd, "conversion_log")).select(
        "instance_id", "user_id", "context_timestamp", "context_page_id").toPandas()
    assert len(feats) == len(rows) == rows["instance_id"].nunique()
    for _, g in rows.sort_values(["context_timestamp", "instance_id"]).groupby("user_id"):
        prev_ts, prev_page = None, None
        for k, r in enumerate(g.itertuples(), start=1):
            f = feats.loc[r.instance_id]
            gap = 0 if prev_ts is None or r.context_timestamp - prev_ts > 1800 else r.context_timestamp - prev_ts
            adv = 0 if prev_page is None or r.context_page_id - prev_page < 0 else r.context_page_id - prev_page
            assert (f.gap, f.advance, f.user_ordinal, f.user_clicks) == (gap, adv, k, len(g))
            assert f.duration == (gap + 1) / (adv + 1)
            prev_ts, prev_page = r.context_timestamp, r.context_page_id
