"""Field-aware factors: gradients against differences, a planted interaction, and pairs with odd profiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from adlens.plans import lookalike


def test_pairs_keep_every_token(spark, odd):
    pairs, ads, profiles = lookalike._pairs(spark, odd), lookalike._ads(spark, odd), lookalike.profiles_of(spark, odd)
    rows = lookalike.hashed_pair_entries(pairs, ads, profiles)
    bags = [*lookalike.HASH_BAGS, *[b for b in lookalike.INTEREST_BAGS for _ in range(3)]]
    size = sum(F.coalesce(F.size(F.col(b)), F.lit(0)) for b in bags) + sum(F.col(c).isNotNull().cast("int") for c in lookalike.HASH_SCALARS)
    wide = pairs.join(ads, "aid").join(profiles, "uid", "left").select(size.alias("n"))
    assert rows.count() == pairs.join(ads, "aid").count()
    assert rows.agg(F.sum(F.size("slots"))).first()[0] == wide.agg(F.sum("n")).first()[0]
