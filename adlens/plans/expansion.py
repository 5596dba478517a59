"""Audience expansion: for each ad, the users most like those known to belong to its audience."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.plans.lookalike import MERGE_TOKEN_FIELDS_SQL, merge_token_fields, profiles_of
from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

EXPANSION_USERS = 100
# Numbers in the table of tokens by ads that one pass over the users holds: 64 MB.
TABLE_CELLS = 1 << 23
# Tokens looked up at once, times the ads of a pass.
CHUNK_CELLS = 1 << 21


def unit_vectors(tokens: DataFrame, users: DataFrame) -> DataFrame:
    """``uid, token, weight``: rarer tokens weigh more, and each user's weights have length 1."""
    n = users.agg(F.count("*")).scalar()
    rarity = tokens.groupBy("token").agg((F.log((1 + n) / (1 + F.count("*"))) + 1).alias("rarity"))
    weighted = tokens.join(rarity, "token")
    lengths = weighted.groupBy("uid").agg(F.sqrt(F.sum(F.col("rarity") * F.col("rarity"))).alias("length"))
    return weighted.join(lengths, "uid").select("uid", "token", (F.col("rarity") / F.col("length")).alias("weight"))


def _best_users(ads: np.ndarray, vocabulary: np.ndarray, means: np.ndarray, keep: int):
    """Scores user rows ``uid, tokens, weights, paired`` against the ads' mean vectors; a task returns ``keep`` users an ad."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in ads]
        for batch in batches:
            uids = batch.column(0).to_numpy()
            ends = np.cumsum([0, *batch.column(1).value_lengths().to_numpy()])
            tokens, weights = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            place = np.minimum(np.searchsorted(vocabulary, tokens), max(len(vocabulary) - 1, 0))
            known = vocabulary[place] == tokens if len(vocabulary) else np.zeros(len(tokens), bool)
            scores = np.zeros((len(uids), len(ads)))
            owner, place, weights = np.repeat(np.arange(len(uids)), np.diff(ends))[known], place[known], weights[known]
            step = max(1, CHUNK_CELLS // len(ads))
            for at in range(0, len(place), step):
                part = slice(at, at + step)
                first = np.flatnonzero(np.diff(owner[part], prepend=-1))
                scores[owner[part][first]] += np.add.reduceat(weights[part, None] * means[place[part]], first)
            paired = batch.column(3)
            pair_ads = paired.flatten().to_numpy()
            column = np.minimum(np.searchsorted(ads, pair_ads), len(ads) - 1)
            mine = ads[column] == pair_ads
            scores = np.round(scores, 6)
            scores[np.repeat(np.arange(len(uids)), paired.value_lengths().to_numpy())[mine], column[mine]] = -1
            for k in range(len(ads)):
                free = scores[:, k] >= 0
                values, who = np.concatenate([best[k][0], scores[free, k]]), np.concatenate([best[k][1], uids[free]])
                order = np.lexsort((who, -values))[:keep]
                best[k] = values[order], who[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ads, [len(v) for v, _ in best])), pa.array(np.concatenate([u for _, u in best])),
             pa.array(np.concatenate([v for v, _ in best]))], ["aid", "uid", "similarity"])
    return run


def expanded_audiences(pairs: DataFrame, tokens: DataFrame, users: DataFrame, keep: int = EXPANSION_USERS) -> DataFrame:
    """Per ad the ``keep`` users without a row in ``pairs`` that are most like its members (``label`` 1).

    ``pairs`` has ``aid, uid, label``, ``tokens`` one row per ``uid, token`` and ``users`` one per ``uid``.  The similarity is
    the mean cosine to all members, which equals the product with the members' mean vector; so users are compared
    with one vector per ad.  Ads are taken in blocks whose vectors fill at most ``TABLE_CELLS`` numbers (one ad at
    least), and each block is one pass over all users.  Members without tokens count with cosine 0, ties go to the
    smaller uid, and ads without members have no rows.
    """
    vectors = materialize(unit_vectors(tokens, users).withColumn("token", F.xxhash64("token")), "user-vectors")
    members = materialize(pairs.where("label = 1").select("aid", "uid").distinct(), "audience-members")
    sizes = members.groupBy("aid").agg(F.count("*").alias("members"))
    means = materialize(members.join(vectors, "uid").groupBy("aid", "token").agg(F.sum("weight").alias("weight"))
                        .join(sizes, "aid").select("aid", "token", (F.col("weight") / F.col("members")).alias("weight")), "audience-means")
    bags = vectors.groupBy("uid").agg(F.collect_list(F.struct("token", "weight")).alias("bag"))
    paired = pairs.groupBy("uid").agg(F.collect_set("aid").alias("paired"))
    rows = users.join(bags, "uid", "left").join(paired, "uid", "left").select(
        "uid", *[F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(name) for c, name, kind in (
            (F.col("bag.token"), "tokens", "bigint"), (F.col("bag.weight"), "weights", "double"), (F.col("paired"), "paired", "bigint"))])
    rows = materialize(rows, "expansion-users")

    ads = np.sort(np.array([r.aid for r in sizes.select("aid").collect()], np.int64))
    block = max(1, TABLE_CELLS // max(1, means.select("token").distinct().count()))
    found = users.sparkSession.createDataFrame([], "aid bigint, uid bigint, similarity double")
    for at in range(0, len(ads), block):
        part = ads[at:at + block]
        entries = means.where(F.col("aid").between(int(part[0]), int(part[-1]))).toArrow()
        vocabulary, place = np.unique(entries["token"].to_numpy(), return_inverse=True)
        table = np.zeros((len(vocabulary), len(part)))
        table[place, np.searchsorted(part, entries["aid"].to_numpy())] = entries["weight"].to_numpy()
        found = found.unionByName(materialize(rows.mapInArrow(
            _best_users(part, vocabulary, table, keep), "aid bigint, uid bigint, similarity double"), "expansion-candidates"))
    order = Window.partitionBy("aid").orderBy(F.desc("similarity"), "uid")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= keep).select("aid", "position", "uid", "similarity")


def audience_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ad, the users most like its known audience who were never paired with it."""
    return expanded_audiences(read_table(spark, data_dir, "audience_pairs"), merge_token_fields(spark, data_dir).select("uid", "token"),
                              profiles_of(spark, data_dir).select("uid"))


AUDIENCE_EXPANSION_SQL = f"""
WITH users AS (
  SELECT DISTINCT CAST(regexp_extract(line, '(?:^|\\|)uid (\\d+)', 1) AS BIGINT) AS uid FROM user_profiles
), tokens AS (SELECT uid, token FROM ({MERGE_TOKEN_FIELDS_SQL})
), rarity AS (
  SELECT token, ln((1 + (SELECT count(*) FROM users)) / (1 + count(*))) + 1 AS w FROM tokens GROUP BY token
), weighted AS (
  SELECT uid, token, w / sqrt(sum(w * w) OVER (PARTITION BY uid)) AS w FROM tokens JOIN rarity USING (token)
), members AS (SELECT DISTINCT aid, uid FROM audience_pairs WHERE label = 1
), cosines AS (
  SELECT m.uid AS member, c.uid, sum(m.w * c.w) AS cosine
  FROM weighted m JOIN weighted c USING (token) WHERE m.uid IN (SELECT uid FROM members) GROUP BY m.uid, c.uid
), summed AS (
  SELECT aid, c.uid, sum(cosine) AS total FROM members m JOIN cosines c ON c.member = m.uid GROUP BY aid, c.uid
), scored AS (
  SELECT a.aid, u.uid, round(coalesce(total, 0) / a.members, 6) AS similarity
  FROM (SELECT aid, count(*) AS members FROM members GROUP BY aid) a CROSS JOIN users u LEFT JOIN summed s ON s.aid = a.aid AND s.uid = u.uid
  WHERE NOT EXISTS (SELECT 1 FROM audience_pairs p WHERE p.aid = a.aid AND p.uid = u.uid)
), ranked AS (
  SELECT aid, CAST(row_number() OVER (PARTITION BY aid ORDER BY similarity DESC, uid) AS INTEGER) AS position, uid, similarity FROM scored
)
SELECT * FROM ranked WHERE position <= {EXPANSION_USERS}
"""
