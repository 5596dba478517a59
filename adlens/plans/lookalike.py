"""Jobs over audience candidates (does this user belong to this ad's audience?).

``audience_pairs`` holds one row per (ad, user) candidate with label 1, -1 or
NULL (to score); ``audience_ads`` describes the ads and ``user_profiles``
holds one raw ``name v1 v2|...`` line per user.
"""

from __future__ import annotations

import itertools
import logging
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.columns import one_row
from adlens.functions.hashing import hash_fold, hash_unit, md5_mod
from adlens.operators import crosses, encoding, factor_machine, field_factors, metrics, models, vectors
from adlens.operators.encoding import SCORE_FOLD
from adlens.session import new_output_dir
from adlens.sources.logs import PROFILE_BAGS, PROFILE_SCALARS, parse_profiles
from adlens.sources.sinks import format_fixed, materialize, write_delimited, write_lines, write_table
from adlens.sources.store import stored_table
from adlens.sources.tables import read_table

log = logging.getLogger(__name__)

AD_ATTRS = ["advertiser_id", "campaign_id", "creative_size", "ad_category_id", "product_id", "product_type"]
SEGMENT_CAP = 2_500_000
SHARD_ROWS = 8_500_000


def _pairs(spark, data_dir):
    return read_table(spark, data_dir, "audience_pairs")


def _ads(spark, data_dir):
    return read_table(spark, data_dir, "audience_ads")


def profiles_of(spark, data_dir) -> DataFrame:
    return parse_profiles(read_table(spark, data_dir, "user_profiles"))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per user from the profile lines; the table is written and read back."""
    return materialize(profiles_of(spark, data_dir), "profile_table")


def normalized_labels(pairs: DataFrame) -> DataFrame:
    """Label 1 stays 1, -1 becomes 0, NULL stays NULL; split 'score' for NULL labels else 'train'."""
    label = F.when(F.col("label") == 1, F.lit(1)).when(F.col("label").isNotNull(), F.lit(0))
    return pairs.select("aid", "uid", label.cast("int").alias("label"),
                        F.when(F.col("label").isNull(), F.lit("score")).otherwise(F.lit("train")).alias("split"))


def normalize_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience labels mapped to 0/1 with score rows marked."""
    return normalized_labels(_pairs(spark, data_dir))


NORMALIZE_PAIR_LABELS_SQL = """
SELECT aid, uid, CAST(CASE WHEN label = 1 THEN 1 WHEN label IS NOT NULL THEN 0 END AS INTEGER) AS label,
       CASE WHEN label IS NULL THEN 'score' ELSE 'train' END AS split
FROM audience_pairs
"""


def restrict_profiles_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of users found in the audience pairs, with their pair row counts."""
    counts = _pairs(spark, data_dir).groupBy("uid").agg(F.count(F.lit(1)).alias("pair_rows"))
    return profiles_of(spark, data_dir).select("uid").join(counts, "uid")


RESTRICT_PROFILES_TO_PAIRS_SQL = """
WITH u AS (SELECT DISTINCT CAST(regexp_extract(line, '(?:^|\\|)uid (\\d+)', 1) AS BIGINT) AS uid FROM user_profiles)
SELECT u.uid, count(*) AS pair_rows FROM u JOIN audience_pairs p ON p.uid = u.uid GROUP BY u.uid
"""


def enriched_pairs(spark, data_dir, pairs: DataFrame | None = None) -> DataFrame:
    """Pairs with their ad attributes (inner join) and the user's scalar profile fields (left join)."""
    pairs = _pairs(spark, data_dir) if pairs is None else pairs
    ads = _ads(spark, data_dir).select("aid", *AD_ATTRS)
    scalars = profiles_of(spark, data_dir).select("uid", *PROFILE_SCALARS)
    return pairs.join(ads, "aid").join(scalars, "uid", "left")


ENRICH_COLUMNS = ["aid", "uid", "label", *AD_ATTRS, "age", "gender", "education", "consumptionAbility", "LBS",
                  "carrier", "house"]


def enrich_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad attributes and user scalar fields attached to every pair row."""
    return enriched_pairs(spark, data_dir).select(*ENRICH_COLUMNS)


def _duck_scalar(name):
    return f"TRY_CAST(regexp_extract(line, '(?:^|\\|){name} ([^|]*)', 1) AS BIGINT) AS {name}"


DUCK_PROFILES = ("SELECT DISTINCT CAST(regexp_extract(line, '(?:^|\\|)uid (\\d+)', 1) AS BIGINT) AS uid, "
                 + ", ".join(_duck_scalar(s) for s in PROFILE_SCALARS) + " FROM user_profiles")

ENRICH_PAIRS_SQL = f"""
WITH prof AS ({DUCK_PROFILES})
SELECT p.aid, p.uid, p.label, {", ".join("a." + c for c in AD_ATTRS)}, prof.age, prof.gender, prof.education,
       prof.consumptionAbility, prof.LBS, prof.carrier, prof.house
FROM audience_pairs p JOIN audience_ads a ON a.aid = p.aid LEFT JOIN prof ON prof.uid = p.uid
"""


def sample_split(spark: SparkSession, data_dir: str, keep: float = 0.65, train_share: float = 0.9) -> DataFrame:
    """Seeded 65% subsample of the labelled pairs, split 90/10 into train and valid by a hash of (aid, uid)."""
    pairs = _pairs(spark, data_dir).filter(F.col("label").isNotNull())
    key = F.concat_ws("_", F.col("aid").cast("string"), F.col("uid").cast("string"))
    kept = pairs.filter(hash_unit(key, "sample") < keep)
    part = F.when(hash_unit(key, "part") < train_share, F.lit("train")).otherwise(F.lit("valid"))
    return kept.select("aid", "uid", "label", part.alias("part"))


SAMPLE_SPLIT_SQL = """
WITH k AS (
  SELECT aid, uid, label, CAST(aid AS VARCHAR) || '_' || CAST(uid AS VARCHAR) AS key
  FROM audience_pairs WHERE label IS NOT NULL
)
SELECT aid, uid, label,
       CASE WHEN ('0x' || substr(md5('part:' || key), 1, 8))::BIGINT / 4294967296.0 < 0.9 THEN 'train' ELSE 'valid' END
         AS part
FROM k WHERE ('0x' || substr(md5('sample:' || key), 1, 8))::BIGINT / 4294967296.0 < 0.65
"""


DUCK_PROFILE_LINES = """
  SELECT TRY_CAST(regexp_extract(line, '(?:^|\\|)uid (\\d+)', 1) AS BIGINT) AS uid, max(line) AS line
  FROM user_profiles GROUP BY 1
"""


def _duck_bag(field: str) -> str:
    """A profile bag as a DuckDB list: NULL when the group is absent, tokens in line order."""
    return (f"CASE WHEN regexp_matches(line, '(^|\\|){field}( |\\||$)') THEN list_filter(string_split("
            f"regexp_extract(line, '(?:^|\\|){field} ([^|]*)', 1), ' '), lambda x: x <> '') END")


def ad_row_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("aid").agg(F.count(F.lit(1)).alias("rows"))


def pack_segments(counts: DataFrame, cap: int = SEGMENT_CAP) -> DataFrame:
    """Greedy packing of ads (rows descending, aid ascending) into segments of at most ``cap`` rows.

    The packing is sequential by nature; it runs over the per-ad count table,
    whose size is bounded by the ad dimension (one row per ad), as a single
    ``aggregate`` over the sorted counts.
    """
    ordered = counts.agg(F.array_sort(F.collect_list(F.struct((-F.col("rows")).alias("neg"), "aid", "rows")))
                         .alias("_ads"))
    init = F.struct(F.lit(-1).alias("seg"), F.lit(0).cast("bigint").alias("total"),
                    F.array().cast("array<struct<aid:bigint,rows:bigint,segment:int>>").alias("out"))

    def step(acc, ad):
        new = (acc["seg"] < 0) | (acc["total"] + ad["rows"] > cap)
        seg = F.when(new, acc["seg"] + 1).otherwise(acc["seg"])
        total = F.when(new, ad["rows"]).otherwise(acc["total"] + ad["rows"])
        entry = F.struct(ad["aid"].alias("aid"), ad["rows"].alias("rows"), seg.cast("int").alias("segment"))
        return F.struct(seg.alias("seg"), total.alias("total"), F.concat(acc["out"], F.array(entry)).alias("out"))

    packed = ordered.select(F.aggregate("_ads", init, step)["out"].alias("_out"))
    return packed.select(F.inline("_out"))


def capacity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads packed into segments of at most 2.5 million pair rows, largest ads first."""
    return pack_segments(ad_row_counts(_pairs(spark, data_dir)))


CAPACITY_SEGMENTS_SQL = """
WITH RECURSIVE c AS (
  SELECT aid, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, aid) AS rn
  FROM audience_pairs GROUP BY aid
), walk AS (
  SELECT rn, aid, rows, 0 AS segment, rows AS total FROM c WHERE rn = 1
  UNION ALL
  SELECT c.rn, c.aid, c.rows,
         CASE WHEN w.total + c.rows > 2500000 THEN w.segment + 1 ELSE w.segment END,
         CASE WHEN w.total + c.rows > 2500000 THEN c.rows ELSE w.total + c.rows END
  FROM walk w JOIN c ON c.rn = w.rn + 1
)
SELECT aid, rows, CAST(segment AS INTEGER) AS segment FROM walk
"""


def sharded_pair_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs written as one folder per ad segment with at most 8.5 million rows per file.

    Returns the row count of each segment folder as read back from the files.
    """
    pairs = _pairs(spark, data_dir)
    segments = pack_segments(ad_row_counts(pairs)).select("aid", "segment")
    tagged = pairs.join(F.broadcast(segments), "aid")
    path = new_output_dir(spark, "audience_shards")
    # Rebalancing splits a partition that holds too many bytes, so several tasks write a large segment.
    write_table(tagged.hint("rebalance", "segment"), path, partition_by=["segment"], max_records_per_file=SHARD_ROWS)
    return spark.read.parquet(path).groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))


SHARDED_PAIR_EXPORT_SQL = CAPACITY_SEGMENTS_SQL.replace(
    "SELECT aid, rows, CAST(segment AS INTEGER) AS segment FROM walk",
    "SELECT CAST(segment AS INTEGER) AS segment, CAST(sum(rows) AS BIGINT) AS rows FROM walk GROUP BY segment")


def _bag_stage(spark, data_dir, field: str) -> DataFrame:
    return profiles_of(spark, data_dir).select("uid", field)


def _rebuild_bags(exploded: DataFrame, keys: list[str], field: str) -> DataFrame:
    """Bags rebuilt in token order from ``keys..., _pos, _tok`` rows."""
    return (exploded.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_kept"))
            .select(*keys, F.transform("_kept", lambda e: e["_tok"]).alias(f"_kept_{field}")))


def prune_rare_tokens(spark: SparkSession, data_dir: str, field: str = "interest2", min_count: int = 11) -> DataFrame:
    """Each profile's ``field`` bag keeps, in order, tokens with more than 10 occurrences over all profiles."""
    prof = _bag_stage(spark, data_dir, field)
    exploded = prof.select("uid", F.posexplode(field).alias("_pos", "_tok"))
    vocab = exploded.groupBy("_tok").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_count).select("_tok")
    kept = _rebuild_bags(exploded.join(vocab, "_tok"), ["uid"], field)
    out = prof.join(kept, "uid", "left")
    bag = F.when(F.col(field).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(f"_kept_{field}"), F.array().cast("array<string>")))
    return out.select("uid", bag.alias(field))


PRUNE_RARE_TOKENS_SQL = f"""
WITH p AS (SELECT uid, {_duck_bag('interest2')} AS bag FROM ({DUCK_PROFILE_LINES}) WHERE uid IS NOT NULL),
t AS (SELECT uid, unnest(bag) AS tok, generate_subscripts(bag, 1) AS pos FROM p),
v AS (SELECT tok FROM t GROUP BY tok HAVING count(*) >= 11),
kept AS (SELECT uid, list(t.tok ORDER BY pos) AS toks FROM t JOIN v ON v.tok = t.tok GROUP BY uid)
SELECT p.uid, CASE WHEN p.bag IS NULL THEN NULL ELSE coalesce(kept.toks, []::VARCHAR[]) END AS interest2
FROM p LEFT JOIN kept ON kept.uid = p.uid
"""


def keep_positive_tokens(spark: SparkSession, data_dir: str, field: str = "kw1") -> DataFrame:
    """Each profile's ``kw1`` keeps, in order, tokens found at least 60 times over positive pair rows."""
    threshold = 60 if field in ("kw1", "kw2", "topic1", "topic2") else 20
    prof = _bag_stage(spark, data_dir, field)
    positives = _pairs(spark, data_dir).filter(F.col("label") == 1).groupBy("uid").agg(F.count(F.lit(1)).alias("_w"))
    exploded = prof.select("uid", F.posexplode(field).alias("_pos", "_tok"))
    vocab = (exploded.join(positives, "uid").groupBy("_tok").agg(F.sum("_w").alias("_n"))
             .filter(F.col("_n") >= threshold).select("_tok"))
    kept = _rebuild_bags(exploded.join(vocab, "_tok"), ["uid"], field)
    out = prof.join(kept, "uid", "left")
    bag = F.when(F.col(field).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(f"_kept_{field}"), F.array().cast("array<string>")))
    return out.select("uid", bag.alias(field))


KEEP_POSITIVE_TOKENS_SQL = f"""
WITH p AS (SELECT uid, {_duck_bag('kw1')} AS bag FROM ({DUCK_PROFILE_LINES}) WHERE uid IS NOT NULL),
t AS (SELECT uid, unnest(bag) AS tok, generate_subscripts(bag, 1) AS pos FROM p),
w AS (SELECT uid, count(*) AS w FROM audience_pairs WHERE label = 1 GROUP BY uid),
v AS (SELECT tok FROM t JOIN w ON w.uid = t.uid GROUP BY tok HAVING sum(w.w) >= 60),
kept AS (SELECT uid, list(t.tok ORDER BY pos) AS toks FROM t JOIN v ON v.tok = t.tok GROUP BY uid)
SELECT p.uid, CASE WHEN p.bag IS NULL THEN NULL ELSE coalesce(kept.toks, []::VARCHAR[]) END AS kw1
FROM p LEFT JOIN kept ON kept.uid = p.uid
"""


def prune_tokens_per_group(spark: SparkSession, data_dir: str, field: str = "interest1") -> DataFrame:
    """Per ad, bags keep tokens whose count over the ad's training rows exceeds max(30, 0.0003 x ad rows).

    The tokens to keep are one short list per ad: the threshold grows with the
    ad's rows, so a list has at most some thousand times the tokens of a mean bag.
    Every pair row filters its own bag by that list.
    """
    pairs = _pairs(spark, data_dir)
    ad_rows = pairs.groupBy("aid").agg(F.count(F.lit(1)).alias("_rows"), F.count("label").alias("_train"))
    prof = _bag_stage(spark, data_dir, field)
    labelled = pairs.filter(F.col("label").isNotNull()).select("aid", "uid")
    counts = (labelled.join(prof, "uid").select("aid", F.explode(field).alias("_tok"))
              .groupBy("aid", "_tok").agg(F.count(F.lit(1)).alias("_n")))
    frequent = (counts.join(ad_rows, "aid").filter(F.col("_n") > F.greatest(F.lit(30), F.floor(F.col("_rows") * 0.0003)))
                .groupBy("aid").agg(F.collect_list("_tok").alias("_keep")))
    lists = materialize(ad_rows.join(frequent, "aid", "left").select("aid", "_train", F.coalesce(
        "_keep", F.array().cast("array<string>")).alias("_keep")), "frequent_tokens")
    bag = F.when(F.col("_train") == 0, F.col(field)).otherwise(F.filter(field, lambda t: F.array_contains("_keep", t)))
    return pairs.select("aid", "uid").join(prof, "uid", "left").join(lists, "aid").select("aid", "uid", bag.alias(field))


PRUNE_TOKENS_PER_GROUP_SQL = f"""
WITH p AS (SELECT uid, {_duck_bag('interest1')} AS bag FROM ({DUCK_PROFILE_LINES}) WHERE uid IS NOT NULL),
pp AS (SELECT aid, uid, count(*) AS copies, count(label) AS labelled FROM audience_pairs GROUP BY aid, uid),
ad AS (SELECT aid, sum(copies) AS rows, sum(labelled) AS train FROM pp GROUP BY aid),
t AS (SELECT pp.aid, pp.uid, pp.labelled, unnest(p.bag) AS tok, generate_subscripts(p.bag, 1) AS pos
      FROM pp JOIN p ON p.uid = pp.uid),
c AS (SELECT t.aid, t.tok FROM t JOIN ad ON ad.aid = t.aid WHERE t.labelled > 0
      GROUP BY t.aid, t.tok, ad.rows HAVING sum(t.labelled) > greatest(30, floor(ad.rows * 0.0003))),
kept AS (SELECT t.aid, t.uid, list(t.tok ORDER BY t.pos) AS toks FROM t JOIN c ON c.aid = t.aid AND c.tok = t.tok
         GROUP BY t.aid, t.uid)
SELECT r.aid, r.uid,
       CASE WHEN p.bag IS NULL OR ad.train = 0 THEN p.bag ELSE coalesce(kept.toks, []::VARCHAR[]) END AS interest1
FROM audience_pairs r JOIN ad ON ad.aid = r.aid
LEFT JOIN p ON p.uid = r.uid
LEFT JOIN kept ON kept.aid = r.aid AND kept.uid = r.uid
"""


def merge_token_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest tokens of the five interest fields as one bag of 'i_token' entries with counts."""
    prof = profiles_of(spark, data_dir)
    def prefixed(i: int):
        return lambda t: F.concat(F.lit(f"{i}_"), t)

    merged = F.flatten(F.array(*[F.transform(F.coalesce(F.col(f"interest{i}"), F.array().cast("array<string>")),
                                             prefixed(i)) for i in range(1, 6)]))
    return (prof.select("uid", F.explode(merged).alias("token")).groupBy("uid", "token")
            .agg(F.count(F.lit(1)).alias("n")))


MERGE_TOKEN_FIELDS_SQL = """
WITH prof AS (
  SELECT CAST(regexp_extract(line, '(?:^|\\|)uid (\\d+)', 1) AS BIGINT) AS uid, max(line) AS line
  FROM user_profiles GROUP BY 1
), toks AS (
  """ + " UNION ALL ".join(
    f"SELECT uid, '{i}' AS field, unnest(string_split(regexp_extract(line, '(?:^|\\|)interest{i} ([^|]*)', 1), ' ')) "
    f"AS t FROM prof WHERE uid IS NOT NULL" for i in range(1, 6)) + """
)
SELECT uid, field || '_' || t AS token, count(*) AS n FROM toks WHERE t <> '' GROUP BY uid, field || '_' || t
"""


def multi_hot(spark: SparkSession, data_dir: str, field: str = "interest1",
              values: tuple = tuple(str(i) for i in range(1, 11))) -> DataFrame:
    """Token count and whole-token 0/1 flags of chosen values of each profile's interest bag."""
    prof = profiles_of(spark, data_dir)
    bag = F.col(field)
    return prof.select("uid", F.coalesce(F.size(bag), F.lit(0)).cast("int").alias("n_tokens"),
                       *[F.when(F.array_contains(bag, v), 1).otherwise(0).alias(f"flag_{v}") for v in values])


def canonical_bags(spark: SparkSession, data_dir: str, fields: tuple = ("ct", "os", "marriageStatus")) -> DataFrame:
    """Bags sorted as strings and joined with spaces, so equal token sets match as one category."""
    prof = profiles_of(spark, data_dir)
    return prof.select("uid", *[F.array_join(F.array_sort(F.col(f)), " ").alias(f) for f in fields])


MULTI_HOT_SQL = f"""
SELECT uid, CAST(coalesce(len({_duck_bag('interest1')}), 0) AS INTEGER) AS n_tokens,
       {", ".join(f"CASE WHEN list_contains({_duck_bag('interest1')}, '{v}') THEN 1 ELSE 0 END AS flag_{v}"
                  for v in range(1, 11))}
FROM ({DUCK_PROFILE_LINES}) WHERE uid IS NOT NULL
"""

CANONICAL_BAGS_SQL = f"""
SELECT uid, {", ".join(f"array_to_string(list_sort({_duck_bag(f)}), ' ') AS {f}" for f in ("ct", "os", "marriageStatus"))}
FROM ({DUCK_PROFILE_LINES}) WHERE uid IS NOT NULL
"""


PROFILE_TABLE_SQL = f"""
SELECT uid, {", ".join(f"TRY_CAST(regexp_extract(line, '(?:^|\\|){c} ([^|]*)', 1) AS BIGINT) AS {c}"
                       for c in PROFILE_SCALARS)},
       {", ".join(f"{_duck_bag(b)} AS {b}" for b in PROFILE_BAGS)}
FROM ({DUCK_PROFILE_LINES}) WHERE uid IS NOT NULL
"""


HASH_SCALARS = ["LBS", "age", "carrier", "consumptionAbility", "education", "gender", "creative_size", "house", "aid",
                "advertiser_id", "campaign_id", "ad_category_id", "product_id", "product_type"]
HASH_BAGS = ["topic1", "topic2", "topic3", "os", "ct", "marriageStatus", "kw1", "kw2", "kw3"]
HASH_BINS = 1_000_000


def field_entry(field: int, text: Column, bins: int = HASH_BINS) -> Column:
    """``field:index:1`` with index = md5(text) mod (bins - 1) + 1."""
    return field_entry_of(F.lit(field), text, bins)


def field_entry_of(field: Column, text: Column, bins: int = HASH_BINS) -> Column:
    """``field:index:1`` for a field number given as a column."""
    idx = md5_mod(text, bins - 1) + 1
    return F.concat(field.cast("string"), F.lit(":"), idx.cast("string"), F.lit(":1"))


def user_bag_entries(profiles: DataFrame, bins: int = HASH_BINS) -> DataFrame:
    """``uid, bag_entries``: the field-aware entries of every token of the user's bags (fields after
    the scalar fields, repeats kept, in field then token order) as one space-separated text; NULL
    when the user has no bag token.

    Bag entries depend only on the user, so they are hashed once per user;
    tokens are exploded to rows so that the hashing runs in generated code.
    """
    bags = F.array(*[F.struct(F.lit(j).alias("_j"), F.lit(b).alias("_name"),
                              F.coalesce(F.col(b), F.array().cast("array<string>")).alias("_toks"))
                     for j, b in enumerate(HASH_BAGS)])
    per_token = (profiles.select("uid", F.inline(bags))
                 .select("uid", "_j", "_name", F.posexplode("_toks").alias("_pos", "_tok")))
    entry = field_entry_of(F.lit(len(HASH_SCALARS)) + F.col("_j"), F.concat_ws("_", F.col("_name"), F.col("_tok")),
                           bins)
    per_user = per_token.groupBy("uid").agg(
        F.array_sort(F.collect_list(F.struct("_j", "_pos", entry.alias("e")))).alias("_all"))
    return per_user.select("uid", F.array_join(F.transform("_all", lambda x: x["e"]), " ").alias("bag_entries"))


def scalar_entries(rows: DataFrame, names: list[str], bins: int = HASH_BINS) -> Column:
    """The entries of present scalar fields as one space-separated text, NULL without any."""
    entries = F.array_compact(F.array(*[
        F.when(F.col(n).isNotNull(), field_entry(HASH_SCALARS.index(n), F.concat(F.lit(f"{n}_"), F.col(n).cast("string")), bins))
        for n in names]))
    return F.when(F.size(entries) > 0, F.array_join(entries, " "))


def field_aware_lines(pairs: DataFrame, ads: DataFrame, profiles: DataFrame, bins: int = HASH_BINS) -> DataFrame:
    """``aid, uid, line`` of every pair row: ``label field:index:1 ...`` with 0-based fields and index = md5('name_value')
    mod (bins - 1) + 1.

    Scalar fields come first, then one entry per bag token; a missing value gives no entry.  Entries are hashed once per
    ad and once per user, in runs of neighbouring fields, so a pair row only puts texts together.
    """
    runs = [(of_user, list(names)) for of_user, names in itertools.groupby(HASH_SCALARS, lambda n: n in PROFILE_SCALARS)]

    def texts(rows: DataFrame, user: bool) -> list[Column]:
        return [scalar_entries(rows, names, bins).alias(f"_run{i}") for i, (of_user, names) in enumerate(runs) if of_user == user]

    users = profiles.select("uid", *texts(profiles, True)).join(user_bag_entries(profiles, bins), "uid", "left")
    rows = pairs.join(ads.select("aid", *texts(ads, False)), "aid").join(users, "uid", "left")
    label = F.when(F.col("label") == 1, F.lit("1")).otherwise(F.lit("0"))
    entries = F.concat_ws(" ", *[f"_run{i}" for i in range(len(runs))], "bag_entries")
    return rows.select("aid", "uid", F.concat_ws(" ", label, entries).alias("line"))


def hash_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-aware hashed training lines of every pair; the lines are written as text files."""
    lines = field_aware_lines(_pairs(spark, data_dir), _ads(spark, data_dir), profiles_of(spark, data_dir))
    path = new_output_dir(spark, "field_aware_lines")
    stored = materialize(lines, "field_aware_lines", f"{path}/table")
    write_lines(stored, "line", f"{path}/text")
    return stored


CROSS_ANCHORS = ["aid", "ad_category_id", "product_type"]
INTEREST_BAGS = [b for b in PROFILE_BAGS if b.startswith("interest")]
FACTOR_SLOTS = 1 << 15


def _hashed_values(rows: DataFrame, names: list[str]) -> Column:
    """The present values of scalar columns as ``(field, slot)`` entries, fields as in the hashed lines."""
    return F.array_compact(F.array(*[
        F.when(F.col(n).isNotNull(), F.struct(F.lit(HASH_SCALARS.index(n)).alias("field"),
                                              md5_mod(F.concat(F.lit(f"{n}_"), F.col(n).cast("string")), FACTOR_SLOTS).cast("int").alias("slot")))
        for n in names if n in rows.columns]))


def hashed_pair_entries(pairs: DataFrame, ads: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pair rows with ``fields`` and ``slots``: the entries of the hashed lines, and each interest token crossed with
    the ad, its category and its product type, in a field per interest bag.

    Entries of a user or an ad are hashed once per user or ad; only the crosses are made per pair.
    """
    bags = [*HASH_BAGS, *INTEREST_BAGS]
    named = F.array(*[F.struct(F.lit(len(HASH_SCALARS) + j).alias("field"), F.lit(b).alias("name"),
                               F.coalesce(F.col(b), F.array().cast("array<string>")).alias("tokens")) for j, b in enumerate(bags)])
    tokens = profiles.select("uid", F.inline(named)).select("uid", "field", F.explode("tokens").alias("token"), "name")
    entry = F.struct("field", md5_mod(F.concat_ws("_", "name", "token"), FACTOR_SLOTS).cast("int").alias("slot"))
    crossed = F.col("field") >= len(HASH_SCALARS) + len(HASH_BAGS)
    per_user = tokens.groupBy("uid").agg(F.collect_list(F.when(~crossed, entry)).alias("_bags"), F.collect_list(F.when(crossed, entry)).alias("_interests"))
    users = profiles.select("uid", _hashed_values(profiles, PROFILE_SCALARS).alias("_user")).join(per_user, "uid", "left")
    anchors = F.array(*[F.xxhash64(F.lit(a), F.col(a)) for a in CROSS_ANCHORS])
    ads = ads.select("aid", _hashed_values(ads, ["aid", *AD_ATTRS]).alias("_ad"), anchors.alias("_anchors"))
    nothing = F.array().cast("array<struct<field:int,slot:int>>")
    crosses = F.flatten(F.transform("_anchors", lambda a: F.transform(F.coalesce("_interests", nothing), lambda t: F.struct(
        t["field"].alias("field"), F.pmod(F.xxhash64(a, t["slot"]), F.lit(FACTOR_SLOTS)).cast("int").alias("slot")))))
    entries = F.concat("_ad", F.coalesce("_user", nothing), F.coalesce("_bags", nothing), crosses)
    rows = pairs.join(ads, "aid").join(users, "uid", "left").select(*pairs.columns, entries.alias("_entries"))
    return rows.select(*pairs.columns, F.col("_entries.field").alias("fields"), F.col("_entries.slot").alias("slots"))


def field_aware_probabilities(pairs: DataFrame, ads: DataFrame, profiles: DataFrame) -> tuple[DataFrame, field_factors.FieldFactors]:
    """``aid, uid, p`` for every distinct pair without a label, and the model fitted on all rows with one."""
    labelled = pairs.where("label IS NOT NULL").select("aid", "uid", (F.col("label") == 1).cast("int").alias("label"))
    asked = pairs.where("label IS NULL").select("aid", "uid").distinct()
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    train = materialize(hashed_pair_entries(labelled, ads, profiles).repartition(cores), "field_aware_training")
    model = field_factors.fit_field_factors(train, FACTOR_SLOTS, len(HASH_SCALARS) + len(HASH_BAGS) + len(INTEREST_BAGS))
    return field_factors.score_field_factors(hashed_pair_entries(asked, ads, profiles), model, ["aid", "uid"]), model


def field_aware_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience probability of every pair to score, from field-aware interactions fitted on all labelled pairs.

    The fitted vectors and ``aid,uid,score`` with 6 decimals and a header are written under the shared folder.
    """
    base = new_output_dir(spark, "field_aware_scores")
    scores, model = field_aware_probabilities(_pairs(spark, data_dir), _ads(spark, data_dir), profiles_of(spark, data_dir))
    write_table(field_factors.vector_table(spark, model), f"{base}/vectors")
    stored = materialize(scores, "field_aware_scores", f"{base}/table")
    write_delimited(stored.select("aid", "uid", format_fixed("p", 6).alias("score")), f"{base}/scores", header=True)
    return stored


def _duck_entry(field: int, text: str) -> str:
    return f"'{field}:' || CAST((('0x' || md5({text}))::UHUGEINT % 999999) + 1 AS VARCHAR) || ':1'"


HASH_FIELDS_SQL = f"""
WITH prof AS (
  SELECT uid, {", ".join(f"TRY_CAST(regexp_extract(line, '(?:^|\\|){c} ([^|]*)', 1) AS BIGINT) AS {c}"
                         for c in PROFILE_SCALARS)},
         {", ".join(f"{_duck_bag(b)} AS {b}" for b in HASH_BAGS)}
  FROM ({DUCK_PROFILE_LINES}) WHERE uid IS NOT NULL
), r AS (
  SELECT p.aid, p.uid, p.label, {", ".join("a." + c for c in AD_ATTRS)}, {", ".join("prof." + c for c in PROFILE_SCALARS)},
         {", ".join("prof." + b for b in HASH_BAGS)}
  FROM audience_pairs p JOIN audience_ads a ON a.aid = p.aid LEFT JOIN prof ON prof.uid = p.uid
)
SELECT aid, uid,
       CASE WHEN label = 1 THEN '1' ELSE '0' END || ' ' || array_to_string(list_concat(
         list_filter([{", ".join(f"CASE WHEN {c} IS NOT NULL THEN {_duck_entry(i, repr(c + '_') + ' || CAST(' + c + ' AS VARCHAR)')} END"
                                for i, c in enumerate(HASH_SCALARS))}], lambda x: x IS NOT NULL),
         {", ".join(f"list_transform(coalesce({b}, []::VARCHAR[]), lambda t: {_duck_entry(len(HASH_SCALARS) + j, repr(b + '_') + ' || t')})"
                    for j, b in enumerate(HASH_BAGS))}), ' ') AS line
FROM r
"""


USER_FIELDS = ["age", "gender", "education", "consumptionAbility", "LBS", "carrier", "house"]
CROSS_MIN_COUNT = 5
CROSS_BINS = 100


def cross_stats_table(pairs: DataFrame, ads: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """Out-of-fold rate bins for every ad attribute x user field cross of the pair rows.

    Keys seen under 5 times become '-1'.  Each target fold's per-key rates are
    binned between that fold's minimum and maximum rate over the keys of the
    other folds.

    A cross depends on the ad, one user field and the fold only.  So pair rows are
    counted once per such cell, all crosses are worked out on the cells, and
    each row meets its cells once per user field.
    """
    pair_key = F.concat_ws("_", F.col("aid").cast("string"), F.col("uid").cast("string"))
    y = F.when(F.col("label") == 1, F.lit(1)).when(F.col("label").isNotNull(), F.lit(0))
    fold = F.when(F.col("label").isNull(), F.lit(SCORE_FOLD)).otherwise(hash_fold(pair_key, k))
    fields = F.array(*[F.struct(F.lit(u).alias("user_attr"), encoding.cross_key(u).alias("user_value")) for u in USER_FIELDS])
    long = (pairs.select("aid", "uid", y.alias("_y"), fold.alias("fold")).join(profiles.select("uid", *USER_FIELDS), "uid", "left")
            .select("aid", "uid", "_y", "fold", F.inline(fields)))
    cell = ["aid", "user_attr", "user_value", "fold"]
    cells = long.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"), F.count("_y").alias("_labelled"), F.sum("_y").alias("_clicks"))
    crosses = F.array(*[F.struct(F.lit(a).alias("ad_attr"), encoding.cross_key(a, "user_value").alias("raw_key")) for a in AD_ATTRS])
    crossed = materialize(cells.join(ads.select("aid", *AD_ATTRS), "aid").select(*cell, "_rows", "_labelled", "_clicks", F.inline(crosses)),
                          "cross_cells")
    key = ["ad_attr", "user_attr", "raw_key"]
    seen = crossed.groupBy(*key).agg(F.sum("_rows").alias("_seen"))
    crossed = crossed.join(seen, key).withColumn(
        "cross_key", F.when(F.col("_seen") < CROSS_MIN_COUNT, F.lit("-1")).otherwise(F.col("raw_key")))
    sums = encoding.out_of_fold_sums(crossed.filter(F.col("_labelled") > 0), ["ad_attr", "user_attr", "cross_key"], "fold",
                                     {"_p": F.col("_clicks"), "_n": F.col("_labelled")}, k)
    rates = sums.withColumn("_rate", encoding.smoothed_rate("_p", "_n"))
    bounds = rates.groupBy("ad_attr", "user_attr", "fold").agg(F.min("_rate").alias("_lo"), F.max("_rate").alias("_hi"))
    binned = materialize(rates.join(bounds, ["ad_attr", "user_attr", "fold"]).select(
        "ad_attr", "user_attr", "cross_key", "fold",
        encoding.equal_width_bin("_rate", "_lo", "_hi", CROSS_BINS).alias("rate_bin")), "cross_bins")
    # Most cells of large tables are rare and share one key per cross, so these few bins are not joined by key.
    rare = F.col("cross_key") == "-1"
    few = F.broadcast(binned.filter(rare).select("ad_attr", "user_attr", "fold", F.col("rate_bin").alias("_rare_bin")))
    answers = (crossed.join(binned.filter(~rare).withColumnRenamed("cross_key", "raw_key"), [*key, "fold"], "left")
               .join(few, ["ad_attr", "user_attr", "fold"], "left")
               .select(*cell, "ad_attr", "cross_key", F.when(rare, F.col("_rare_bin")).otherwise(F.col("rate_bin")).alias("rate_bin")))
    return (long.select("uid", *cell).join(answers, cell)
            .select("aid", "uid", "ad_attr", "user_attr", "cross_key", "fold", "rate_bin"))


def cross_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned out-of-fold click rates of all ad attribute x user field crosses; the table is written."""
    return materialize(cross_stats_table(_pairs(spark, data_dir), _ads(spark, data_dir), profiles_of(spark, data_dir)), "cross_stats")


CROSS_STATS_JOB_SQL = f"""
WITH prof AS ({DUCK_PROFILES}),
e AS (
  SELECT p.aid, p.uid, CASE WHEN p.label = 1 THEN 1 WHEN p.label IS NOT NULL THEN 0 END AS y,
         CASE WHEN p.label IS NULL THEN -1
              ELSE CAST(('0x' || substr(md5('2018:' || CAST(p.aid AS VARCHAR) || '_' || CAST(p.uid AS VARCHAR)),
                                        1, 8))::BIGINT % 5 AS INTEGER) END AS fold,
         {", ".join("a." + c for c in AD_ATTRS)}, {", ".join("prof." + c for c in USER_FIELDS)}
  FROM audience_pairs p JOIN audience_ads a ON a.aid = p.aid LEFT JOIN prof ON prof.uid = p.uid
), long AS ({" UNION ALL ".join(
    f"SELECT aid, uid, y, fold, '{a}' AS ad_attr, '{u}' AS user_attr, "
    f"coalesce(CAST({a} AS VARCHAR), 'null') || '_' || coalesce(CAST({u} AS VARCHAR), 'null') AS raw_key FROM e"
    for a, u in itertools.product(AD_ATTRS, USER_FIELDS))}),
k AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY ad_attr, user_attr, raw_key) < 5 THEN '-1' ELSE raw_key END
             AS cross_key FROM long),
folds AS (SELECT unnest([-1, 0, 1, 2, 3, 4]) AS t),
rates AS (
  SELECT k.ad_attr, k.user_attr, k.cross_key, f.t AS fold,
         100.0 * (sum(k.y) + 0.001) / (count(*) + 0.001) AS rate
  FROM k, folds f WHERE k.y IS NOT NULL AND (f.t = -1 OR k.fold <> f.t)
  GROUP BY k.ad_attr, k.user_attr, k.cross_key, f.t
),
b AS (SELECT ad_attr, user_attr, fold, min(rate) AS lo, max(rate) AS hi FROM rates GROUP BY ALL),
binned AS (
  SELECT r.ad_attr, r.user_attr, r.cross_key, r.fold,
         CAST(CASE WHEN hi = lo THEN 0
                   ELSE least(greatest(ceil((rate - lo) / ((hi - lo) / 100)) - 1, 0), 99) END AS INTEGER) AS rate_bin
  FROM rates r JOIN b ON b.ad_attr = r.ad_attr AND b.user_attr = r.user_attr AND b.fold = r.fold
)
SELECT k.aid, k.uid, k.ad_attr, k.user_attr, k.cross_key, k.fold, binned.rate_bin
FROM k LEFT JOIN binned ON binned.ad_attr = k.ad_attr AND binned.user_attr = k.user_attr
                       AND binned.cross_key = k.cross_key AND binned.fold = k.fold
"""


def stand_in_pair_scores(pairs: DataFrame) -> DataFrame:
    """A deterministic placeholder score per labelled pair row, ``(uid mod 1000) / 1000``, used when no
    model scores are supplied."""
    return pairs.filter(F.col("label").isNotNull()).select(
        "aid", "uid", "label", ((F.col("uid") % 1000) / 1000.0).alias("score"))


def align_to_requests(requests: DataFrame, scores: DataFrame, keys: list[str], order: str,
                      score: str = "score") -> DataFrame:
    """One score per request row: among scores of the same key, the one with the greatest ``order``
    is the last and wins; keys without a score get 0.  Request rows are never multiplied."""
    last = scores.groupBy(*keys).agg(F.max_by(score, order).alias("_last"))
    return (requests.join(last, keys, "left")
            .select(*requests.columns, F.coalesce("_last", F.lit(0.0)).alias(score)))


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scores aligned to every pair row that is to be scored (repeats kept)."""
    pairs = _pairs(spark, data_dir)
    requests = pairs.filter(F.col("label").isNull()).select("aid", "uid")
    return align_to_requests(requests, stand_in_pair_scores(pairs), ["aid", "uid"], "label")


ALIGN_SCORES_SQL = """
WITH s AS (
  SELECT aid, uid, arg_max((uid % 1000) / 1000.0, label) AS score FROM audience_pairs
  WHERE label IS NOT NULL GROUP BY aid, uid
)
SELECT r.aid, r.uid, coalesce(s.score, 0) AS score
FROM audience_pairs r LEFT JOIN s ON s.aid = r.aid AND s.uid = r.uid WHERE r.label IS NULL
"""


# ---------------------------------------------------------------------------
# One audience model per ad segment
# ---------------------------------------------------------------------------

SEGMENT_RATE_FIELDS = ["age", "gender", "education", "consumptionAbility", "LBS", "carrier", "house"]
SEGMENT_TOKEN_BAGS = ["interest1", "interest2", "interest5", "kw1", "kw2", "topic1", "topic2", "appIdInstall",
                      "appIdAction"]
VALID_SHARE = 0.1
SENT_TOKENS = 2_000_000


def segment_model_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Distinct (ad, user, label) rows with their copy count, ad segment, train/valid/score part,
    ad attributes, user scalars and shrunk out-of-fold rates of the ad and of each ad x user field cross."""
    pairs = _pairs(spark, data_dir)
    segments = pack_segments(ad_row_counts(pairs)).select("aid", "segment")
    grouped = pairs.groupBy("aid", "uid", "label").agg(F.count(F.lit(1)).alias("_copies"))
    rows = enriched_pairs(spark, data_dir, grouped).join(segments, "aid")
    pair_key = F.concat_ws("_", F.col("aid").cast("string"), F.col("uid").cast("string"))
    y = F.when(F.col("label") == 1, F.lit(1)).when(F.col("label").isNotNull(), F.lit(0))
    part = (F.when(F.col("label").isNull(), F.lit("score"))
            .when(hash_unit(pair_key, "part") < 1 - VALID_SHARE, F.lit("train")).otherwise(F.lit("valid")))
    rows = materialize(rows.select("*", y.alias("_y"), part.alias("part"),
                                   F.when(part != "train", F.lit(SCORE_FOLD)).otherwise(hash_fold(pair_key, k)).alias("fold")), "segment_rows")
    # Rates are learned from training rows only; every other row gets the rate over all of them.
    learned = rows.withColumn("_known", F.when(F.col("part") == "train", F.col("_y")))
    keys = {"aid": F.col("aid")}
    keys.update({f"aid_{u}": encoding.cross_key("aid", u) for u in SEGMENT_RATE_FIELDS})
    bags = profiles_of(spark, data_dir).select("uid", *SEGMENT_TOKEN_BAGS)
    tokens = token_rate_features(learned.select("uid", "_known", "fold", "_copies"), bags, SEGMENT_TOKEN_BAGS, "_known", "fold", k)
    own = {f"tok_{s}_{b}": F.get(F.col(f"tok_{s}_{b}"), F.col("fold") + 1) for b in SEGMENT_TOKEN_BAGS for s in ("mean", "max")}
    # Rows move for the places, which are many, and for the users' tokens; so these are joined while the rows are narrow.
    places = {"aid_LBS": keys.pop("aid_LBS")}
    rated = encoding.with_shrunk_oof_rates(learned, places, "_known", "fold", k, weight="_copies").join(tokens, "uid", "left").withColumns(own)
    return encoding.with_shrunk_oof_rates(rated, keys, "_known", "fold", k, weight="_copies", known=learned).drop("_known")


def token_rate_features(rows: DataFrame, profiles: DataFrame, bags: list[str], label: str, fold: str, k: int = 5,
                        prior_rows: float = 200.0) -> DataFrame:
    """Per uid: mean and max over the user's tokens of each bag of the token's shrunk out-of-fold label rate, as
    arrays (``tok_mean_<bag>``, ``tok_max_<bag>``) with a number for every fold from -1 on.

    ``rows`` holds uid, label, fold and ``_copies``; ``profiles`` one row per uid.  The labels are added up per user
    first, so tokens are exploded once per user and not once per row.  Up to ``SENT_TOKENS`` token rates are sent to the
    users, whose tokens then stay in place.
    """
    folds = range(-1, k)
    entries = F.array(*[F.struct(F.lit(b).alias("bag"), F.array_distinct(F.coalesce(F.col(b), F.array().cast("array<string>")))
                                 .alias("toks")) for b in bags])
    known = rows.filter(F.col(label).isNotNull())
    totals = {f"{name}{f}": F.sum(F.when(F.col(fold) == f, value).otherwise(0)) for f in range(k)
              for name, value in (("_p", F.col(label).cast("bigint") * F.col("_copies")), ("_n", F.col("_copies").cast("bigint")))}
    per_user = known.filter(F.col(fold) >= 0).groupBy("uid").agg(*[t.alias(n) for n, t in totals.items()])
    sums = (profiles.join(per_user, "uid").select(*totals, F.inline(entries)).select(*totals, "bag", F.explode("toks").alias("token"))
            .groupBy("bag", "token").agg(*[F.sum(n).alias(n) for n in totals]))
    prior = one_row(known.agg((F.sum(F.col(label) * F.col("_copies")) / F.sum("_copies")).alias("p")))["p"]

    def others(name: str, target: int) -> Column:
        return sum((F.col(f"{name}{f}") for f in range(k) if f != target), F.lit(0))

    rated = materialize(sums.select("bag", "token", *[
        F.when(others("_n", f) > 0, (others("_p", f) + prior_rows * prior) / (others("_n", f) + prior_rows)).alias(f"_r{f + 1}") for f in folds]), "token_rates")
    if rated.count() <= SENT_TOKENS:
        rated = F.broadcast(rated)
    tokens = profiles.select("uid", F.inline(entries)).select("uid", "bag", F.explode("toks").alias("token"))
    per_bag = tokens.join(rated, ["bag", "token"], "left").groupBy("uid", "bag").agg(
        *[f(f"_r{i}").alias(f"_{s}{i}") for s, f in (("mean", F.avg), ("max", F.max)) for i in range(k + 1)])
    arrays = per_bag.select("uid", "bag", *[F.array(*[F.col(f"_{s}{i}") for i in range(k + 1)]).alias(s) for s in ("mean", "max")])
    wide = arrays.groupBy("uid").pivot("bag", bags).agg(F.first("mean").alias("mean"), F.first("max").alias("max"))
    return wide.select("uid", *[F.col(f"{b}_{s}").alias(f"tok_{s}_{b}") for b in bags for s in ("mean", "max")])


def lookalike_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per pair row (repeats kept): 0/1 label, ad segment, train/valid/score part, ad
    attributes, user scalars, shrunk out-of-fold rates of the ad and of each ad x user field cross,
    and the mean and max out-of-fold token rates of the interest, keyword, topic and app bags."""
    rows = segment_model_rows(spark, data_dir)
    copies = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))
    return rows.select("aid", "uid", F.col("_y").cast("int").alias("label"), "segment", "part",
                       *segment_features(), copies.alias("_copy")).drop("_copy")


def segment_features() -> list[str]:
    keys = ["aid", *[f"aid_{u}" for u in SEGMENT_RATE_FIELDS]]
    return [*AD_ATTRS, *PROFILE_SCALARS, *[f"{s}_{n}" for n in keys for s in ("rate", "n")],
            *[f"tok_{s}_{b}" for b in SEGMENT_TOKEN_BAGS for s in ("mean", "max")]]


def fit_segments(rows: DataFrame, max_iter: int = 30, parallelism: int = 4) -> DataFrame:
    """Fits one boosted classifier per segment on its 'train' rows and scores its 'valid' and 'score' rows.

    ``rows`` should be stored partitioned by segment, so each fit and each
    scoring pass reads only its own segment.  The segment ids are a short list
    (one per 2.5 million pair rows).
    """
    feats = models.assemble(rows, segment_features()).withColumn("_label", F.col("_y").cast("double"))
    seg_ids = [r.segment for r in rows.select("segment").distinct().orderBy("segment").collect()]
    train = {s: feats.filter((F.col("segment") == s) & (F.col("part") == "train")) for s in seg_ids}
    fitted = models.fit_parallel({str(s): (models.boosted_classifier("_label", max_iter=max_iter), train[s])
                                  for s in seg_ids}, parallelism)
    scored = []
    for s in seg_ids:
        model = fitted[str(s)]
        shift = models.base_rate_offset(models.margin_with(model, train[s], "_logit"), "_logit", "_label")
        rest = feats.filter((F.col("segment") == s) & (F.col("part") != "train"))
        scored.append(models.margin_with(model, rest, "_logit")
                      .withColumn("p", models.sigmoid(F.col("_logit") + F.lit(shift))).drop("_logit", "features"))
    return reduce(DataFrame.unionByName, scored)


def fit_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience probability of every pair row to score, from the model of its ad's segment.

    The held-out AUC of each segment and their plain mean are logged and
    written under the shared folder beside the feature table.
    """
    base = new_output_dir(spark, "segment_models")
    rows = materialize(segment_model_rows(spark, data_dir), "segment_models", f"{base}/features",
                       partition_by=["segment"])
    scored = materialize(fit_segments(rows).select("aid", "uid", "segment", "part", "_y", "_copies", "p"), "segment_models", f"{base}/scores")
    auc = metrics.roc_auc_by_segment(scored.filter(F.col("part") == "valid"), "_y", "p", "segment")
    write_table(auc, f"{base}/auc")
    for r in spark.read.parquet(f"{base}/auc").orderBy(F.col("segment").asc_nulls_last()).collect():
        log.warning("segment %s held-out auc %s", "mean" if r.segment is None else r.segment, r.auc)
    out = scored.filter(F.col("part") == "score")
    copies = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))
    return out.select("aid", "uid", "segment", "p", copies.alias("_copy")).drop("_copy")


# Interest bags crossed with ad attributes, in field order after the scalar and bag fields.


def token_cross_entries(rows: DataFrame, keep: list[str], bins: int = HASH_BINS) -> DataFrame:
    """The columns in ``keep`` and ``crosses``: field-aware entries of every interest token of the row crossed
    with the ad, its category and its product type, ``<anchor>_<value>_<bag>_<token>`` hashed into the bag's own
    field (numbered after the scalar and bag fields), in field, token and anchor order.  Repeated
    tokens are kept; a missing bag gives none.
    """
    anchors = F.array(*[F.concat_ws("_", F.lit(a), F.col(a).cast("string")) for a in CROSS_ANCHORS])
    return crosses.cross_lines(rows.withColumn("_anchors", anchors), keep, "_anchors", INTEREST_BAGS,
                               len(HASH_SCALARS) + len(HASH_BAGS), bins)


def hash_token_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed interest-token x ad crosses of every pair row (repeats kept), as a space-separated entry list."""
    ads = _ads(spark, data_dir).select("aid", "ad_category_id", "product_type")
    prof = profiles_of(spark, data_dir).select("uid", *INTEREST_BAGS)
    pairs = _pairs(spark, data_dir).groupBy("aid", "uid").agg(F.count(F.lit(1)).alias("_copies"))
    lines = token_cross_entries(pairs.join(ads, "aid").join(prof, "uid", "left"), ["aid", "uid", "_copies"])
    copies = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))
    return lines.select("aid", "uid", "crosses", copies.alias("_copy")).drop("_copy")


# ---------------------------------------------------------------------------
# Factorisation machine on field tokens
# ---------------------------------------------------------------------------

FM_SCALARS = ["LBS", "age", "carrier", "consumptionAbility", "education", "gender", "house", "aid",
              "advertiser_id", "campaign_id", "creative_size", "ad_category_id", "product_id", "product_type"]
FM_BAGS = ["interest1", "interest2", "interest5", "kw1", "kw2", "topic1", "topic2", "os", "ct", "marriageStatus"]
FM_FACTORS = 8


def fm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (aid, uid, label) rows with copy count, 0/1 label, train/valid/score part and
    ``tokens``: the slots of the ``name_value`` tokens of the ad fields, user scalars and bags."""
    pairs = _pairs(spark, data_dir).groupBy("aid", "uid", "label").agg(F.count(F.lit(1)).alias("_copies"))
    ads = _ads(spark, data_dir).select("aid", *AD_ATTRS)
    prof = profiles_of(spark, data_dir).select("uid", *PROFILE_SCALARS, *FM_BAGS)
    rows = pairs.join(ads, "aid").join(prof, "uid", "left")
    scalars = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}_"), F.col(c).cast("string")))
                                        for c in FM_SCALARS]))

    def named(bag: str):
        return lambda t: F.concat(F.lit(f"{bag}_"), t)

    bags = [F.transform(F.coalesce(F.col(b), F.array().cast("array<string>")), named(b)) for b in FM_BAGS]
    pair_key = F.concat_ws("_", F.col("aid").cast("string"), F.col("uid").cast("string"))
    part = (F.when(F.col("label").isNull(), F.lit("score"))
            .when(hash_unit(pair_key, "part") < 1 - VALID_SHARE, F.lit("train")).otherwise(F.lit("valid")))
    y = F.when(F.col("label") == 1, F.lit(1.0)).when(F.col("label").isNotNull(), F.lit(0.0))
    return rows.select("aid", "uid", "label", "_copies", y.alias("_y"), part.alias("part"),
                       token_slots(F.concat(scalars, *bags)).alias("tokens"))


FM_SLOTS = 1 << 16


def token_slots(tokens: Column, slots: int = FM_SLOTS) -> Column:
    """The distinct slots of tokens, as text.  The number of slots is fixed, so rare tokens need not be dropped."""
    return F.array_distinct(F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(slots)).cast("string")))


def fit_factorization_machine(rows: DataFrame, factors: int = FM_FACTORS, max_iter: int = 30, slots: int = FM_SLOTS):
    """A factorisation-machine classifier over binary ``tokens`` (from ``token_slots``), fitted on the 'train' rows.
    Returns the classifier and the rows that it can score."""
    train = rows.filter(F.col("part") == "train").select(F.col("_y").alias("label"), F.col("tokens").cast("array<int>").alias("slots"))
    fm = factor_machine.fit_factor_machine(materialize(train, "machine_training"), slots, factors, max_iter, step=0.05, shrink=0.01, seed=2018)
    return fm, rows


def fm_weight_table(spark: SparkSession, fm: factor_machine.FactorMachine) -> DataFrame:
    """``token, w, v``: the fitted linear weight and factor vector of every slot."""
    return spark.createDataFrame([(str(i), w, v) for i, (w, *v) in enumerate(fm.weights[:, :-1].T.tolist())],
                                 "token string, w double, v array<double>")


def factor_margins(rows: DataFrame, weights: DataFrame, intercept: float, factors: int, keys: list[str]) -> DataFrame:
    """Batch scoring from a weight table: per row, intercept + sum of w over its tokens +
    0.5 * sum over factors of ((sum of v) ^ 2 - sum of v ^ 2), with every token's value 1.

    Tokens are exploded and joined with the weight table on the token; the
    sums are one aggregate per row key.  The weight table has a fixed number of
    slots, so it is sent to the rows.
    """
    long = rows.select(*keys, F.explode("tokens").alias("token")).join(F.broadcast(weights), "token")
    sums = [F.sum(F.col("v")[f]).alias(f"_s{f}") for f in range(factors)]
    squares = [F.sum(F.col("v")[f] * F.col("v")[f]).alias(f"_q{f}") for f in range(factors)]
    agg = long.groupBy(*keys).agg(F.sum("w").alias("_w"), *sums, *squares)
    pairwise = sum((F.col(f"_s{f}") * F.col(f"_s{f}") - F.col(f"_q{f}") for f in range(factors)), F.lit(0.0))
    scored = agg.select(*keys, (F.lit(intercept) + F.col("_w") + 0.5 * pairwise).alias("margin"))
    return rows.select(*keys).join(scored, keys, "left").select(
        *keys, F.coalesce("margin", F.lit(intercept)).alias("margin"))


def fit_interaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience probability of every pair row to score from a factorisation machine (factor size 8)
    over binary field tokens.  The held-out AUC is logged; the weight table is written under the shared folder."""
    base = new_output_dir(spark, "interaction_model")
    rows = stored_table(fm_rows(spark, data_dir), "pair_tokens")
    fm, feats = fit_factorization_machine(rows)
    write_table(fm_weight_table(spark, fm), f"{base}/weights")
    scored = fm.transform(feats).withColumn("p_fm", models.sigmoid(vector_to_array("rawPrediction")[1]))
    auc = metrics.roc_auc(scored.filter(F.col("part") == "valid").withColumn("_g", F.lit(1)), "_y", "p_fm", ["_g"])
    log.warning("interaction model held-out auc %s", auc.first().auc)
    out = scored.filter(F.col("part") == "score")
    copies = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))
    return out.select("aid", "uid", F.col("p_fm").alias("p"), copies.alias("_copy")).drop("_copy")


def factor_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins and probabilities of every distinct pair to score, computed from the fitted weight table
    with joins and sums only (no model object at scoring time)."""
    rows = stored_table(fm_rows(spark, data_dir), "pair_tokens")
    fm, _ = fit_factorization_machine(rows)
    weights = fm_weight_table(spark, fm)
    keys = ["aid", "uid"]
    margins = factor_margins(rows.filter(F.col("part") == "score"), weights, float(fm.intercept), FM_FACTORS, keys)
    return margins.select("aid", "uid", "margin", models.sigmoid("margin").alias("p"))


# ---------------------------------------------------------------------------
# Inputs of the field-embedding network: padded token ids and one index space
# ---------------------------------------------------------------------------

# Multi-value fields in their field order, the padded length and the vocabulary threshold.
SEQUENCE_BAGS = [b for b in PROFILE_BAGS if b.startswith(("interest", "kw", "topic"))]
SEQUENCE_LENGTH = 6
SEQUENCE_MIN_COUNT = 101
CANONICAL_BAGS = ["os", "ct", "marriageStatus"]
# Categorical fields of the single index space, in field order.
INDEX_FIELDS = ["aid", *AD_ATTRS, *PROFILE_SCALARS, *CANONICAL_BAGS]


def sequence_vocabulary(pairs: DataFrame, profiles: DataFrame, min_count: int = SEQUENCE_MIN_COUNT) -> DataFrame:
    """``token, id``: field-prefixed tokens (``<field number>_<token>``) seen at least ``min_count``
    times over all pair rows, numbered from 1 in token order (0 is the padding).

    Each user's tokens are counted once and weighted by the user's number of
    pair rows, so the count never expands pairs x tokens.
    """
    entries = F.array(*[F.struct(F.lit(str(j)).alias("_j"),
                                 F.coalesce(F.col(b), F.array().cast("array<string>")).alias("_t"))
                        for j, b in enumerate(SEQUENCE_BAGS)])
    per_user = (profiles.select("uid", F.inline(entries)).select("uid", "_j", F.explode("_t").alias("_tok"))
                .select("uid", F.concat_ws("_", "_j", "_tok").alias("token")))
    weights = pairs.groupBy("uid").agg(F.count(F.lit(1)).alias("_pair_rows"))
    counts = (per_user.join(weights, "uid").groupBy("token")
              .agg(F.sum("_pair_rows").alias("_n")).filter(F.col("_n") >= min_count))
    codes = encoding.dense_rank_codes(counts.select(F.lit(0).alias("_g"), "token"), "_g", "token", "_code")
    return codes.select("token", (F.col("_code") + 1).alias("id"))


def padded_sequences(profiles: DataFrame, vocab: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``uid, sequences``: for every field, the ids of the first ``length`` tokens of the user's bag
    sorted as text, an unknown token as the last id, then 0 up to ``length``."""
    unknown = one_row(vocab.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("u")))["u"]
    entries = F.array(*[F.struct(F.lit(j).alias("_j"), F.array_sort(
        F.slice(F.coalesce(F.col(b), F.array().cast("array<string>")), 1, length)).alias("_t"))
        for j, b in enumerate(SEQUENCE_BAGS)])
    per_token = (profiles.select("uid", F.inline(entries))
                 .select("uid", "_j", F.posexplode("_t").alias("_pos", "_tok"))
                 .withColumn("token", F.concat_ws("_", F.col("_j").cast("string"), F.col("_tok"))))
    ids = (per_token.join(vocab, "token", "left")
           .withColumn("id", F.coalesce(F.col("id"), unknown).cast("int")))
    per_user = ids.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("_j", "_pos", "id"))).alias("_e"))
    users = profiles.select("uid").join(per_user, "uid", "left")
    entries_of = F.coalesce(F.col("_e"), F.array().cast("array<struct<_j:int,_pos:int,id:int>>"))

    def field_ids(j):
        own = F.transform(F.filter(entries_of, lambda e: e["_j"] == j), lambda e: e["id"])
        return F.concat(own, F.array_repeat(F.lit(0), F.lit(length) - F.size(own)))

    matrix = F.transform(F.sequence(F.lit(0), F.lit(len(SEQUENCE_BAGS) - 1)), field_ids)
    return users.select("uid", matrix.alias("sequences"))


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded field-token id matrix (11 fields x 6 ids) of every pair row, from a vocabulary of
    tokens seen over 100 times across all pairs."""
    pairs = _pairs(spark, data_dir).select("aid", "uid")
    profiles = profiles_of(spark, data_dir).select("uid", *SEQUENCE_BAGS)
    vocab = materialize(sequence_vocabulary(pairs, profiles), "sequence_vocabulary")
    return pairs.join(padded_sequences(profiles, vocab), "uid", "left").select("aid", "uid", "sequences")


def index_space(values: DataFrame, fields: list[str]) -> DataFrame:
    """``column, value, index``: one global index per distinct ``feature, key`` row, fields in the
    given order and values in text order within a field (NULL is the value 'null')."""
    codes = encoding.dense_rank_codes(values, "feature", "key", "_code")
    sizes = codes.groupBy("feature").agg(F.count(F.lit(1)).alias("_n"))
    order = F.array(*[F.lit(c) for c in fields])
    offsets = sizes.select("feature", (F.array_position(order, F.col("feature")) - 1).alias("_pos"), "_n")
    before = Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("feature", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (codes.join(F.broadcast(offsets), "feature")
            .select(F.col("feature").alias("column"), F.col("key").alias("value"),
                    (F.col("_code") + F.col("_offset")).cast("int").alias("index")))


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One global index per categorical field value of every pair row (bags os, ct and
    marriageStatus as canonical sorted text), with value 1 each, in field order.

    The index table is fitted on the ads and users of all pair rows.  Values
    are looked up once per ad and once per user, and a pair row joins both lists.
    """
    ads = _ads(spark, data_dir).select("aid", *AD_ATTRS)
    pairs = _pairs(spark, data_dir).select("aid", "uid").join(ads.select("aid"), "aid")
    prof = profiles_of(spark, data_dir).select("uid", *PROFILE_SCALARS, *[F.array_join(F.array_sort(F.col(b)), " ").alias(b) for b in CANONICAL_BAGS])
    of_ad = ["aid", *AD_ATTRS]
    sides = {"aid": (ads.join(pairs.select("aid").distinct(), "aid"), of_ad),
             "uid": (pairs.select("uid").distinct().join(prof, "uid", "left"), [c for c in INDEX_FIELDS if c not in of_ad])}
    entries = {key: materialize(encoding.unpivot_keys(rows, {c: encoding.cross_key(c) for c in fields}, [F.col(key).alias("id")]), "field_values")
               for key, (rows, fields) in sides.items()}
    space = materialize(index_space(entries["aid"].unionByName(entries["uid"]), INDEX_FIELDS), "index_space")
    position = F.array(*[F.lit(c) for c in INDEX_FIELDS])
    out = pairs
    for key, values in entries.items():
        found = values.join(space, (F.col("feature") == F.col("column")) & (F.col("key") == F.col("value")))
        lists = found.groupBy(F.col("id").alias(key)).agg(F.array_sort(F.collect_list(
            F.struct(F.array_position(position, F.col("column")).alias("_p"), "index"))).alias("_e"))
        out = out.join(lists.select(key, F.col("_e.index").alias(f"_{key}")), key)
    indices = F.concat("_aid", "_uid")
    return out.select("aid", "uid", indices.alias("indices"), F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"))


# ---------------------------------------------------------------------------
# Pooled token vectors
# ---------------------------------------------------------------------------

EMBEDDING_DIMENSIONS = 50


def token_vectors(profiles: DataFrame, field: str, k: int = EMBEDDING_DIMENSIONS) -> DataFrame:
    """``token, v``: a ``k``-dimensional vector per token of ``field``, the token's row of V x S from the
    truncated SVD of the binary user x token matrix (latent semantic token vectors).

    The input carries no pre-trained word vectors, so they are derived from
    which tokens occur together in the users' bags.
    """
    long = profiles.select("uid", F.explode(F.array_distinct(F.col(field))).alias("token"))
    vocab = encoding.dense_rank_codes(long.select(F.lit(0).alias("_g"), "token"), "_g", "token", "idx")
    indexed = long.join(vocab.select("token", "idx"), "token").withColumn("w", F.lit(1.0))
    scale, basis = vectors.truncated_svd(indexed, "uid", "idx", "w", k)
    return (basis.join(vocab.select("token", "idx"), "idx")
            .select("token", F.zip_with("v", F.lit(scale), lambda a, b: a * b).alias("v")))


def pooled_vectors(profiles: DataFrame, field: str, table: DataFrame, k: int) -> DataFrame:
    """``uid, vec``: the mean over the user's ``field`` tokens (repeats counted) of their vectors; a
    token without a vector counts as zeros and an empty or missing bag gives the zero vector."""
    long = profiles.select("uid", F.explode(F.col(field)).alias("token"))
    joined = long.join(table, "token", "left")
    sums = [F.sum(F.coalesce(F.col("v")[j], F.lit(0.0))).alias(f"_d{j}") for j in range(k)]
    agg = joined.groupBy("uid").agg(F.count(F.lit(1)).alias("_n"), *sums)
    means = agg.select("uid", F.array(*[F.col(f"_d{j}") / F.col("_n") for j in range(k)]).alias("vec"))
    return profiles.select("uid").join(means, "uid", "left").select(
        "uid", F.coalesce("vec", F.array(*[F.lit(0.0)] * k)).alias("vec"))


def pool_embeddings(spark: SparkSession, data_dir: str, field: str = "kw2",
                    k: int = EMBEDDING_DIMENSIONS) -> DataFrame:
    """Mean latent token vector of every user's ``kw2`` bag; the token vector table is written
    under the shared folder."""
    profiles = profiles_of(spark, data_dir).select("uid", field)
    table = materialize(token_vectors(profiles, field, k), "token_vectors")
    first = table.first()
    return pooled_vectors(profiles, field, table, len(first["v"]) if first is not None else k)


QUERIES = [
    "profile_table", "normalize_pair_labels", "restrict_profiles_to_pairs", "enrich_pairs", "sample_split",
    "capacity_segments", "sharded_pair_export", "prune_rare_tokens", "keep_positive_tokens",
    "prune_tokens_per_group", "merge_token_fields", "multi_hot", "canonical_bags", "hash_fields", "field_aware_scores", "cross_stats_job",
    "align_scores", "fit_per_segment", "hash_token_crosses", "fit_interaction_model", "factor_interactions",
    "pad_sequences", "index_features", "pool_embeddings", "lookalike_features",
]
