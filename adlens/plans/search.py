"""Jobs over the query-suggestion search log (will this title be clicked for this prefix?).

One row per (typed prefix, shown title) of the train, vali and test files,
with the suggestion object of the prefix as JSON text.  The per-row string
work is done once per distinct input (distinct prefix/title pairs, distinct
suggestion objects) and never through a Python UDF.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import text
from adlens.functions.hashing import hash_fold
from adlens.operators import encoding, metrics, models, tokens, vectors
from adlens.operators.encoding import SCORE_FOLD
from adlens.session import new_output_dir
from adlens.sources.sinks import format_fixed, materialize, write_delimited, write_table
from adlens.sources.store import stored_table
from adlens.sources.tables import read_table

TABLE = "search_log"
THRESHOLDS = [0.30, 0.33, 0.36, 0.39, 0.42]
DUCK_PREFIX = r"regexp_replace(lower(prefix), '^\s+|\s+$', '', 'g')"
DUCK_VALID = "(label IS NULL OR label IN ('0', '1'))"


def _is_valid_label():
    return F.col("label").isNull() | F.col("label").isin("0", "1")


def clean_rows(log: DataFrame) -> DataFrame:
    """Rows with a valid label, normalised prefix, parsed suggestion map and integer label."""
    kept = log.filter(_is_valid_label())
    entries = text.suggestion_entries("query_prediction")
    return kept.select(
        "log_id", "source_file", text.normalize_prefix("prefix").alias("prefix"), "query_prediction",
        entries.alias("_entries"), "title", "tag", F.col("label").cast("int").alias("label")
    ).select("log_id", "source_file", "prefix", F.length("prefix").alias("prefix_len"), "query_prediction",
             "_entries", text.suggestion_map(F.col("_entries")).alias("suggestions"),
             F.size("_entries").alias("n_suggestions"), "title", "tag", "label")


CLEAN_COLUMNS = ["log_id", "source_file", "prefix", "prefix_len", "suggestions", "n_suggestions", "title", "tag",
                 "label"]


def clean_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated search log; shifted rows (text in the label) are written aside with their count."""
    log = read_table(spark, data_dir, TABLE)
    base = new_output_dir(spark, "search_quarantine")
    shifted = log.filter(~_is_valid_label())
    write_table(shifted, f"{base}/rows")
    write_table(spark.read.parquet(f"{base}/rows").agg(F.count(F.lit(1)).alias("shifted_rows")), f"{base}/count")
    return clean_rows(log).select(*CLEAN_COLUMNS)


def segment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training click mean and sum per (prefix length, tag) and (suggestion count, tag)."""
    return segment_clicks(clean_rows(read_table(spark, data_dir, TABLE)))


def segment_clicks(rows: DataFrame) -> DataFrame:
    """The click mean and sum of each segment, from the training rows among ``clean_rows`` rows."""
    rows = rows.filter(F.col("source_file") == "train")
    entries = F.array(F.struct(F.lit("prefix_len").alias("kind"), F.col("prefix_len").alias("size")),
                      F.struct(F.lit("n_suggestions").alias("kind"), F.col("n_suggestions").alias("size")))
    long = rows.select("tag", "label", F.inline(entries))
    return (long.groupBy("kind", "size", "tag")
            .agg(F.avg("label").alias("click_mean"), F.sum("label").cast("bigint").alias("click_sum"))
            .select("kind", "size", "tag", "click_mean", "click_sum"))


DUCK_N_SUGGESTIONS = ("CASE WHEN query_prediction IS NULL OR NOT json_valid(query_prediction) "
                      "OR json_type(query_prediction) <> 'OBJECT' THEN 0 "
                      "ELSE len(list_distinct(json_keys(query_prediction))) END")

SEGMENT_RESPONSE_SQL = f"""
WITH r AS (
  SELECT CAST(length({DUCK_PREFIX}) AS INTEGER) AS prefix_len, CAST({DUCK_N_SUGGESTIONS} AS INTEGER) AS n_sugg,
         tag, CAST(label AS INTEGER) AS label
  FROM search_log WHERE {DUCK_VALID} AND source_file = 'train'
)
SELECT 'prefix_len' AS kind, prefix_len AS size, tag, avg(label) AS click_mean, CAST(sum(label) AS BIGINT) AS click_sum
FROM r GROUP BY prefix_len, tag
UNION ALL
SELECT 'n_suggestions', n_sugg, tag, avg(label), CAST(sum(label) AS BIGINT) FROM r GROUP BY n_sugg, tag
"""

CLICK_KEYS = {"prefix": ["prefix"], "title": ["title"], "tag": ["tag"], "prefix_title": ["prefix", "title"],
              "prefix_tag": ["prefix", "tag"], "title_tag": ["title", "tag"]}


def oof_click_stats(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Out-of-fold clicks, impressions and ``clicks / (n + 3)`` for prefix, title, tag and their pairs.

    Training rows see labelled training rows of the other folds; vali and test
    rows see all of them.  A key unseen by a receiving group takes the group's
    mean ctr and median clicks and counts; vali and test counts are scaled by 0.8.
    """
    return key_clicks(clean_rows(read_table(spark, data_dir, TABLE)), k)


def key_clicks(rows: DataFrame, k: int = 5) -> DataFrame:
    """The out-of-fold click statistics of ``clean_rows`` rows, one row per row and key."""
    is_train = F.col("source_file") == "train"
    rows = rows.select("log_id", "prefix", "title", "tag", is_train.alias("_train"),
                       F.when(is_train, F.col("label")).alias("_y"),
                       F.when(is_train, hash_fold(F.col("log_id"), k)).otherwise(F.lit(SCORE_FOLD)).alias("_fold"))
    # Non-training rows never feed the statistics: give them no label.
    keys = {name: encoding.cross_key(*cols) for name, cols in CLICK_KEYS.items()}
    long = encoding.oof_rate_long(rows, keys, "_y", "_fold", ["log_id", "_train"], k)
    long = long.select("log_id", "_train", "_fold", F.col("feature").alias("key_name"),
                       F.col("positives").alias("_c"), F.col("rows").alias("_n"))
    long = long.withColumn("_ctr", F.col("_c") / (F.col("_n") + 3))
    fills = (long.filter(F.col("_n").isNotNull()).groupBy("key_name", "_fold")
             .agg(F.avg("_ctr").alias("_fill_ctr"), F.median("_c").alias("_fill_c"), F.median("_n").alias("_fill_n")))
    out = long.join(F.broadcast(fills), ["key_name", "_fold"], "left")
    clicks = F.coalesce(F.col("_c").cast("double"), F.col("_fill_c"))
    n = F.coalesce(F.col("_n").cast("double"), F.col("_fill_n"))
    scale = lambda x: F.floor(F.when(F.col("_train"), x).otherwise(0.8 * x)).cast("bigint")
    return out.select("log_id", "key_name", scale(clicks).alias("clicks"), scale(n).alias("n"),
                      F.coalesce(F.col("_ctr"), F.col("_fill_ctr")).alias("ctr"))


def _distinct_pairs(spark, data_dir, left: str, right: str) -> DataFrame:
    return clean_rows(read_table(spark, data_dir, TABLE)).select(left, right).distinct()


def match_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the normalised prefix occurs in the title: -1 absent, 0 start, 1 end, 2 inside."""
    pairs = _distinct_pairs(spark, data_dir, "prefix", "title")
    return pairs.select("prefix", "title", text.match_position("prefix", "title").alias("position"))


MATCH_POSITION_SQL = f"""
SELECT prefix, title,
       CASE WHEN NOT contains(title, prefix) THEN -1 WHEN starts_with(title, prefix) THEN 0
            WHEN ends_with(title, prefix) THEN 1 ELSE 2 END AS position
FROM (SELECT DISTINCT {DUCK_PREFIX} AS prefix, title FROM search_log WHERE {DUCK_VALID})
"""


def token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character recall, precision and accuracy of the prefix against the title."""
    pairs = _distinct_pairs(spark, data_dir, "prefix", "title")
    return pairs.select("prefix", "title", text.char_overlap("prefix", "title").alias("o")).select(
        "prefix", "title", "o.*")


def _duck_overlap(q: str, t: str) -> str:
    return f"""c / (q + 0.01) AS recall, c / (t + 0.01) AS precision,
       CASE WHEN q + t - c <> 0 THEN c / (q + t - c) END AS accuracy
FROM (SELECT prefix, title, len(list_intersect(list_distinct({q}), list_distinct({t}))) AS c,
             len({q}) AS q, len({t}) AS t FROM d)"""


TOKEN_OVERLAP_SQL = f"""
WITH d AS (SELECT DISTINCT {DUCK_PREFIX} AS prefix, title FROM search_log WHERE {DUCK_VALID})
SELECT prefix, title, {_duck_overlap("string_split(prefix, '')", "string_split(title, '')")}
"""


def ngram_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of character unigrams plus bigrams of the prefix and the title."""
    pairs = _distinct_pairs(spark, data_dir, "prefix", "title")
    return pairs.select("prefix", "title", text.ngram_overlap("prefix", "title").alias("o")).select(
        "prefix", "title", "o.*")


def _duck_units(s: str) -> str:
    return (f"list_concat(string_split({s}, ''), CASE WHEN length({s}) > 1 THEN "
            f"list_transform(range(1, length({s})), lambda i: substring({s}, CAST(i AS INTEGER), 2)) "
            f"ELSE []::VARCHAR[] END)")


NGRAM_OVERLAP_SQL = f"""
WITH d AS (SELECT DISTINCT {DUCK_PREFIX} AS prefix, title FROM search_log WHERE {DUCK_VALID})
SELECT prefix, title, {_duck_overlap(_duck_units("prefix"), _duck_units("title"))}
"""


def top_suggestion_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character overlap of the most probable suggestion with the title (-1 none, 0 if below 0.1)."""
    rows = clean_rows(read_table(spark, data_dir, TABLE)).select("query_prediction", "_entries", "title")
    pairs = rows.groupBy("query_prediction", "title").agg(F.first("_entries").alias("_entries"))
    top = pairs.select("query_prediction", "title", F.size("_entries").alias("_n"),
                       F.get(text.ranked_suggestions(F.col("_entries")), 0).alias("_top"))
    top = top.select("*", text.char_overlap(F.col("_top.text"), F.col("title")).alias("_o"))
    none = F.col("_n") == 0
    low = F.coalesce(F.col("_top.prob"), F.lit(0.0)) < 0.1
    pick = lambda f: (F.when(none, F.lit(-1.0)).when(low, F.lit(0.0)).otherwise(F.col("_o")[f])).alias(f)
    return top.select("query_prediction", "title", pick("recall"), pick("precision"), pick("accuracy"))


def title_suggested(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the title, ignoring case, is a suggestion with probability above 0.1."""
    rows = clean_rows(read_table(spark, data_dir, TABLE)).select("query_prediction", "_entries", "title")
    pairs = rows.groupBy("query_prediction", "title").agg(F.first("_entries").alias("_entries"))
    hit = F.exists("_entries", lambda e: (F.lower(e["text"]) == F.lower(F.col("title"))) & (e["prob"] > 0.1))
    return pairs.select("query_prediction", "title", F.when(hit, 1).otherwise(0).alias("suggested"))


def query_title_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-cost edit distance between the normalised prefix and the title."""
    pairs = _distinct_pairs(spark, data_dir, "prefix", "title")
    return pairs.select("prefix", "title", F.levenshtein("prefix", "title").alias("distance"))


def suggestion_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest common substring of the two most probable suggestions ('' if fewer than two)."""
    rows = clean_rows(read_table(spark, data_dir, TABLE)).select("query_prediction", "_entries")
    distinct = rows.groupBy("query_prediction").agg(F.first("_entries").alias("_entries"))
    ranked = distinct.select("query_prediction", text.ranked_suggestions(F.col("_entries")).alias("_r"))
    top2 = ranked.select("query_prediction", F.size("_r").alias("_n"), F.get(F.col("_r"), 0)["text"].alias("_a"),
                         F.get(F.col("_r"), 1)["text"].alias("_b"))
    lcs = text.longest_common_substring("_a", "_b")
    return top2.select("query_prediction", F.when(F.col("_n") >= 2, lcs).otherwise(F.lit("")).alias("consensus"))


def rewrite_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling repair and completion of each distinct typed prefix from its suggestions."""
    rows = clean_rows(read_table(spark, data_dir, TABLE)).select("prefix", "query_prediction", "_entries")
    distinct = rows.groupBy("prefix", "query_prediction").agg(F.first("_entries").alias("_entries"))
    return text.with_rewritten_prefix(distinct, "prefix", "_entries").select("prefix", "query_prediction", "rewritten")


def _vali_scores(spark, data_dir) -> DataFrame:
    rows = clean_rows(read_table(spark, data_dir, TABLE)).filter(
        (F.col("source_file") == "vali") & F.col("label").isNotNull())
    return rows.select("log_id", "label", (F.pmod("log_id", F.lit(100)) / 100.0).alias("score"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and predicted class counts of the stand-in validation scores at five thresholds."""
    return metrics.threshold_sweep(_vali_scores(spark, data_dir), "label", "score", THRESHOLDS)


THRESHOLD_SWEEP_SQL = f"""
WITH v AS (SELECT CAST(label AS INTEGER) AS y, (log_id % 100) / 100.0 AS s FROM search_log
           WHERE source_file = 'vali' AND label IN ('0', '1')),
t AS (SELECT unnest([{", ".join(str(t) for t in THRESHOLDS)}]) AS threshold),
c AS (SELECT threshold, count_if(s >= threshold AND y = 1) AS tp, count_if(s >= threshold AND y = 0) AS fp,
             count_if(s < threshold AND y = 1) AS fn, count_if(s >= threshold) AS n_pos,
             count_if(s < threshold) AS n_neg FROM t, v GROUP BY threshold)
SELECT threshold::DOUBLE AS threshold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
       n_pos, n_neg FROM c
"""


def rank_validation_rows(spark: SparkSession, data_dir: str, k: int = 100, buckets: int = 64) -> DataFrame:
    """The ``k`` worst-scored validation rows per class: lowest for clicks, highest for non-clicks.

    A two-stage top-k: rows are first ranked within (class, hash bucket) and
    cut to ``k`` per bucket, so the final per-class window sees at most
    ``buckets * k`` rows whatever the class size.
    """
    rows = _vali_scores(spark, data_dir)
    badness = F.when(F.col("label") == 1, F.col("score")).otherwise(-F.col("score"))
    rows = rows.withColumn("_bad", badness).withColumn("_bucket", F.pmod(F.xxhash64("log_id"), F.lit(buckets)))
    order = [F.col("_bad").asc(), F.col("log_id").asc()]
    local = rows.withColumn("_r", F.row_number().over(Window.partitionBy("label", "_bucket").orderBy(*order)))
    cand = local.filter(F.col("_r") <= k)
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("log_id", "label", "score", "rank")


RANK_VALIDATION_ROWS_SQL = """
WITH v AS (SELECT log_id, CAST(label AS INTEGER) AS label, (log_id % 100) / 100.0 AS score FROM search_log
           WHERE source_file = 'vali' AND label IN ('0', '1')),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY CASE WHEN label = 1 THEN score ELSE -score END,
                                        log_id) AS INTEGER) AS rank FROM v)
SELECT log_id, label, score, rank FROM r WHERE rank <= 100
"""


def _title_terms(spark, data_dir) -> DataFrame:
    titles = clean_rows(read_table(spark, data_dir, TABLE)).select(F.col("title").alias("doc")).distinct()
    return tokens.term_counts(titles, "doc", text.char_terms(F.col("doc")))


def count_vectors(spark: SparkSession, data_dir: str, min_df: int = 5) -> DataFrame:
    """Counts of lower-cased characters and adjacent character pairs of each distinct title, terms in at least 5 titles."""
    counts = _title_terms(spark, data_dir)
    kept = tokens.filter_by_document_frequency(counts, "term", min_df=min_df)
    return kept.select(F.col("doc").alias("title"), "term", "n")


DUCK_TERMS = r"""list_filter(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || t[i + 1])),
                             lambda x: NOT regexp_matches(x, '[\s\p{Z}]'))"""

COUNT_VECTORS_SQL = f"""
WITH d AS (SELECT DISTINCT title FROM search_log WHERE {DUCK_VALID}),
tk AS (SELECT title, string_split(lower(title), '') AS t FROM d),
terms AS (SELECT title, unnest({DUCK_TERMS}) AS term FROM tk),
c AS (SELECT title, term, count(*) AS n FROM terms GROUP BY title, term),
df AS (SELECT term FROM c GROUP BY term HAVING count(*) >= 5)
SELECT title, c.term, n FROM c JOIN df ON c.term = df.term
"""


def tfidf_vectors(spark: SparkSession, data_dir: str, min_df: int = 5, max_df: float = 0.8) -> DataFrame:
    """L2-normalised smoothed tf-idf of characters and adjacent character pairs over one corpus of prefixes and titles."""
    return corpus_tfidf(spark, data_dir, min_df, max_df)


def corpus_tfidf(spark: SparkSession, data_dir: str, min_df: int = 5, max_df: float = 0.8) -> DataFrame:
    """``text, term, weight``: tf-idf of character terms over the distinct prefixes and titles."""
    rows = clean_rows(read_table(spark, data_dir, TABLE))
    docs = rows.select(F.col("prefix").alias("doc")).union(rows.select(F.col("title").alias("doc"))).distinct()
    counts = tokens.term_counts(docs, "doc", text.char_terms(F.col("doc")))
    weights = tokens.tfidf(counts, docs, "doc", "term", "n", min_df=min_df, max_df=max_df)
    return weights.select(F.col("doc").alias("text"), "term", "weight")


TFIDF_VECTORS_SQL = f"""
WITH docs AS (SELECT DISTINCT doc FROM (
        SELECT {DUCK_PREFIX} AS doc FROM search_log WHERE {DUCK_VALID}
        UNION ALL SELECT title FROM search_log WHERE {DUCK_VALID})),
nd AS (SELECT count(*) AS n FROM docs),
tk AS (SELECT doc, string_split(lower(doc), '') AS t FROM docs),
terms AS (SELECT doc, unnest({DUCK_TERMS}) AS term FROM tk),
c AS (SELECT doc, term, count(*) AS tf FROM terms GROUP BY doc, term),
df AS (SELECT term, count(*) AS df FROM c GROUP BY term),
w AS (SELECT c.doc, c.term, tf * (ln((1 + n) / (1 + df)) + 1) AS w
      FROM c JOIN df ON c.term = df.term, nd WHERE df >= 5 AND df <= 0.8 * n)
SELECT doc AS text, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc)) AS weight FROM w
"""


def chi2_select(spark: SparkSession, data_dir: str, percentile: float = 10.0) -> DataFrame:
    """Chi-square of each title term against the click label; the top 10% are kept."""
    vocab = count_vectors(spark, data_dir)
    train = clean_rows(read_table(spark, data_dir, TABLE)).filter(
        (F.col("source_file") == "train") & F.col("label").isNotNull()).select("title", "label")
    return tokens.chi2_select(train, vocab, "title", "label", percentile)


CHI2_SELECT_SQL = f"""
WITH vocab AS ({COUNT_VECTORS_SQL}),
tr AS (SELECT title, CAST(label AS INTEGER) AS y FROM search_log WHERE source_file = 'train' AND label IN ('0', '1')),
cls AS (SELECT y, count(*) * 1.0 / (SELECT count(*) FROM tr) AS share FROM tr GROUP BY y),
obs AS (SELECT v.term, tr.y, sum(v.n) AS o FROM tr JOIN vocab v ON v.title = tr.title GROUP BY v.term, tr.y),
tot AS (SELECT term, sum(o) AS total FROM obs GROUP BY term),
grid AS (SELECT tot.term, cls.y, cls.share * tot.total AS e FROM tot, cls),
chi AS (SELECT g.term, sum((coalesce(o.o, 0) - g.e) * (coalesce(o.o, 0) - g.e) / g.e) AS chi2
        FROM grid g LEFT JOIN obs o ON o.term = g.term AND o.y = g.y GROUP BY g.term),
r AS (SELECT term, chi2, row_number() OVER (ORDER BY chi2 DESC, term) AS rk, count(*) OVER () AS nt FROM chi)
SELECT term, chi2, rk <= ceil(nt * 0.1) AS kept FROM r
"""


LSA_DIMENSIONS = 30


def lsa_basis(spark: SparkSession, data_dir: str, k: int = LSA_DIMENSIONS):
    """Tf-idf weights of the prefix and title corpus with term indexes, and the top-``k`` right
    singular vectors of that matrix (uncentred truncated SVD).

    Prefixes and titles are single unspaced words in mixed scripts, so the
    terms are characters and character pairs; word terms would leave almost
    every text without a term shared by five texts.
    """
    weights = corpus_tfidf(spark, data_dir)
    vocab = encoding.dense_rank_codes(weights.select(F.lit(0).alias("_g"), "term"), "_g", "term", "idx")
    long = materialize(weights.join(vocab.select("term", "idx"), "term"), "term-weights")
    return long, vectors.truncated_svd(long, "text", "idx", "weight", k)[1], k


def lsa_vectors(spark: SparkSession, data_dir: str, k: int = LSA_DIMENSIONS) -> DataFrame:
    """30-dimensional latent semantic vector of every distinct prefix and title: its tf-idf weights
    projected on the top right singular vectors of the whole corpus."""
    long, basis, k = lsa_basis(spark, data_dir, k)
    return vectors.project(long, "text", "idx", "weight", basis, k, "vec")


def vector_interactions(spark: SparkSession, data_dir: str, k: int = LSA_DIMENSIONS) -> DataFrame:
    """Dot product, cosine and element-wise difference and product statistics between the latent
    vectors of the prefix and of the title of every distinct (prefix, title) pair; a text without
    known terms has the zero vector."""
    long, basis, k = lsa_basis(spark, data_dir, k)
    vecs = materialize(vectors.project(long, "text", "idx", "weight", basis, k, "vec"), "lsa_vectors")
    pairs = clean_rows(read_table(spark, data_dir, TABLE)).select("prefix", "title").distinct()
    zero = F.array(*[F.lit(0.0)] * k)
    j = (pairs.join(vecs.select(F.col("text").alias("prefix"), F.col("vec").alias("_pv")), "prefix", "left")
         .join(vecs.select(F.col("text").alias("title"), F.col("vec").alias("_tv")), "title", "left"))
    feats = vectors.interactions(F.coalesce("_pv", zero), F.coalesce("_tv", zero))
    return j.select("prefix", "title", feats.alias("_f")).select("prefix", "title", "_f.*")


def _overlap_columns(struct: Column, prefix: str) -> list[Column]:
    return [struct[f].alias(f"{prefix}_{f}") for f in ("recall", "precision", "accuracy")]


def search_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per search log id: sizes and tag, prefix-title match signals before and after
    the query rewrite, top-suggestion overlap, title-is-suggested flag, out-of-fold click statistics
    of the prefix, title, tag and their pairs, and the training click mean of the row's
    (prefix length, tag) and (suggestion count, tag) segments.

    Cheap string signals are computed on each row (no shuffle); the rewrite
    runs once per distinct (prefix, suggestions) and is joined back; click
    statistics are pivoted once per log id.  The cleaned rows are stored, so
    suggestions are parsed once for all of these.
    """
    log = stored_table(clean_rows(read_table(spark, data_dir, TABLE)).drop("suggestions"), "search_rows")
    cols = ["source_file", "prefix", "prefix_len", "query_prediction", "_entries", "n_suggestions", "title", "tag",
            "label"]
    rows = (log.groupBy("log_id").agg(F.any_value(F.struct(*cols)).alias("_r"))
            .select("log_id", "_r.*"))
    rewrites = (rows.groupBy("prefix", "query_prediction").agg(F.any_value("_entries").alias("_entries"))
                .transform(lambda d: text.with_rewritten_prefix(d, "prefix", "_entries"))
                .select("prefix", F.col("query_prediction").alias("_qp"), "rewritten"))
    rows = rows.join(rewrites, (rows["prefix"] == rewrites["prefix"])
                     & rows["query_prediction"].eqNullSafe(rewrites["_qp"]), "left").drop(rewrites["prefix"]).drop("_qp")
    # A column of its own, so that suggestions are not ranked again for every character compared.
    rows = rows.withColumn("_top", F.get(text.ranked_suggestions(F.col("_entries")), 0))
    top = F.col("_top")
    none = F.col("n_suggestions") == 0
    low = F.coalesce(top["prob"], F.lit(0.0)) < 0.1
    top_overlap = text.char_overlap(top["text"], F.col("title"))
    picked = [(F.when(none, F.lit(-1.0)).when(low, F.lit(0.0)).otherwise(top_overlap[f])).alias(f"top_{f}")
              for f in ("recall", "precision", "accuracy")]
    suggested = F.exists("_entries", lambda e: (F.lower(e["text"]) == F.lower(F.col("title"))) & (e["prob"] > 0.1))
    base = rows.select(
        "log_id", "source_file", "label", "prefix_len", "n_suggestions", "tag",
        text.match_position("prefix", "title").alias("position"),
        F.levenshtein("prefix", "title").alias("distance"),
        *_overlap_columns(text.char_overlap("prefix", "title"), "char"),
        *_overlap_columns(text.ngram_overlap("prefix", "title"), "ngram"),
        text.match_position("rewritten", "title").alias("rewritten_position"),
        *_overlap_columns(text.char_overlap("rewritten", "title"), "rewritten_char"),
        *picked, F.when(suggested, 1).otherwise(0).alias("suggested"))
    clicks = key_clicks(log)
    wide = clicks.groupBy("log_id").pivot("key_name", list(CLICK_KEYS)).agg(
        F.first("clicks").alias("clicks"), F.first("n").alias("n"), F.first("ctr").alias("ctr"))
    segments = segment_clicks(log)
    by_len = segments.filter(F.col("kind") == "prefix_len").select(
        F.col("size").alias("prefix_len"), "tag", F.col("click_mean").alias("len_tag_click_mean"))
    by_count = segments.filter(F.col("kind") == "n_suggestions").select(
        F.col("size").alias("n_suggestions"), "tag", F.col("click_mean").alias("count_tag_click_mean"))
    return (base.join(wide, "log_id", "left")
            .join(by_len, ["prefix_len", "tag"], "left")
            .join(by_count, ["n_suggestions", "tag"], "left"))


COMPLETIONS = 10
# Weight of the rows without a click that every title starts from.
COMPLETION_PRIOR = 3


def completions(rows: DataFrame, keep: int = COMPLETIONS) -> DataFrame:
    """The ``keep`` titles with the best click rate for every beginning of a title, from ``log_id, title, label`` rows.

    Rows are summed per title before titles are spread over their beginnings.  The window keeps only its first rows,
    which Spark also does before the shuffle: of a beginning that many titles share, each task passes on ``keep``.
    """
    once = rows.where("label IS NOT NULL").groupBy("log_id").agg(F.min(F.struct("title", "label")).alias("row")).select("row.*")
    rate = F.col("clicks") / (F.col("shown") + COMPLETION_PRIOR)
    titles = (once.groupBy(text.trimmed_lower("title").alias("title")).agg(F.count("*").alias("shown"), F.count_if(F.col("label") == 1).alias("clicks"))
              .where("title <> ''").withColumn("rate", rate))
    spread = titles.select(F.explode(F.sequence(F.lit(1), F.length("title"))).alias("size"), "*")
    begun = spread.withColumn("beginning", F.substring("title", F.lit(1), F.col("size"))).where(~F.col("beginning").rlike(r"(?U)\s\z"))
    order = Window.partitionBy("beginning").orderBy(F.desc("rate"), F.desc("shown"), "title")
    return begun.withColumn("position", F.row_number().over(order)).where(F.col("position") <= keep).select(
        "beginning", "position", "title", "shown", "clicks", "rate")


def completion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instant-search table: the best titles of the search log for whatever a user has typed so far."""
    return completions(clean_rows(read_table(spark, data_dir, TABLE)))


COMPLETION_INDEX_SQL = r"""
WITH once AS (
  SELECT log_id, min({'t': title, 'l': label}) AS r FROM search_log WHERE label IN ('0', '1') GROUP BY log_id
), titles AS (
  SELECT regexp_replace(lower(r.t), '^\s+|\s+$', '', 'g') AS title, count(*) AS shown, count_if(r.l = '1') AS clicks FROM once GROUP BY 1
), begun AS (
  SELECT *, clicks / (shown + 3) AS rate, title[:unnest(range(1, length(title) + 1))] AS beginning FROM titles
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY beginning ORDER BY rate DESC, shown DESC, title) AS INTEGER) AS position
  FROM begun WHERE NOT regexp_matches(beginning, '\s$')
)
SELECT beginning, position, title, shown, clicks, rate FROM ranked WHERE position <= 10
"""


CLICK_THRESHOLDS = [k / 20 for k in range(2, 13)]
# The segment means count a training row's own label, so the click model leaves them out.
NOT_CLICK_FEATURES = {"log_id", "source_file", "label", "tag", "len_tag_click_mean", "count_tag_click_mean"}


def train_search_model(rows: DataFrame, k: int = 5, max_iter: int = 20) -> tuple[dict, DataFrame]:
    """Boosted click classifiers on ``search_features`` rows, each fitted on all but one fold of the labelled training rows.

    The folds are those of the click statistics.  Returns the fitted models and ``log_id, source_file, label, fold, p``: the
    mean probability of the models, or for a training row that of the model that has not seen it.  The log-odds are
    shifted by one number, so that the mean of the training rows' probabilities equals their click rate.  The feature
    vectors are stored, because every fit reads them.
    """
    fold = F.when(F.col("source_file") == "train", hash_fold(F.col("log_id"), k)).otherwise(F.lit(SCORE_FOLD))
    features = models.assemble(rows, [c for c in rows.columns if c not in NOT_CLICK_FEATURES])
    features = materialize(features.select("log_id", "source_file", "label", fold.alias("fold"), F.col("label").cast("double").alias("_y"),
                                           models.FEATURES), "search_vectors")
    known = (F.col("source_file") == "train") & F.col("label").isNotNull()
    fitted = models.fit_fold_models(features.filter(known), models.boosted_classifier("_y", max_iter=max_iter), "fold", k, parallelism=k)
    p = models.out_of_fold_probability(features, "fold", k)
    scored = materialize(models.score_with(fitted, features).select(
        "log_id", "source_file", "label", "fold", F.log(p / (1 - p)).alias("_logit")), "search_click_scores")
    shift = models.base_rate_offset(scored.filter(known), "_logit", "label")
    return fitted, scored.withColumn("p", models.sigmoid(F.col("_logit") + F.lit(shift))).drop("_logit")


def fit_search_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probability and decision for every test row (one per log id).

    The decision threshold is the one with the best F1 on the vali rows, the
    lower of equals; without labelled vali rows it is 0.5.  The feature table is stored for further runs; the
    models, all scores and the F1 per threshold are written under the shared folder.
    """
    base = new_output_dir(spark, "search_click_model")
    fitted, scored = train_search_model(stored_table(search_features(spark, data_dir), "search_features"))
    for name, model in fitted.items():
        model.write().save(f"{base}/model_fold{name}")
    scored = materialize(scored, "search_click_model", f"{base}/scores")
    vali = scored.filter((F.col("source_file") == "vali") & F.col("label").isNotNull())
    sweep = materialize(metrics.threshold_sweep(vali, "label", "p", CLICK_THRESHOLDS), "search_click_model", f"{base}/thresholds")
    best = sweep.agg(F.max_by("threshold", F.struct("f1", -F.col("threshold")))).scalar()
    return scored.filter(F.col("source_file") == "test").select(
        "log_id", "p", (F.col("p") >= F.coalesce(best, F.lit(0.5))).cast("int").alias("predicted"))


DECISION_THRESHOLD = 0.36
REPORTED_THRESHOLDS = [0.30, 0.32, 0.35, 0.36, 0.37, 0.40, 0.43]


def search_click_decisions(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Click probability and decision for every vali and test row of the search log, repeated rows included.

    Five models are fitted on the labelled training rows.  The log loss per fold, F1 and class counts of the vali rows
    at several thresholds, and the test rows' probabilities and decisions are written under the shared folder.
    """
    base = new_output_dir(spark, "search_click_decisions")
    _, scored = train_search_model(stored_table(search_features(spark, data_dir), "search_features"))
    known = scored.filter((F.col("source_file") == "train") & F.col("label").isNotNull())
    write_table(metrics.log_loss_by_fold(known, "label", "p", "fold"), f"{base}/log_loss")
    rows = clean_rows(read_table(spark, data_dir, TABLE)).filter(F.col("source_file") != "train").select("log_id", "source_file", "label")
    asked = materialize(rows.join(scored.select("log_id", "p"), "log_id").withColumn("decision", (F.col("p") >= threshold).cast("int")),
                        "search_click_decisions", f"{base}/scores")
    vali = asked.filter((F.col("source_file") == "vali") & F.col("label").isNotNull())
    write_table(metrics.threshold_sweep(vali, "label", "p", REPORTED_THRESHOLDS), f"{base}/thresholds")
    test = asked.filter(F.col("source_file") == "test")
    write_delimited(test.select("log_id", format_fixed("p", 6).alias("p")), f"{base}/test_probabilities")
    write_delimited(test.select("log_id", "decision"), f"{base}/test_decisions")
    return asked.select("log_id", "source_file", "p", "decision")


QUERIES = [
    "completion_index", "search_click_decisions", "clean_search_log", "segment_response", "oof_click_stats", "match_position", "token_overlap", "ngram_overlap",
    "top_suggestion_overlap", "title_suggested", "query_title_distance", "suggestion_consensus", "rewrite_queries",
    "threshold_sweep", "rank_validation_rows", "count_vectors", "tfidf_vectors", "chi2_select", "lsa_vectors",
    "vector_interactions", "search_features", "fit_search_click_model",
]
