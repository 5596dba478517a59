"""Text-matching expressions between typed prefixes, suggestions and titles.

Everything is composed of Spark built-ins and higher-order array functions,
so the per-row string work runs in the JVM next to the data.  Characters are
Unicode code points (``split(s, '')`` and ``length`` both count them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import col_or

# Lower-cased runs of two or more Unicode word characters form the word tokens.
WORD_TOKEN_PATTERN = r"(?U)\w{2,}"


def normalize_prefix(c) -> Column:
    """Lower-cased prefix without leading and trailing white space."""
    return F.regexp_replace(F.lower(col_or(c)), r"^\s+|\s+$", "")


def trimmed_lower(c) -> Column:
    """Lower-cased text without leading and trailing white space of any script."""
    return F.regexp_replace(F.lower(col_or(c)), r"(?U)^\s+|\s+\z", "")


def chars(c) -> Column:
    """Array of the characters of a string (empty array for '')."""
    return F.split(col_or(c), "")


def char_bigrams(c) -> Column:
    """Adjacent character pairs joined without a separator."""
    s = col_or(c)
    return F.when(F.length(s) > 1, F.transform(F.sequence(F.lit(1), F.length(s) - 1),
                                               lambda i: F.substring(s, i, 2))).otherwise(F.array().cast("array<string>"))


def overlap_struct(query_units: Column, title_units: Column) -> Column:
    """recall c/(q+0.01), precision c/(t+0.01), accuracy c/(q+t-c) with c shared distinct units."""
    c = F.size(F.array_intersect(query_units, title_units))
    q, t = F.size(query_units), F.size(title_units)
    return F.struct((c / (q + 0.01)).alias("recall"), (c / (t + 0.01)).alias("precision"),
                    F.try_divide(c, q + t - c).cast("double").alias("accuracy"))


def char_overlap(query, title) -> Column:
    return overlap_struct(chars(query), chars(title))


def ngram_overlap(query, title) -> Column:
    q, t = col_or(query), col_or(title)
    return overlap_struct(F.concat(chars(q), char_bigrams(q)), F.concat(chars(t), char_bigrams(t)))


def match_position(query, title) -> Column:
    """-1 absent, 0 at the start, 1 at the end, 2 inside; case-sensitive, tested in that order."""
    q, t = col_or(query), col_or(title)
    return (F.when(~t.contains(q), F.lit(-1)).when(t.startswith(q), F.lit(0))
            .when(t.endswith(q), F.lit(1)).otherwise(F.lit(2)))


def suggestion_entries(json_text) -> Column:
    """Suggestions of a JSON object text as ``array<struct<text, prob, pos>>`` in text order.

    NULL, 'nan' or '{}' give an empty array.  A text repeated in the object
    keeps its first position and its last probability.
    """
    m = F.from_json(col_or(json_text), "map<string,string>")
    raw = F.coalesce(F.map_entries(m), F.array().cast("array<struct<key:string,value:string>>"))
    idx = F.transform(raw, lambda e, i: F.struct(e["key"].alias("text"), e["value"].try_cast("double").alias("prob"),
                                                 i.alias("pos")))

    def merged(found: Column) -> Column:
        firsts = F.filter(found, lambda e: ~F.exists(found, lambda o: (o["text"] == e["text"]) & (o["pos"] < e["pos"])))
        return F.transform(firsts, lambda e: F.struct(
            e["text"].alias("text"),
            F.element_at(F.filter(found, lambda o: o["text"] == e["text"]), -1)["prob"].alias("prob"),
            e["pos"].alias("pos")))

    def entries(found: Column) -> Column:
        # Merging compares every pair of suggestions, and few objects repeat a text.
        return F.when(F.size(F.array_distinct(found["text"])) == F.size(found), found).otherwise(merged(found))

    # An expression inside a lambda is worked out for every element, so the read object goes in as an argument.
    return F.get(F.transform(F.array(idx), entries), 0)


def suggestion_map(entries: Column) -> Column:
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["text"], e["prob"])))


def ranked_suggestions(entries: Column) -> Column:
    """Suggestions by probability descending, ties to the earlier one; missing probabilities last."""
    keyed = F.transform(entries, lambda e: F.struct(
        F.when(e["prob"].isNull(), F.lit(1)).otherwise(F.lit(0)).alias("_missing"),
        (-e["prob"]).alias("_neg"), e["pos"].alias("_pos"), e["text"].alias("text"), e["prob"].alias("prob")))
    return F.transform(F.array_sort(keyed), lambda e: F.struct(e["text"].alias("text"), e["prob"].alias("prob")))


def longest_common_substring(a, b) -> Column:
    """Longest common substring; among equally long ones the earliest in ``a``; '' if none."""
    x, y = col_or(a), col_or(b)
    n = F.length(x)
    spans = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.transform(
        F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))), lambda ln: F.struct(ln.alias("len"), (-i).alias("neg")))))
    common = F.filter(spans, lambda s: F.instr(y, F.substring(x, -s["neg"], s["len"])) > 0)
    best = F.array_max(common)
    found = F.substring(x, -best["neg"], best["len"])
    return F.when((n > 0) & (F.length(y) > 0) & best.isNotNull(), found).otherwise(F.lit(""))


def _completion_stage(df: DataFrame, text_col: str, prefix_col: str, longer: bool, out: str) -> DataFrame:
    """Adds ``out``: from the first occurrence of the prefix in the text, the first concatenation
    of two or more leading words within edit distance 2 of the prefix (and longer than it when
    ``longer``); NULL when there is none.  Words are runs of white space and of other characters,
    so concatenating leading words gives back a leading part of the text."""
    t, p = F.col(text_col), F.col(prefix_col)
    w = f"_{out}_words"
    staged = df.withColumn(w, F.when(F.instr(t, p) > 0, F.regexp_extract_all(
        F.substring(t, F.instr(t, p), F.length(t)), F.lit(r"\s+|\S+"), 0)))
    words = F.col(w)
    joined = F.transform(F.sequence(F.lit(2), F.greatest(F.size(words), F.lit(2))),
                         lambda j: F.array_join(F.slice(words, 1, j), ""))
    if longer:
        ok = lambda x: (F.levenshtein(x, p) <= 2) & (F.length(x) > F.length(p))
    else:
        ok = lambda x: F.levenshtein(x, p) <= 2
    first = F.get(F.filter(joined, ok), 0)
    return staged.withColumn(out, F.when(F.size(words) >= 2, first)).drop(w)


def strip_prefix_marks(p) -> Column:
    """Drops one leading '.' or ':' from prefixes longer than 2, then a leading '%2c'."""
    s = col_or(p)
    s = F.when((F.length(s) > 2) & (s.startswith(".") | s.startswith(":")), F.substring(s, 2, F.length(s))).otherwise(s)
    return F.when(s.startswith("%2c"), F.substring(s, 4, F.length(s))).otherwise(s)


def with_rewritten_prefix(df: DataFrame, prefix: str, entries: str, out: str = "rewritten") -> DataFrame:
    """Adds ``out``: spelling repair and completion of a normalised prefix from its suggestions.

    Marks are stripped first.  With two or more suggestions the longest common
    substring ``c`` of the top two replaces the prefix when it is within edit
    distance 1 (or below 5 for a prefix with a-z letters); otherwise, when
    ``c`` is longer and contains the prefix, a leading-word completion of
    ``c`` is tried.  With one suggestion a longer completion of it is tried.
    The steps are staged as columns so each expression is built once.
    """
    staged = df.select("*", ranked_suggestions(F.col(entries)).alias("_rw_ranked"),
                       strip_prefix_marks(F.col(prefix)).alias("_rw_p"))
    staged = staged.select("*", F.size("_rw_ranked").alias("_rw_n"), F.get(F.col("_rw_ranked"), 0)["text"].alias("_rw_t1"),
                           F.get(F.col("_rw_ranked"), 1)["text"].alias("_rw_t2"))
    staged = staged.withColumn("_rw_c", F.when(F.col("_rw_n") >= 2, longest_common_substring("_rw_t1", "_rw_t2")))
    staged = _completion_stage(staged, "_rw_c", "_rw_p", False, "_rw_comp_c")
    staged = _completion_stage(staged, "_rw_t1", "_rw_p", True, "_rw_comp_1")
    p, c = F.col("_rw_p"), F.col("_rw_c")
    dist = F.levenshtein(p, c)
    close = (c != "") & ((dist <= 1) | (p.rlike("[a-z]") & (dist < 5)))
    from_consensus = (F.when(close, c)
                      .when((F.length(c) > F.length(p)) & (F.instr(c, p) > 0), F.coalesce("_rw_comp_c", p))
                      .otherwise(p))
    result = (F.when(F.col("_rw_n") == 0, p).when(F.col("_rw_n") >= 2, from_consensus)
              .otherwise(F.coalesce("_rw_comp_1", p)))
    return staged.withColumn(out, result).drop(*[c for c in staged.columns if c.startswith("_rw_")])


def char_terms(c) -> Column:
    """Lower-cased characters and adjacent character pairs of a text without white space, for texts without word breaks."""
    s = F.lower(col_or(c))
    return F.filter(F.concat(chars(s), char_bigrams(s)), lambda t: (t != "") & ~t.rlike(r"[\s\p{Z}]"))
