"""Credentials in texts, told apart from widely copied examples by how many owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

# Kind, pattern, group that holds the secret and its least length, in the order in which kinds are listed.
ASSIGNED = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS_KEY = (r"AKIA[A-Z0-9]+", 0, 16)
HEX = (r"[0-9a-f]{32,}", 0, 32)
KINDS = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEX}
# Runs that look random enough to be a credential without any context.
RANDOM = (r"[A-Za-z0-9+/_-]{24,}", 0, 24)
LOOKS_RANDOM = ("[0-9]", "[a-z]", "[A-Z]")
# A secret seen with more owners or in more repositories is an example that people copy.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5



def matches(text: Column, kind: int, pattern: str, group: int) -> Column:
    """The leftmost matches that do not overlap: ``kind``, ``place`` in the list, ``gap`` before it, ``size`` and ``secret``.

    Gaps and matches add up to the place of each match in the text.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), group).alias("secret"))
    listed = F.transform(F.filter(found, lambda m: m["all"].isNotNull()), lambda m, place: F.struct(
        F.lit(kind).alias("kind"), place.alias("place"), F.length(m["gap"]).cast("bigint").alias("gap"), F.length(m["all"]).alias("size"),
        m["secret"].alias("secret")))
    return F.when(text.rlike(pattern), listed)


def located(found: DataFrame) -> DataFrame:
    """Spans of the stored matches: rows ``row, kind, start, end, secret`` and the columns beside them.

    Running sums give the places, so the time grows with the number of matches.  Matches that are too short go,
    and so do random-looking runs that touch a span of another kind.
    """
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("place"))
    spans = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    least = F.element_at(F.array(*[F.lit(size) for *_, size in (*KINDS.values(), RANDOM)]), F.col("kind") + 1)
    named = F.col("kind") < len(KINDS)
    looks_random = F.lit(True)
    for pattern in LOOKS_RANDOM:
        looks_random = looks_random & F.col("secret").rlike(pattern)
    spans = spans.where((F.length("secret") >= least) & (named | looks_random))
    by_start = Window.partitionBy("row").orderBy("start")
    reached = F.max(F.when(named, F.col("end"))).over(by_start)
    following = F.min(F.when(named, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    touches = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return spans.withColumn("touches", touches).where(named | ~F.col("touches")).drop("touches", "gap", "size", "place")


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                     repository_col: str = "lang") -> DataFrame:
    """Candidate secrets of whole texts, with a verdict from the whole corpus.

    Returns one row per row: the id, ``text_hash`` (xxhash64 of the text) and ``spans``, sorted by start and kind: ``start``, ``end`` (code points, end
    exclusive), ``kind`` (0 assignment, 1 access key, 2 hex, 3 random-looking run), ``secret`` and ``live``.  A secret is
    live unless it occurs with ``EXAMPLE_OWNERS`` owners or in ``EXAMPLE_REPOSITORIES`` repositories (an owner's texts
    with one value of ``repository_col``).  Random-looking runs are only reported when live.  NULL and empty texts
    have no spans; a NULL owner counts as one owner.  Repeated rows each give a row.

    Secrets are reduced to distinct (secret, owner, repository) rows before they are counted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = [*KINDS.values(), RANDOM]
    found = F.array_compact(F.array(*[matches(text, kind, pattern, group) for kind, (pattern, group, _) in enumerate(patterns)]))
    found = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"), F.flatten(found).alias("matches")), "credentials")
    spans = materialize(located(found.select("row", "owner", "repository", F.inline("matches"))), "credential-spans")
    owners = spans.select(F.sha2("secret", 256).alias("hash"), "owner", "repository").distinct().groupBy("hash").agg(
        F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories"))
    live = (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES)
    judged = spans.withColumn("hash", F.sha2("secret", 256)).join(
        materialize(owners.select("hash", live.alias("live")), "credential-owners"), "hash")
    span = F.struct("start", F.col("kind").cast("int").alias("kind"), "end", "secret", "live")
    per_row = judged.where(f"live OR kind < {len(KINDS)}").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    kept = found.select("row", "id", "text_hash").join(per_row, "row", "left")
    none = F.array().cast(per_row.schema["spans"].dataType)
    return kept.select(F.col("id").alias(id_col), "text_hash", F.coalesce("spans", none).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced; ``spans`` are sorted and lie apart."""
    def before(span: Column, at: Column) -> Column:
        start = F.when(at > 0, F.get(spans, at - 1)["end"]).otherwise(F.lit(0))
        return F.substring(text, (start + 1).cast("int"), (span["start"] - start).cast("int"))

    rest = F.substring(text, (F.element_at(spans, -1)["end"] + 1).cast("int"), F.length(text))
    return F.array_join(F.concat(F.transform(spans, before), F.array(rest)), mark)


def redact_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows with every live secret in their texts replaced; examples that many owners share stay.

    Spans that overlap share one mark.
    """
    live = find_credentials(docs, id_col, text_col).select(F.col(id_col).alias("_id"), "text_hash", F.inline("spans")).where("live")
    document = Window.partitionBy("_id", "text_hash").orderBy("start", "end")
    reached = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    live = live.select("_id", "text_hash", "start", "end").distinct().withColumn("apart", F.coalesce(F.col("start") >= reached, F.lit(True)))
    live = live.withColumn("run", F.count_if("apart").over(document)).groupBy("_id", "text_hash", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    live = live.groupBy("_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_live"))
    text = F.col(text_col)
    joined = docs.join(live, docs[id_col].eqNullSafe(live["_id"]) & (F.xxhash64(text) == live["text_hash"]), "left")
    changed = F.when(F.col("_live").isNotNull(), redacted(text, F.col("_live"))).otherwise(text)
    return joined.select(*[changed.alias(c) if c == text_col else docs[c] for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of all documents, with counts per kind and of live ones."""
    found = find_credentials(read_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = {k})))").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.filter(spans, lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"), F.size(F.filter(spans, lambda s: s["live"])).cast("bigint").alias("n_live"))
