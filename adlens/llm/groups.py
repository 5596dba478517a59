"""Distributed grouping helpers: connected components and pairwise tiles of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.sinks import materialize


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Smallest id reachable from every id that has a link, as rows ``id, component``.

    Alternates two steps: every id passes its smallest neighbour on to its larger neighbours, then to its
    smaller ones.  That ends when the links form stars, so that no id has two smaller neighbours, or smaller
    and larger ones: each then links to the smallest of its component.  The minimum per id is aggregated
    before the shuffle and stored before it is joined back, so adaptive execution can split the links of an id
    that most others point to.  Links to NULL are ignored.
    """
    links = materialize(_downward(edges.select(F.col(first).alias("u"), F.col(second).alias("v"))), "components")
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smaller, larger = F.count_if(F.col("v") < F.col("u")), F.count_if(F.col("v") > F.col("u"))
        lowest = materialize(both.groupBy("u").agg(
            F.least(F.min("v"), F.first("u")).alias("low"),
            ((smaller > 1) | ((smaller > 0) & (larger > 0))).alias("moves")), "components")
        if lowest.where("moves").isEmpty():
            break
        up = materialize(_downward(both.join(lowest.drop("moves"), "u").where("v > u").select(
            F.col("v").alias("u"), F.col("low").alias("v"))), "components")
        lowest = materialize(up.groupBy("u").agg(F.min("v").alias("low")), "components")
        moved = up.join(lowest, "u").select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        links = materialize(_downward(moved.select("e.*")), "components")
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def pairwise_tiles(rows: DataFrame, key: list[str], id_col: str, weight: str, capacity: int) -> DataFrame:
    """Deal groups into tiles so that any two rows of a group meet, and no tile outgrows a task.

    A group whose weights sum to at most ``capacity`` is one tile.  A larger one is cut into blocks by
    the hash of the id, and each pair of blocks is a tile.  Adds ``block`` (the row's own block) and the
    tile's key ``low, high``; two rows of different blocks meet exactly once, in the tile of both.
    """
    blocks = materialize(rows.groupBy(*key).agg(F.ceil(F.sum(weight) / F.lit(capacity)).cast("int").alias("blocks")), "tiles")
    dealt = rows.join(blocks, key).withColumn("block", F.pmod(F.xxhash64(id_col), F.greatest("blocks", F.lit(1))).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
    return (dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))
