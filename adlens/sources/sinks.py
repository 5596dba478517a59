"""Writers of results: tables, delimited score files, text lines and sharded exports.

Every writer targets a folder that does not exist yet (``errorifexists``), so
a write never replaces data it did not make.  Tables written here are also the
way jobs cut lineage: reading a written table back starts a fresh plan that
survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import new_output_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, job: str, path: str | None = None, **kwargs) -> DataFrame:
    """Write ``df`` as Parquet (a fresh folder under the shared folder by default) and read it back."""
    spark = df.sparkSession
    path = path or new_output_dir(spark, job)
    write_table(df, path, **kwargs)
    return spark.read.parquet(path)


def format_fixed(c, digits: int):
    """Number as text with exactly ``digits`` decimals (half-up on the decimal value)."""
    return F.format_string(f"%.{digits}f", F.col(c) if isinstance(c, str) else c)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False, single_file: bool = False,
                    order_by: list[str] | None = None) -> str:
    """Write text columns as a delimited file set; ``single_file`` funnels the sorted rows to one writer."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", header).option("sep", sep).option("quote", "").csv(path)
    return path


def write_lines(df: DataFrame, col: str, path: str) -> str:
    """Write one text line per row from a string column."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
    return path
