"""A store of derived tables that later runs read again instead of computing them.

A table is found by the plan that makes it and by the state of the files that the plan reads.  Another
plan, or a file that was added, removed or written again, gives another table; nothing is overwritten.
"""

from __future__ import annotations

import contextlib
import hashlib
import io
import re
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import shared_dir
from adlens.sources.sinks import write_table

FIELDS_KEY = "spark.sql.debug.maxToStringFields"
# Sources whose rows the text of a plan does not show.
UNSEEN = re.compile(r"\b(LocalRelation|LogicalRDD|MapInArrow|MapInPandas|ArrowEvalPython|BatchEvalPython)\b|PythonUDF")


def plan_text(df: DataFrame) -> str:
    """The analysed plan as text, with expression ids numbered by first appearance, so that equal plans of
    different sessions read alike."""
    spark = df.sparkSession
    fields, shown = spark.conf.get(FIELDS_KEY), io.StringIO()
    spark.conf.set(FIELDS_KEY, "1000000")
    try:
        with contextlib.redirect_stdout(shown):
            df.explain(extended=True)
    finally:
        spark.conf.set(FIELDS_KEY, fields)
    plan = shown.getvalue().split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    plan, numbers = re.sub(r"lambda (\w+?)_\d+#", r"lambda \1#", plan), {}
    return re.sub(r"#(\d+)", lambda found: f"#{numbers.setdefault(found[1], len(numbers))}", plan)


def files_state(spark: SparkSession, files: list[str]) -> str:
    """A digest of the paths, sizes and modification times of files, whose contents are not read."""
    listed = spark.read.format("binaryFile").load([unquote(f) for f in files]).agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{listed[0]}:{listed[1]}"


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` as a stored table, from an earlier run when its plan and input files are the same.

    Tables lie below ``name`` in the shared folder.  Each run writes into a folder of its own and then notes that it is
    complete, so tables of broken or concurrent runs do no harm.  Plans over local rows or Python functions don't
    say what they compute; their tables are written anew each time.
    """
    spark, plan, files = df.sparkSession, plan_text(df), df.inputFiles()
    known = files and not UNSEEN.search(plan)
    key = hashlib.sha256(f"{plan}\n{files_state(spark, files)}".encode()).hexdigest()[:32] if known else "unnamed"
    folder = f"{shared_dir(spark)}/adlens-store/{name}/{key}"
    if known:
        try:
            return spark.read.parquet(spark.read.parquet(f"{folder}/*/complete").agg(F.min("path")).first()[0])
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in (missing.getCondition() or ""):
                raise
    run = f"{folder}/{uuid.uuid4().hex}"
    write_table(df, f"{run}/table")
    write_table(spark.createDataFrame([(f"{run}/table",)], "path string").coalesce(1), f"{run}/complete")
    return spark.read.parquet(f"{run}/table")
