"""Readers and writers: write-then-read round trips on small inputs built here."""

import os
import tempfile

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from adlens.sources import logs
from adlens.sources.sinks import format_fixed, write_delimited


def test_whitespace_log(spark):
    folder = tempfile.mkdtemp(prefix="ws-")
    with open(os.path.join(folder, "part.txt"), "w") as f:
        f.write("id level score\n1 3 0.5\n2\t-1   0.25\n  3 x 1e-3\n")
    schema = StructType([StructField("id", LongType()), StructField("level", LongType()),
                         StructField("score", DoubleType())])
    got = sorted(tuple(r) for r in logs.read_whitespace_log(spark, folder, schema).collect())
    assert got == [(1, 3, 0.5), (2, -1, 0.25), (3, None, 0.001)]


def test_tab_file_without_quoting(spark):
    folder = tempfile.mkdtemp(prefix="tab-")
    # Made-up rows; the second holds quote characters that must stay as they are.
    with open(os.path.join(folder, "part.tsv"), "w", encoding="utf8") as f:
        f.write('ab\t{"ab": "0.5"}\tabc\n"x\t{}\t小米"\n')
    schema = StructType([StructField("prefix", StringType()), StructField("query_prediction", StringType()),
                         StructField("title", StringType())])
    got = logs.read_delimited(spark, folder, schema, sep="\t", quote=False).collect()
    assert [tuple(r) for r in got] == [("ab", '{"ab": "0.5"}', "abc"), ('"x', "{}", '小米"')]


def test_fixed_decimal_scores_round_trip(spark):
    df = spark.createDataFrame([(3, 0.1234564), (1, 1.0), (2, 0.0000004)], "id bigint, p double")
    folder = os.path.join(tempfile.mkdtemp(prefix="scores-"), "out")
    write_delimited(df.select("id", format_fixed("p", 6).alias("p")), folder, single_file=True, order_by=["id"])
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as f:
        assert f.read().splitlines() == ["1,1.000000", "2,0.000000", "3,0.123456"]
