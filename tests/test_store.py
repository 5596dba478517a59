"""The table store: equal plans over unchanged files read the stored table, anything else is computed anew."""

import time

from pyspark.sql import functions as F

from adlens.plans.conversion import model_rows
from adlens.sources.store import plan_text, stored_table


def derived(spark, path, factor=2):
    rows = spark.read.parquet(path)
    wide = rows.select("*", *[F.lit(k).alias(f"c{k}") for k in range(40)])
    return wide.withColumn("many", F.transform(F.array("id", F.lit(1)), lambda x: x * factor)).groupBy("id").agg(F.max("many").alias("many"))


def test_equal_runs_share_a_table_and_changes_do_not(spark, tmp_path):
    path = f"{tmp_path}/rows"
    spark.range(5).write.parquet(path)
    first = stored_table(derived(spark, path), "doubles")
    assert stored_table(derived(spark, path), "doubles").inputFiles() == first.inputFiles()
    other = stored_table(derived(spark, path, factor=3), "doubles")
    assert other.inputFiles() != first.inputFiles() and other.where("id = 2").first().many == [6, 3]
    time.sleep(0.01)
    spark.range(5, 7).write.mode("append").parquet(path)
    assert stored_table(derived(spark, path), "doubles").count() == 7 and first.count() == 5


def test_local_rows_are_computed_each_time(spark):
    tables = [stored_table(spark.createDataFrame([(value,)], "x int"), "local") for value in (1, 2)]
    assert [t.first().x for t in tables] == [1, 2]


def test_a_broken_run_is_not_read(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/rows"
    spark.range(3).write.parquet(path)
    plan = spark.read.parquet(path).selectExpr("id + 1 AS next")
    complete = stored_table(plan, "broken").inputFiles()[0]
    folder = complete.rsplit("/", 3)[0]
    spark.range(0).write.parquet(f"{folder}/unfinished/table")
    assert stored_table(plan, "broken").count() == 3


def test_feature_plans_read_alike(spark, sf001):
    log = [spark.read.parquet(f"{sf001}/conversion_log.parquet") for _ in range(2)]
    assert plan_text(model_rows(log[0])) == plan_text(model_rows(log[1]))
