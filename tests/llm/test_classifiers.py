"""Learned filters on made-up texts: accuracy on held-out rows, odd rows, missing labels, clashing columns."""

import zlib

from pyspark.sql import functions as F

from adlens.llm.quality import fit_quality, score_quality, text_statistics
from adlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from adlens.llm.url_templates import RULES, filter_urls


def test_toxicity_of_held_out_texts(spark, documents, judged_texts):
    texts, toxic = judged_texts
    docs = documents([*texts, None, "", " 12 "])
    labels = spark.createDataFrame([*enumerate(toxic), (len(texts), None), (None, 1)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    unseen = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(unseen) > 50 and all((found[i].score >= 0.3) == bool(toxic[i]) for i in unseen)
    assert all(found[len(texts) + k].score == 0 and not found[len(texts) + k].passages for k in range(3))
    wide = docs.withColumn("id", F.lit("x")).withColumn("score", F.lit(1.0))
    kept = drop_toxic(wide, model)
    assert kept.columns == wide.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in found if i >= len(texts) or not toxic[i]}
    assert drop_toxic(docs.where("false"), model).count() == 0


def test_without_labels_nothing_is_toxic(documents, spark):
    docs = documents(["some text", None])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0, 0]


def test_quality_of_held_out_texts(spark, documents, judged_texts):
    texts = [t if k % 2 else " ".join(["$$ BUY >> now!!!", "### click"] * (3 + k % 7)) + f" {k}" for k, t in enumerate(judged_texts[0])]
    measured = text_statistics(documents([*texts, None, ""]).withColumn("statistics", F.lit(0)))
    labels = spark.createDataFrame([(k, k % 2) for k in range(len(texts))], "doc_id bigint, quality int")
    found = {r.id: r.score for r in score_quality(measured, fit_quality(measured, labels)).collect()}
    unseen = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all((found[i] >= 0.7) == bool(i % 2) for i in unseen)
    assert len(found) == len(texts) + 2 and all(0 <= score <= 1 for score in found.values())
    unlabelled = fit_quality(measured, labels.where("false"))
    assert {r.score for r in score_quality(measured, unlabelled).collect()} == {0.5}


def test_addresses_follow_the_longest_rule_or_their_template(spark):
    rows = [(1, "http://Shop.Example.NET/en/a?b#c"), (2, "https://x.net?q"), (3, None), (4, "no scheme"), (5, "ftp://example.com/de/x#f"),
            (6, "http://a.org/fr/1"), (7, "http://net/"), (7, "http://net/"), (8, "http://notnet/a"), (9, "a://b.net/://c.org/fr/")]
    pages = spark.createDataFrame(rows, "page_id int, url string").withColumn("host", F.lit("x")).withColumn("rule", F.lit(1))
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, RULES).collect()]
    assert sorted(found) == [
        (1, "shop.example.net", "/en/a", "example.net/en/", "allow"), (2, "x.net", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "example.com", "/de/x", "example.com/de/", "block"), (6, "a.org", "/fr/1", "org/fr/", "allow"),
        (7, "net", "/", "net/", "block"), (7, "net", "/", "net/", "block"), (8, "notnet", "/a", None, "allow"),
        (9, "b.net", "/://c.org/fr/", "net/", "block")]
    assert filter_urls(pages.where("false"), RULES).count() == 0


def test_undecided_address_shares_the_fate_of_its_template(spark):
    rows = [(k, f"http://spam.example/p/1{k}") for k in range(60)] + [(100, "http://spam.example/p/2"), (101, "http://fine.example/p/2")]
    found = filter_urls(spark.createDataFrame(rows, "page_id int, url string"), [("block", "spam.example/p/1")])
    assert {r.page_id: (r.rule, r.verdict) for r in found.where("page_id >= 100").collect()} == {100: (None, "block"), 101: (None, "allow")}
