"""Duplicate operators against brute force on small texts and vectors, odd rows included."""

import numpy as np
from pyspark.sql import functions as F

from adlens.llm.exact_duplicates import exact_duplicates
from adlens.llm.groups import connected_components
from adlens.llm.text_duplicates import candidate_groups, near_duplicates, possibly_among, sketched
from adlens.llm.vector_duplicates import near_duplicate_vectors

WORDS = [f"w{k}" for k in range(400)]


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (7, None)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 160)}


def test_exact_duplicates_with_null_empty_and_repeated_rows(spark, documents):
    docs = documents(["Same text", "same TEXT", "other", None, "", "É", "é", "same length!", "same lengthX", "other"],
                     [1, 2, 3, 4, 5, 6, 7, 8, 9, 3])
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs.withColumn("digest", docs.lang)).collect()}
    assert found == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 2, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True),
                     (7, 7, 1, True), (8, 8, 1, True), (9, 9, 1, True)}
    assert exact_duplicates(docs.where("false")).count() == 0


def test_near_duplicates_equal_brute_force(spark, documents):
    random = np.random.default_rng(3)
    base = [" ".join(random.choice(WORDS, size)) for size in (4, 9, 30, 120, 600)]
    texts = [None, "", "  \t ", "one", "ONE", "one two"]
    for text in base:
        words = text.split()
        for changes in (0, 1, 2, len(words) // 25, len(words) // 12, len(words) // 6):
            own = list(words)
            for at in random.integers(0, len(own), changes):
                own[at] = "changed"
            texts.append(" ".join(own))
    docs = documents(texts)
    for size in (2, 5):
        sets = [shingles(t, size) for t in texts]
        expected = components(range(len(texts)), lambda a, b: sets[a] and sets[b] and
                              100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
        found = {r.doc_id: r for r in near_duplicates(docs, shingle_words=size).collect()}
        assert {i: r.component_id for i, r in found.items()} == expected
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert near_duplicates(docs.where("false")).count() == 0


def test_near_duplicate_vectors_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 16))
    near = np.concatenate([c + random.normal(scale=0.2, size=(30, 16)) for c in centres]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(near)]
    rows += [(5000 + k, near[0].tolist(), 0) for k in range(5)]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] + [1.0] * 15, 1), (9003, near[0].tolist(), None),
           (9004, [None] + [1.0] * 15, 0), (9005, [], 0), (9006, [1.0, 2.0], 0), (9007, [2.0, 4.0], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(found) == len(rows) + len(odd)
    unit = np.array([v for _, v, _ in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([g for *_, g in rows])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    expected, ids = links.sum(axis=1) - 1, [i for i, *_ in rows]
    assert sum(found[i].n_links for i in ids) >= 0.99 * expected.sum()
    assert all(found[i].n_links <= n for i, n in zip(ids, expected))
    assert all(found[i].n_links == 0 for i in range(9000, 9006)) and found[9006].n_links == found[9007].n_links == 1


def test_a_large_dense_group_keeps_all_its_links(spark):
    random = np.random.default_rng(8)
    centre = random.normal(size=64)
    group = centre + random.normal(scale=0.25, size=(1500, 64))
    vectors = np.concatenate([group, random.normal(size=(3000, 64))])
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()))


def test_texts_are_thinned_out_by_id(spark):
    rows = spark.range(2000).selectExpr("id", "'text' AS bitmap")
    ids = spark.range(0, 2000, 50)
    found = {r.id for r in possibly_among(rows, ids, 1 << 16).collect()}
    assert set(range(0, 2000, 50)) <= found and len(found) < 200
    assert possibly_among(rows, ids.where("false")).count() == 0


def test_near_duplicates_with_clashing_columns_and_a_very_long_text(spark, documents):
    texts = [" ".join(WORDS * 200), " ".join(WORDS * 200) + " end", " ".join(reversed(WORDS))]
    docs = documents(texts).withColumnRenamed("lang", "candidates").withColumnRenamed("source", "bucket")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(0, 0), (1, 0), (2, 2)}


def test_texts_of_one_template_form_no_large_group(spark):
    # Made-up texts: two of them share 62 of 138 different words; texts 0 and 1 differ in one word.
    shared = [f"form{w}" for w in range(62)]
    rows = [(d, " ".join(shared + [f"own{max(d, 1)}x{w}" for w in range(37)] + [f"last{d}"])) for d in range(1500)]
    sketches = sketched(spark.createDataFrame(rows, "id bigint, text string"), 1).cache()
    in_bands = sketches.select("id", F.explode("bands").alias("band"))
    assert in_bands.groupBy("band").count().agg(F.max("count")).first()[0] > 20
    groups = candidate_groups(in_bands, sketches, 80).groupBy("component").agg(F.collect_set("id").alias("ids")).collect()
    assert max(len(g.ids) for g in groups) < 10
    assert any({0, 1} <= set(g.ids) for g in groups)
