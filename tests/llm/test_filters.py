"""Credentials, web archives, calibration and passage search on small rows; all secrets and pages are made up."""

import numpy as np

from adlens.llm.credentials import find_credentials, redact_credentials
from adlens.llm.quality import isotonic
from adlens.llm.toxicity import passages
from adlens.llm.warc import captures, read_archives, write_archives

HEX = "0123456789abcdef" * 2


def test_best_passage_equals_brute_force():
    random = np.random.default_rng(1)
    for _ in range(50):
        scores = np.where(random.random(40) < 0.3, random.random(40) * 3, -0.5)
        positions = np.flatnonzero(scores > 0)
        found = passages(positions, scores[positions], -0.5)
        best = max((scores[a:b].sum() for a in range(40) for b in range(a + 1, 41)), default=0)
        assert np.isclose(max(score for *_, score in found), best)
        assert all(np.isclose(scores[a:b].sum(), score) for a, b, score in found)


def test_isotonic_pools_falling_rates():
    assert np.allclose(isotonic(np.array([0.0, 3, 1, 4]), np.array([4.0, 4, 4, 4])), [0, 0.5, 0.5, 1])


def test_credentials_are_found_and_redacted(spark, documents):
    docs = documents([None, "", f"é token = '{HEX}' end", "password=token: abcdefghij", "Secret: short"])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_credentials(docs).collect()}
    assert found == {0: [], 1: [], 2: [(0, 2, 43), (2, 11, 43)], 3: [], 4: []}
    texts = {r.doc_id: r.text for r in redact_credentials(docs).collect()}
    assert texts[2] == "é [secret]' end" and texts[0] is None and texts[3] == "password=token: abcdefghij"


def test_secrets_of_documents_without_an_id_are_redacted(spark, documents):
    # The tokens are made up for the test.
    docs = documents([f"token = '{HEX}' end", "no secret", f"token = '{HEX}' too"], [None, None, 7])
    assert sorted(r.text for r in redact_credentials(docs).collect()) == ["[secret]' end", "[secret]' too", "no secret"]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 80
    pages = spark.createDataFrame([(1, "http://a/ b", long), (2, None, long), (3, "x", None), (4, "y", "same"), (5, "z", "same")],
                                  "page_id bigint, url string, html string")
    write_archives(pages, str(tmp_path / "archives"))
    rows = {int(r.metadata.fields["capture"]): r.record for r in captures(read_archives(spark, str(tmp_path / "archives"))).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert bytes(rows[2].payload).decode() == long and rows[1].refers_to == rows[2].record_id and rows[3].payload_bytes == 0
