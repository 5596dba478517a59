"""Worked cases of bid replays, title completions and audience expansion on small rows made up here."""

from adlens.plans import expansion
from adlens.plans.exposure import replayed_bids
from adlens.plans.search import completions
from adlens.sources.logs import parse_auction_bids


def test_bids_replayed_against_other_ads(spark):
    # Ad 1 against a rival of 10; a lone ad; a filtered rival; a click rate of 0; two entries of one ad; broken amounts.
    queues = ["1,10,0.5,0,5,0,0;2,1,1,0,10,0,1", "1,10,0.5,0,5,0,0", "1,10,0.5,0,5,0,0;2,1,1,0,99,1", "1,10,0,0,5,0,0;2,1,1,0,6,0",
              "1,10,0.1,0,5,0,0;1,10,1,0,5,0,0;2,1,1,0,6,0", "1,-1,0.5,0,5,0,0;2,1,1,0,6,0", "1,x,0.5,0,5,0,0;2,1,1,0,6,0"]
    lines = spark.createDataFrame([(f"1\t1\t1\t1\t{queue}",) for queue in [*queues, queues[0], ""]], "line string")
    asked = spark.createDataFrame([(1, 1, 20), (2, 1, 21), (3, 1, 11), (4, 1, 12), (5, 3, 5)], "sample_id bigint, ad_id bigint, bid bigint")
    found = {r.sample_id: (r.auctions, r.wins, r.win_share) for r in replayed_bids(asked, parse_auction_bids(lines)).collect()}
    # At 20 the first auction is a tie, at 11 the fifth.
    assert {k: v[:2] for k, v in found.items() if k < 5} == {1: (6, 3), 2: (6, 5), 3: (6, 2), 4: (6, 3)}
    assert found[5] == (0, 0, None) and found[1][2] == 0.5


def test_completions_ignore_case_and_outer_space(spark):
    rows = [(1, " Ab c", 1), (1, " Ab c", 1), (2, "aB C　", 0), (3, "abd", 0), (4, " ", 1), (5, "x", None)]
    found = {(r.beginning, r.position): (r.title, r.shown, r.clicks) for r in completions(spark.createDataFrame(rows, "log_id int, title string, label int")).collect()}
    best, other = ("ab c", 2, 1), ("abd", 1, 0)
    assert found == {("a", 1): best, ("a", 2): other, ("ab", 1): best, ("ab", 2): other, ("ab c", 1): best, ("abd", 1): other}
    short = completions(spark.createDataFrame(rows, "log_id int, title string, label int"), keep=1)
    assert {r.beginning: r.title for r in short.collect()} == {"a": "ab c", "ab": "ab c", "ab c": "ab c", "abd": "abd"}


def test_audiences_are_the_same_in_any_number_of_blocks(spark, monkeypatch):
    pairs = spark.createDataFrame([(1, 10, 1), (1, 10, 1), (1, 11, -1), (2, 12, 1), (2, 99, 1), (3, 10, -1)], "aid bigint, uid bigint, label int")
    tokens = spark.createDataFrame([(10, "a"), (11, "a"), (12, "b"), (13, "a"), (14, "b"), (14, "a")], "uid bigint, token string")
    users = spark.createDataFrame([(u,) for u in range(10, 17)], "uid bigint")
    results = []
    for cells in (expansion.TABLE_CELLS, 1):
        monkeypatch.setattr(expansion, "TABLE_CELLS", cells)
        results.append(sorted(map(tuple, expansion.expanded_audiences(pairs, tokens, users, keep=4).collect())))
    assert results[0] == results[1]
    # User 99 has no profile, so half of ad 2's similarity is lost; users without tokens follow by uid.
    assert [r[:3] for r in results[0]] == [(1, 1, 13), (1, 2, 14), (1, 3, 12), (1, 4, 15), (2, 1, 14), (2, 2, 10), (2, 3, 11), (2, 4, 13)]
    assert results[0][0][3] == 1.0 and 0 < results[0][4][3] < 0.5
