"""Worked cases of click sessions, bid steps and distribution shift on small rows made up here."""

from adlens.operators.sequences import with_session_start
from adlens.plans.exposure import bid_steps
from adlens.sources.logs import parse_auction_log


def test_sessions_end_after_the_timeout_and_cross_buckets(spark):
    # User 1 pauses for exactly the timeout, then for a second more; user 2 clicks through several hours.
    times = [(1, 0), (1, 1800), (1, 3601), (1, 3601), *[(2, 1000 * k) for k in range(12)], (2, 20_000)]
    rows = with_session_start(spark.createDataFrame(times, "user bigint, ts bigint"), "user", "ts")
    assert sorted((r.user, r.ts, r.session_start) for r in rows.collect()) == sorted(
        [(1, 0, 0), (1, 1800, 0), (1, 3601, 3601), (1, 3601, 3601), *[(2, 1000 * k, 0) for k in range(12)], (2, 20_000, 20_000)])


def test_bid_steps_of_a_slot(spark):
    # Bids 199 and 200 part, a broken and a filtered bid are left out, and slot 2 wins nothing.
    queues = [(3, "1,199,0,0,0,0,1;1,200,0,0,0,0,0;1,299,0,0,0,0,1;1,x,0,0,0,0,1;1,250,0,0,0,1,1;1,1.5,0,0,0,0,1"), (2, "1,5,0,0,0,0,0"), (2, "1,5,0,0,0,0")]
    lines = spark.createDataFrame([(20260310, f"1\t1\t1\t{slot}\t{queue}") for slot, queue in queues], "log_day int, line string")
    found = {tuple(r) for r in bid_steps(parse_auction_log(lines, prices=True)).collect()}
    assert found == {(3, 100, 1, 1, 1.0, 0.5), (3, 200, 2, 1, 0.5, 1.0), (2, 0, 1, 0, 0.0, None)}
