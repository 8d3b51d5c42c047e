"""The incremental hourly roll-up on a few deliveries; all wagers are made up for the test."""

import datetime as dt
import os
import tempfile

from tallyrank.streaming import hourly

ts = dt.datetime
SCHEMA = hourly.WAGER_SCHEMA


def deliveries():
    # wager_id, provider, site, account, game, local bet time, stake, payout, loaded_at (UTC)
    return [
        (1, 7, 1, "Ann", 5, ts(2024, 3, 1, 12, 0), "4.00", None, ts(2024, 3, 1, 10, 5)),
        (2, 7, 1, "ann ", 5, ts(2024, 3, 1, 12, 30), None, None, ts(2024, 3, 1, 12, 59)),  # hour 10-11 UTC, on time
        (1, 7, 1, "Ann", 5, ts(2024, 3, 1, 12, 0), "4.00", None, ts(2024, 3, 1, 13, 0)),  # redelivery, on time
        (3, 7, 1, "ann", 5, ts(2024, 3, 1, 12, 40), "9.00", None, ts(2024, 3, 1, 13, 1)),  # 2h01m after the hour
        (1, 7, 1, "Ann", 5, ts(2024, 3, 1, 12, 0), "4.00", None, ts(2024, 3, 1, 13, 30)),  # late redelivery of a counted wager
        (3, 7, 1, "ann", 5, ts(2024, 3, 1, 12, 40), "9.00", None, ts(2024, 3, 1, 14, 0)),  # late redelivery of a lost one
        (6, 7, 1, "ann", 5, ts(2024, 3, 1, 17, 0), "3.00", None, ts(2024, 3, 1, 15, 30)),
        (1, 7, 1, "cat", 5, ts(2024, 3, 1, 17, 5), "2.00", None, ts(2024, 3, 1, 15, 31)),  # the id of another wager
        (4, 7, 2, "bob", 6, ts(2024, 3, 2, 2, 0), "-1.00", None, ts(2024, 3, 2, 1, 0)),   # negative sum: no row
        (5, 9, 2, "bob", 6, ts(2024, 3, 2, 2, 0), "1.00", None, ts(2024, 3, 2, 1, 0)),    # unknown provider
        (8, 7, 2, "bob", None, ts(2024, 3, 2, 2, 0), "1.00", None, ts(2024, 3, 2, 1, 0)),  # no game
    ]


def providers(spark):
    return spark.createDataFrame([(7, 2)], "provider_id int, utc_offset_hours int")


def land(spark, folder, rows):
    df = spark.createDataFrame(rows, SCHEMA.replace("decimal(18,2)", "string")).selectExpr(
        "wager_id", "provider_id", "site_id", "account", "game_id", "bet_time",
        "cast(stake as decimal(18,2)) as stake", "cast(payout as decimal(18,2)) as payout", "loaded_at")
    df.write.mode("append").parquet(folder)


def roll_up(spark, root, rows, end=None):
    """Lands the rows, and a heartbeat if it is given, and runs the stream until all is read; gives the state's rows."""
    landing, sink, ckpt = (os.path.join(root, n) for n in ("landing", "sink", "ckpt"))
    land(spark, landing, rows)
    if end:
        hourly.heartbeat(providers(spark), end).write.mode("append").parquet(landing)
    queries = hourly.start_hourly_rollup(spark, landing, providers(spark), sink, ckpt)
    for q in queries:
        q.awaitTermination()
    kept = sorted((r["hour_end"], r["site_id"], r["account"], r["game_id"], float(r["stake_sum"]), r["bet_count"])
                  for r in hourly.read_hourly_rollup(spark, sink).collect())
    late = sorted(r["wager_id"] for r in hourly.read_late_wagers(spark, sink).collect())
    return kept, late, sum(s["numRowsTotal"] for s in queries[0].lastProgress["stateOperators"])


FIRST = (ts(2024, 3, 1, 11, 0), 1, "ann", 5, 4.0, 2)
SECOND = [(ts(2024, 3, 1, 16, 0), 1, "ann", 5, 3.0, 1), (ts(2024, 3, 1, 16, 0), 1, "cat", 5, 2.0, 1)]


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_an_hour_is_written_once_when_it_is_finished(spark):
    root = folder()
    assert roll_up(spark, root, deliveries()[:3])[:2] == ([], [])
    assert roll_up(spark, root, deliveries()[3:8])[:2] == ([FIRST], [3])
    kept, late, state = roll_up(spark, root, deliveries()[8:], ts(2024, 3, 2, 9))
    assert (kept, late) == ([FIRST, *SECOND], [3])
    assert state <= 1  # the heartbeat itself


def test_batches_cut_elsewhere_give_the_same_rows(spark):
    assert roll_up(spark, folder(), deliveries(), ts(2024, 3, 2, 9))[:2] == ([FIRST, *SECOND], [3])


def test_state_does_not_grow_with_the_days(spark):
    root, sizes = folder(), []
    for day in range(1, 5):
        rows = [(100 * day + i, 7, 1, f"u{i}", 5, ts(2024, 3, day, 10) + dt.timedelta(minutes=10 * i), "1.00", None,
                 ts(2024, 3, day, 8, 1) + dt.timedelta(minutes=10 * i)) for i in range(60)]
        kept, _, size = roll_up(spark, root, rows)
        sizes.append(size)
    assert len(kept) > 3 * 60
    assert max(sizes) <= 20
