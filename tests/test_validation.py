"""Held-out users and replayed days on small tables whose outcome is plain. All users, games and stakes are made up for the test."""

import datetime as dt

from tallyrank.plans import validation

DAY = dt.datetime


def test_lists_are_judged_by_the_truths_of_held_out_users(spark):
    listed = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (2, 1, 1), (3, 1, 1)], "game_id int, rank int, neighbor_id int")
    sources = spark.createDataFrame([(1,), (2,), (3,), (4,)], "game_id int")
    truths = [("test", 1, 1, 3), ("test", 1, 2, 4), ("test", 4, 1, 1), ("test", 9, 1, 1)]  # game 4 has an empty list, game 9 none
    truths = spark.createDataFrame(truths, "split string, game_id int, place int, neighbor_id int")
    rows = validation.holdout_scores(listed, sources, truths, ("test", "later"), k=2).orderBy("split", "j").collect()
    assert [tuple(r) for r in rows] == [
        ("later", 1, 4, 0.5, 0, 0, None, None), ("later", 2, 4, 0.75, 0, 0, None, None),
        ("test", 1, 4, 0.5, 2, 1, 0.25, 0.5), ("test", 2, 4, 0.75, 2, 1, 0.25, 1 / 3)]


def test_truths_are_the_games_played_most_together(spark):
    cells = [("S1", 1, 1, 5), ("S1", 1, 2, 1), ("S1", 1, 3, 2), ("S1", 2, 1, 1), ("S1", 2, 4, 10)]
    cells = spark.createDataFrame(cells, "site_code string, member_id long, game_id int, value long")
    truths = validation.holdout_truths(cells, 2).where("game_id = 1").orderBy("place").collect()
    assert [r.neighbor_id for r in truths] == [3, 4]  # 10 each, the lower number first; game 2 has 5


def test_a_run_reads_the_newest_completed_snapshot_before_it(spark):
    near = spark.createDataFrame([(DAY(2024, 3, d, 2), 1, d, 0.5) for d in (16, 17, 18)], "snapshot_ts timestamp_ntz, game_id int, neighbor_id int, sim double")
    log = [("similarity", "production", DAY(2024, 3, d, 2), s) for d, s in ((16, "Completed:1"), (17, "Failed: no space"), (18, "Completed:1"))]
    log = spark.createDataFrame(log, "job string, environment string, snapshot_ts timestamp_ntz, status string")
    runs = (DAY(2024, 3, 16), DAY(2024, 3, 18), DAY(2024, 3, 18, 2), DAY(2024, 3, 19))
    chosen = validation.neighbors_by_run(near, log, runs).orderBy("as_of").collect()
    assert [(r.as_of, r.neighbor_id) for r in chosen] == [(runs[1], 16), (runs[2], 16), (runs[3], 18)]


def test_a_run_without_a_snapshot_lists_hot_games(spark):
    one, two = DAY(2024, 3, 1), DAY(2024, 3, 2)
    facts = [(one, "ann", 1, 5), (one, "bob", 2, 9), (one, "bob", 3, 9), (two, "ann", 1, 5), (two, "bob", 2, 1)]
    facts = spark.createDataFrame(facts, "as_of timestamp_ntz, account string, game_id int, stake_sum int").selectExpr("as_of", "1 site_id", "account", "game_id", "stake_sum")
    near = spark.createDataFrame([(two, 1, 7, 0.5), (two, 1, 8, 0.9), (two, 1, 9, 0.9)], "as_of timestamp_ntz, game_id int, neighbor_id int, sim double")
    eligible = spark.createDataFrame([(g,) for g in (1, 2, 3, 7, 8)], "game_id int")
    history = facts.select("as_of", "site_id", "account", "game_id")
    rows = validation.replayed_lists(facts, history, near, eligible, k=3).orderBy("as_of", "account", "rank").collect()
    assert [(r.as_of.day, r.account, r.game_id, r.source) for r in rows] == [
        (1, "ann", 2, "hot"), (1, "ann", 3, "hot"), (1, "bob", 1, "hot"),
        (2, "ann", 8, "similar"), (2, "ann", 7, "similar"), (2, "ann", 2, "hot"), (2, "bob", 1, "hot")]
