"""Sessions go on over midnight and end after a longer gap."""

from chatlens.operators import history as H


def test_a_session_over_midnight(spark):
    # Windows of one channel, made up for the test: the last one comes ten minutes and ten seconds after the one before.
    rows = spark.createDataFrame(
        [("a", "2026-03-13 23:59:30", 5, 10, "x"), ("a", "2026-03-14 00:09:30", 7, 30, None), ("a", "2026-03-14 00:09:40", 7, 20, "y"),
         ("a", "2026-03-14 00:19:50", 1, 0, "y")], "channel string, t string, count long, viewers int, game string")
    history = rows.selectExpr("channel", "timestamp(t) AS window_end", "count", "viewers", "game")
    found = sorted((str(r.started), str(r.ended), r.messages, r.peak_viewers, r.busiest_count, str(r.busiest_end), r.games)
                   for r in H.broadcast_sessions(history).collect())
    assert found == [
        ("2026-03-13 23:59:00", "2026-03-14 00:09:40", 12, 30, 7, "2026-03-14 00:09:30", 2),
        ("2026-03-14 00:19:20", "2026-03-14 00:19:50", 0, 0, 1, "2026-03-14 00:19:50", 1)]
