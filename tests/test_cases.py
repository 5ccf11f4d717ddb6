"""Hand-written cases for the rules that are easy to get wrong."""

import datetime as dt
import math

import pytest

from chatlens.functions import date_key, day_offset, engagement_score, spam_score, word_count
from chatlens.operators import boards as B
from chatlens.operators import envelopes as E
from chatlens.operators import scores as S
from chatlens.operators import windows as W
from chatlens.sources import schemas


def T(s):
    return dt.datetime.fromisoformat(s)


def test_word_count_follows_java_split(spark):
    cases = {"": 1, " ": 0, "a b": 2, "a b ": 2, " a b": 3, "a b": 1, "a\u000bb": 2,
             "\t\n": 0, "  two  words  ": 3, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r.m: r.w for r in df.select("m", word_count("m").alias("w")).collect()}
    assert got == cases


def test_scores(spark):
    df = spark.createDataFrame([(30, 1000, 60), (7, 70, 21), (1, 4000, 3), (1, 0, 0)],
                               "count long, viewers int, messageLength long")
    rows = df.select(engagement_score().alias("e"), spam_score().alias("s")).collect()
    assert [r.e for r in rows[:3]] == [60.0, 199.0, 0.0]
    assert math.isinf(rows[3].e) and rows[3].e > 0
    assert [r.s for r in rows] == [2.0, 3.0, 3.0, 0.0]


def test_date_key_and_offsets(spark):
    df = spark.createDataFrame([(T("2024-01-01 15:00:10"),), (T("2024-01-02 00:00:00"),)], "t timestamp")
    rows = df.select(date_key("t").alias("d"), day_offset("t").alias("o"),
                     day_offset("t", "12h").alias("h")).collect()
    assert [(r.d, r.o, r.h) for r in rows] == [("20240101", 54010000, 10810000), ("20240102", 0, 0)]


# Chat messages below are made up for the tests.
def _messages(spark, rows):
    return spark.createDataFrame(rows, "seq long, ts timestamp, channel string, viewers int, game string, message string")


def test_sliding_windows_example(spark):
    msgs = _messages(spark, [
        (1, T("2024-01-01 09:00:01"), "alpha", 1000, "chess", "hello there"),
        (2, T("2024-01-01 09:00:10"), "alpha", 2000, "chess", "gg"),
        (3, T("2024-01-01 09:00:10"), "alpha", 500, "go", "one two three four"),
        (4, T("2024-01-01 09:00:25"), "alpha", 4000, "go", "nice move"),
    ])
    status = W.channel_status(msgs).orderBy("window_end")
    got = [(r.window_end.strftime("%H:%M:%S"), r.time, r["count"], r.viewers, r.game, r.messageLength)
           for r in status.collect()]
    assert got == [("09:00:10", 32410000, 1, 1000, "chess", 2),
                   ("09:00:20", 32420000, 3, 500, "go", 7),
                   ("09:00:30", 32430000, 4, 4000, "go", 9),
                   ("09:00:40", 32440000, 3, 4000, "go", 7),
                   ("09:00:50", 32450000, 1, 4000, "go", 2)]
    scores = S.window_scores(status).orderBy("window_end").collect()
    assert [r.engagement_score for r in scores] == [2.0, 12.0, 2.0, 1.0, 0.0]
    assert [r.spam_score for r in scores] == [2.0, 2.0, 2.0, 2.0, 2.0]
    latest = S.latest_scores(status).collect()
    assert len(latest) == 1 and latest[0].window_end == T("2024-01-01 09:00:50")


def test_tumbling_and_uneven_windows(spark):
    msgs = _messages(spark, [(1, T("2024-01-01 09:00:59"), "a", 1, "g", "x"),
                             (2, T("2024-01-01 09:01:00"), "a", 2, "g", "y z")])
    tumbling = W.channel_status(msgs, 60, 60).orderBy("window_end").collect()
    assert [(r["count"], r.messageLength) for r in tumbling] == [(1, 1), (1, 2)]
    # 25 s windows sliding by 10 s: each end a multiple of 10 s.
    membership = W.window_membership(msgs, 25, 10).where("seq = 1").collect()
    assert sorted(r.window_end.second for r in membership) == [0, 10, 20]
    assert sorted(r.window_end.minute for r in membership) == [1, 1, 1]
    with pytest.raises(ValueError):
        W.channel_status(msgs, 10, 30)


def _envelopes(spark, values):
    rows = [(i, 0, i, T("2024-01-01 09:00:00"), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.CHAT_ENVELOPES)


# Made-up envelopes for the test, each changing one thing of a good record.
GOOD = '{"Time":"2024-01-01T09:00:01.000Z","Channel":"alpha","User":"u1","Message":"hello there","Viewers":1000,"Game":"chess","Delay":0}'
DECODING_CASES = [
    (GOOD, ("alpha", 1000, "chess", "hello there", True, "09:00:01")),
    (GOOD.replace(',"User":"u1"', "").replace(',"Delay":0', ',"Extra":[1]'),
     ("alpha", 1000, "chess", "hello there", True, "09:00:01")),
    (GOOD.replace('"Time":"2024-01-01T09:00:01.000Z",', ""), ("alpha", 1000, "chess", "hello there", True, "09:00:00")),
    (GOOD.replace('"Time":"2024-01-01T09:00:01.000Z"', '"Time":"soon"'), ("alpha", 1000, "chess", "hello there", True, "09:00:00")),
    (GOOD.replace("1000", '"12"'), ("alpha", 12, "chess", "hello there", True, "09:00:01")),
    (GOOD.replace("1000", "12.9"), ("alpha", 12, "chess", "hello there", True, "09:00:01")),
    (GOOD.replace("1000", "-12.9"), ("alpha", -12, "chess", "hello there", True, "09:00:01")),
    (GOOD.replace("1000", '"12.9"'), ("Error", 0, "Error", "", False, "09:00:01")),
    (GOOD.replace("1000", "true"), ("Error", 0, "Error", "", False, "09:00:01")),
    (GOOD.replace("1000", "null"), ("Error", 0, "Error", "", False, "09:00:01")),
    (GOOD.replace("1000", "3000000000"), ("Error", 0, "Error", "", False, "09:00:01")),
    (GOOD.replace('"chess"', "null"), ("Error", 0, "Error", "", False, "09:00:01")),
    (GOOD.replace('"hello there"', "42"), ("Error", 0, "Error", "", False, "09:00:01")),
    (GOOD.replace('"Channel":"alpha",', ""), ("Error", 0, "Error", "", False, "09:00:01")),
    ("{}", ("Error", 0, "Error", "", False, "09:00:00")),
    (GOOD.replace('"alpha"', '"\\u00e9t\\u00e9 "'), ("été ", 1000, "chess", "hello there", True, "09:00:01")),
    (" \n" + GOOD + "\t", ("alpha", 1000, "chess", "hello there", True, "09:00:01")),
]
REJECT_CASES = [("oops", "invalid_json"), ("[1]", "not_object"), (GOOD[:-5], "invalid_json"),
                (GOOD + " x", "invalid_json"), ('{"a":1,"a":2}', "duplicate_key"), ("", "invalid_json"),
                ("{'a': 1}", "invalid_json"), ('"text"', "not_object"), ("1,2", "invalid_json")]


def test_decoding(spark):
    values = [v for v, _ in DECODING_CASES] + [v for v, _ in REJECT_CASES]
    env = _envelopes(spark, values)
    got = {r.seq: r for r in E.decode_envelopes(env).collect()}
    for i, (_, (ch, vw, gm, msg, ok, hms)) in enumerate(DECODING_CASES):
        r = got[i]
        assert (r.channel, r.viewers, r.game, r.message, r.decoded, r.ts.strftime("%H:%M:%S")) == \
            (ch, vw, gm, msg, ok, hms), DECODING_CASES[i][0]
    rejected = {r.seq: r.reason for r in E.rejected_envelopes(env).collect()}
    n = len(DECODING_CASES)
    assert rejected == {n + i: reason for i, (_, reason) in enumerate(REJECT_CASES)}
    assert E.decode_envelopes(env, on_error="drop").count() == sum(1 for _, e in DECODING_CASES if e[4])


def _latest(spark, pairs):
    rows = [(c, T("2024-01-01 09:00:00"), float(s), float(s), float(s), float(s)) for c, s in pairs]
    return spark.createDataFrame(rows, schemas.SCORES)


def test_boards_order_skip_and_ties(spark):
    latest = _latest(spark, [(f"c{i:02d}", i) for i in range(1, 13)])
    boards = B.leaderboards(latest).collect()
    by = {}
    for r in boards:
        by.setdefault(r.board, []).append((r.rank, r.name))
    assert [n for _, n in sorted(by["viewed"])] == [f"c{i:02d}" for i in range(12, 2, -1)]
    assert [n for _, n in sorted(by["spam"])] == [f"c{i:02d}" for i in range(11, 1, -1)]
    assert sorted(r for r, _ in by["engaged"]) == list(range(1, 11))
    tie = B.most_viewed(_latest(spark, [("a", 5), ("b", 5), ("B", 5)])).collect()
    assert [r.name for r in tie] == ["b", "a", "B"]
    one = _latest(spark, [("solo", 1)])
    assert B.most_engaged(one).count() == 0 and B.most_spammed(one).count() == 0
    docs = {r.board: r.doc for r in B.boards_json(B.leaderboards(one)).collect()}
    assert docs["engaged"] == '{"top":[]}' and '"name":"solo"' in docs["viewed"]


def test_scores_after_reset(spark):
    msgs = _messages(spark, [(1, T("2024-01-01 09:00:01"), "a", 10, "g", "x"),
                             (2, T("2024-01-01 09:05:01"), "b", 10, "g", "x")])
    status = W.channel_status(msgs)
    resets = spark.createDataFrame([(1, T("2024-01-01 09:03:00"), "test")], schemas.BOARD_RESETS)
    got = S.scores_after_reset(status, resets).collect()
    assert [r.channel for r in got] == ["b"]
