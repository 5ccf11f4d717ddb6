"""JSON documents served to the dashboard match the rows they nest."""

import json
import math

from chatlens.plans import consumer, history


def _num(v):
    if isinstance(v, str) and v in ("Infinity", "-Infinity", "NaN"):
        return float(v.replace("Infinity", "inf"))
    return v


def test_channel_views_documents(spark, sf001):
    rows = history.read_history(spark, sf001).collect()
    expected = {}
    for r in sorted(rows, key=lambda r: r.time):
        expected.setdefault((r.channel, r.date), []).append(
            {"date": r.date, "count": r["count"], "time": r.time, "viewers": r.viewers,
             "messageLength": r.messageLength})
    docs = history.channel_views_json(spark, sf001).collect()
    assert len(docs) == len(expected)
    for d in docs:
        doc = json.loads(d.doc)
        assert doc["channelName"] == d.channel
        assert doc["channelViews"] == expected[(d.channel, d.date)]


def test_board_documents(spark, sf001):
    boards = consumer.leaderboards(spark, sf001).collect()
    docs = {d.board: json.loads(d.doc) for d in consumer.boards_json(spark, sf001).collect()}
    assert set(docs) == {"viewed", "active", "engaged", "spam"}
    for name, doc in docs.items():
        want = [(r.name, r.value) for r in sorted(boards, key=lambda r: r["rank"]) if r.board == name]
        got = [(e["name"], _num(e["value"])) for e in doc["top"]]
        assert len(got) == len(want)
        for (gn, gv), (wn, wv) in zip(got, want):
            assert gn == wn and (gv == wv or (math.isinf(gv) and math.isinf(wv)))
