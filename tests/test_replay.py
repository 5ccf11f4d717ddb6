"""The board replay agrees with recomputing the boards at every window close."""

import os

import pytest

from chatlens import settings
from chatlens.operators.replay import board_timeline
from chatlens.operators.scores import window_scores
from chatlens.plans import consumer
from chatlens.sources import tables
from compare import diff


def brute_force(scores, resets, k=settings.BOARD_SIZE):
    rows = []
    for e in sorted({s["window_end"] for s in scores}):
        cut = max((r for r in resets if r <= e), default=None)
        latest = {}
        for s in scores:
            if s["window_end"] <= e and (cut is None or s["window_end"] > cut):
                if s["channel"] not in latest or s["window_end"] > latest[s["channel"]]["window_end"]:
                    latest[s["channel"]] = s
        for board, col, skip in settings.BOARDS:
            ranked = sorted(latest.values(), key=lambda s: (s[col], s["channel"].encode()), reverse=True)
            for i, s in enumerate(ranked[skip:skip + k]):
                rows.append((e, board, i + 1, s["channel"], s[col]))
    return rows


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_board_timeline(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    status = consumer.status(spark, folder).cache()
    resets = tables.board_resets(spark, folder)
    got = board_timeline(status, resets, block_s=600).collect()
    scores = [r.asDict() for r in window_scores(status).collect()]
    expected = brute_force(scores, [r.reset_ts for r in resets.collect()])
    status.unpersist()
    assert not diff(got, expected), diff(got, expected)
