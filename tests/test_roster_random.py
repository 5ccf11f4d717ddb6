"""Roster queries on generated directory polls agree with a step-by-step replay."""

import datetime as dt
import json
import random

import pytest

from chatlens.operators import roster as R
from chatlens.plans.directory import Directory
from chatlens.sources import schemas
from compare import diff
from roster_model import replay

START = dt.datetime(2026, 3, 14, 23, 50, 0)


def generated_pages(seed, polls=70, pool=7):
    """Directory pages made up for the test: random listings of a small pool of
    channels, with duplicates, empty polls, bad entries, error bodies and
    truncated text; polls cross midnight and several sweeps."""
    rng = random.Random(seed)
    names = [f"ch{i}" for i in range(pool)]
    rows = []
    for pid in range(polls):
        poll_ts = START + dt.timedelta(seconds=20 * pid)
        pages = rng.choice([1, 1, 2])
        kind = rng.random()
        for page in range(pages):
            offset = page * 10
            listed = rng.sample(names, rng.randint(0, 4))
            if rng.random() < 0.15 and listed:
                listed.append(listed[0])                      # rank shift: listed twice
            entries = [{"channel": {"name": n}, "viewers": rng.randint(0, 999),
                        "game": rng.choice(["chess", "go", None]), "delay": rng.choice([0, 30])}
                       for n in listed]
            body = {"_total": 99, "streams": entries}
            text = json.dumps(body)
            if kind < 0.05:
                text = '{"error":"Service Unavailable","status":503}'
            elif kind < 0.08 and entries:
                entries[0]["channel"]["name"] = rng.choice(["", None])
                text = json.dumps(body)
            elif kind < 0.10:
                text = text[:-3]
            elif kind < 0.14:
                text = json.dumps({"_total": 0, "streams": []})
            rows.append((pid, poll_ts, offset, poll_ts, text))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_generated_polls(spark, seed):
    rows = generated_pages(seed)
    pages = spark.createDataFrame(rows, schemas.DIRECTORY_PAGES)
    model = replay([dict(poll_id=r[0], poll_ts=r[1], page_offset=r[2], body=r[4]) for r in rows])
    d = Directory(pages)
    versions = [(v["channel"], v["valid_from"], v["valid_to"], v["viewers"], v["game"], v["delay"],
                 v["poll_id"]) for v in model["versions"]]
    assert not diff(d.versions().collect(), versions), diff(d.versions().collect(), versions)
    for got, key in [(d.added(), "added"), (d.removed(), "removed"),
                     (R.roster_after_each_poll(d.listings, d.polls), "after")]:
        problem = diff(got.collect(), model[key])
        assert not problem, f"{key}: {problem}"


def generated_lines(seed, count=400):
    """Chat lines made up for the test, for pool channels and others."""
    rng = random.Random(seed * 7 + 1)
    rows = []
    for seq in range(count):
        ts = START + dt.timedelta(microseconds=rng.randint(-60_000_000, 1_500_000_000))
        target = rng.choice(["#ch0", "#ch1", "#ch2", "#ch3", "#ch6", "#nobody", "#", "ch1", "#CH1"])
        rows.append((seq, ts, rng.choice(["u1", None]), target, "hi there"))
    rows += rows[:20]                                          # a replayed capture segment
    return rows


@pytest.mark.parametrize("seed", [1, 4])
def test_generated_enrichment(spark, seed):
    from chatlens.operators import enrich as N
    from roster_model import enrich

    pages = generated_pages(seed)
    model = replay([dict(poll_id=r[0], poll_ts=r[1], page_offset=r[2], body=r[4]) for r in pages])
    lines = generated_lines(seed)
    d = Directory(spark.createDataFrame(pages, schemas.DIRECTORY_PAGES))
    matched = N.match_lines(spark.createDataFrame(lines, schemas.CHAT_LINES), d.versions(), d.polls,
                            bucket_s=60)
    exp_enriched, exp_dropped = enrich([dict(seq=r[0], ts=r[1], sender=r[2], target=r[3], message=r[4])
                                        for r in lines], model["versions"], model["valid"])
    assert not diff(N.enriched_lines(matched).collect(), exp_enriched)
    assert not diff(N.dropped_lines(matched).collect(), exp_dropped)
