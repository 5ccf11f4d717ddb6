"""Directory, roster and enrichment queries agree with a step-by-step replay."""

import pyarrow.parquet as pq
import pytest

from chatlens.plans import directory, producer
from compare import diff
from roster_model import enrich, replay


def _rows(folder, name):
    table = pq.read_table(f"{folder}/{name}.parquet")
    out = table.to_pylist()
    for r in out:
        for k, v in r.items():
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                r[k] = v.replace(tzinfo=None)
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    model = replay(_rows(folder, "directory_pages"))
    return folder, model


def test_polls_and_rejections(spark, case):
    folder, model = case
    got = directory.rejected_polls(spark, folder).select("poll_id", "reason").collect()
    expected = [(p["poll_id"], p["reason"]) for p in model["polls"] if p["reason"]]
    assert not diff(got, expected), diff(got, expected)
    polls = directory.directory_polls(spark, folder).where("valid").select("poll_id", "poll_no").collect()
    assert not diff(polls, [(p["poll_id"], p["poll_no"]) for p in model["valid"]])


def test_roster_versions(spark, case):
    folder, model = case
    got = directory.roster_versions(spark, folder).collect()
    expected = [(v["channel"], v["valid_from"], v["valid_to"], v["viewers"], v["game"], v["delay"],
                 v["poll_id"]) for v in model["versions"]]
    assert not diff(got, expected), diff(got, expected)


def test_added_removed_after(spark, case):
    folder, model = case
    for name, key in [("channels_added", "added"), ("channels_removed", "removed"),
                      ("roster_after_each_poll", "after")]:
        got = getattr(directory, name)(spark, folder).collect()
        problem = diff(got, model[key])
        assert not problem, f"{name}: {problem}"


def test_churn_counts(spark, case):
    folder, model = case
    got = {r.poll_id: r for r in directory.roster_churn(spark, folder).collect()}
    for p in model["valid"]:
        k = p["poll_no"]
        row = got[p["poll_id"]]
        assert row.added == sum(1 for a in model["added"] if a[1] == k)
        assert row.unlisted == sum(1 for a in model["removed"] if a[1] == k)
        assert row.roster_size == sum(1 for a in model["after"] if a[1] == k)


def test_enrichment(spark, case):
    folder, model = case
    lines = _rows(folder, "chat_lines")
    enriched, dropped = enrich(lines, model["versions"], model["valid"])
    got = producer.enrich_chat_lines(spark, folder).collect()
    assert not diff(got, enriched), diff(got, enriched)
    got_d = producer.dropped_chat_lines(spark, folder).collect()
    assert not diff(got_d, dropped), diff(got_d, dropped)
