"""Only text that is one whole JSON object counts as an envelope."""

from pyspark.sql import functions as F

from chatlens.operators import directory as D
from chatlens.operators import envelopes as E

GOOD = '{"Time": "2026-03-14T00:00:00.000Z", "Channel": "a", "User": "u", "Message": "m", "Viewers": %s, "Game": "g"}'


def test_stray_text_is_rejected(spark):
    # Deliberately damaged records, made up for the test.
    good = GOOD % 5
    texts = [good, f" {good}\n", f"{good}]", f"{good}] stray text", f"{good},0]", f"{good},0", good[:-1], "", "[1]",
             GOOD % '"12"', GOOD % '"12\\n"']
    rows = spark.createDataFrame(list(enumerate(texts)), "seq long, value string").withColumn(
        "arrival_ts", F.lit("2026-03-14 00:00:01").cast("timestamp")).withColumn("slot", F.lit(0)).withColumn(
        "slot_offset", F.col("seq"))
    found = {r.seq: (r.decoded, r.viewers) for r in E.decode_envelopes(rows).collect()}
    assert found == {0: (True, 5), 1: (True, 5), 9: (True, 12), 10: (False, 0)}


def test_only_repeats_of_an_envelopes_own_members_are_rejected(spark):
    # Made up for the test: an extra member holds a name twice, then the envelope itself does.
    nested = (GOOD % 7)[:-1] + ', "Extra": {"a": 1, "b": [{"c": 1, "c": 2}], "a": 3}}'
    in_game = (GOOD % 7).replace('"g"', '{"a": 1, "a": 2}')
    own = (GOOD % 7)[:-1] + ', "Viewers": 8}'
    rows = spark.createDataFrame(list(enumerate([nested, in_game, own, f"{nested} x"])), "seq long, value string").withColumn(
        "arrival_ts", F.lit("2026-03-14 00:00:01").cast("timestamp")).withColumn("slot", F.lit(0)).withColumn("slot_offset", F.col("seq"))
    found = {r.seq: (r.decoded, r.viewers, str(r.ts)) for r in E.decode_envelopes(rows).collect()}
    assert found == {0: (True, 7, "2026-03-14 00:00:00"), 1: (False, 0, "2026-03-14 00:00:00")}
    assert {r.seq: r.reason for r in E.rejected_envelopes(rows).collect()} == {2: "duplicate_key", 3: "invalid_json"}


def test_a_page_may_repeat_names_inside_its_listings(spark):
    # Pages made up for the test.
    listing = '{"viewers": 3, "channel": {"name": "a", "status": 1, "status": 2}, "game": null, "delay": 0}'
    bodies = [f'{{"streams": [{listing}], "_total": 1}}', f'{{"streams": [{listing}], "streams": []}}', f'{{"x": {listing}}}']
    pages = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "poll_id long, body string").selectExpr(
        "poll_id", "timestamp'2026-03-14 00:00:00' AS poll_ts", "0 AS page_offset", "body")
    found = {r.poll_id: r for r in D.page_faults(pages).collect()}
    assert [found[i].fault for i in range(3)] == [None, "unparseable", "no_streams"]
    assert [(e.channel, e.viewers, e.game, e.delay) for e in found[0].listings] == [("a", 3, None, 0)]
