"""Properties of the window aggregation on generated messages."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.operators import windows as W
from compare import diff

BASE = dt.datetime(2024, 1, 1, 23, 59, 0)

# Generated chat messages (made up for the test): a few channels, times
# around midnight, text drawn from words and every kind of white space.
message = st.tuples(
    st.sampled_from(["a", "b", "Error", "c c"]),
    st.integers(min_value=0, max_value=120_000_000),          # micros after BASE
    st.integers(min_value=0, max_value=50_000),
    st.sampled_from(["chess", "go"]),
    st.text(alphabet=st.sampled_from(list("xy \t\n\u000b ")), max_size=8),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=40))
def test_counts_and_partitioning(spark, rows):
    data = [(i, BASE + dt.timedelta(microseconds=us), ch, v, g, m)
            for i, (ch, us, v, g, m) in enumerate(rows)]
    msgs = spark.createDataFrame(data, "seq long, ts timestamp, channel string, viewers int, game string, message string")
    status = W.channel_status(msgs)
    total = status.groupBy().sum("count").collect()[0][0]
    assert total == 3 * len(data)
    again = W.channel_status(msgs.repartition(5, "seq"))
    assert not diff(status.collect(), again.collect())
    tumbling = W.channel_status(msgs, 60, 60).groupBy().sum("count").collect()[0][0]
    assert tumbling == len(data)


# Generated chat lines (made up for the test) with arbitrary Unicode text,
# quotes, backslashes and control characters.
line = st.tuples(
    st.text(min_size=0, max_size=12),
    st.one_of(st.none(), st.text(max_size=6)),
    st.text(max_size=30),
    st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1)),
    st.one_of(st.none(), st.text(max_size=8)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=600)),
    st.integers(min_value=0, max_value=10**15),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_envelopes_decode_to_what_was_published(spark, rows):
    from chatlens.operators import enrich as N
    from chatlens.operators import envelopes as E

    data = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(microseconds=us), ch, sender, msg, v, g, d)
            for i, (ch, sender, msg, v, g, d, us) in enumerate(rows)]
    enriched = spark.createDataFrame(
        data, "seq long, ts timestamp, channel string, sender string, message string, "
              "viewers int, game string, delay int")
    published = N.encode_envelopes(enriched)
    topic = published.select("seq", F.lit(0).alias("slot"), F.col("seq").alias("slot_offset"),
                             F.lit(dt.datetime(2030, 1, 1)).alias("arrival_ts"), "value")
    decoded = {r.seq: r for r in E.decode_envelopes(topic).collect()}
    assert len(decoded) == len(data)
    for seq, ts, ch, _, msg, v, g, _ in data:
        r = decoded[seq]
        if v is None or g is None:
            assert (r.channel, r.decoded) == ("Error", False)
        else:
            assert (r.channel, r.viewers, r.game, r.message, r.decoded) == (ch, v, g, msg, True)
            assert r.ts == ts.replace(microsecond=ts.microsecond // 1000 * 1000)
