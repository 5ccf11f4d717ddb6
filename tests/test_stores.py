"""Jobs that write tables: reruns, retries and read-back."""

import datetime as dt

from pyspark.sql import functions as F

from chatlens.operators import envelopes as E
from chatlens.operators import history as H
from chatlens.operators import scores as S
from chatlens.operators import windows as W
from chatlens.plans import consumer, history, jobs
from chatlens.sources import schemas, store, tables, topic
from compare import diff


def test_history_write_is_idempotent(spark, sf001):
    status = consumer.channel_status(spark, sf001)
    path = f"{store.run_folder(spark, 'test_history')}/history"
    first = jobs.store_history(status, path, batch_id=7).collect()
    again = jobs.store_history(status, path, batch_id=7).collect()   # a retried batch
    assert not diff(first, status.collect())
    assert not diff(again, first)
    raw = store.read_history_store(spark, path)
    assert raw.count() == status.count()
    assert dict(raw.dtypes)["date"] == "string"


def test_newer_batch_wins_on_read(spark, sf001):
    status = consumer.channel_status(spark, sf001)
    path = f"{store.run_folder(spark, 'test_history_batches')}/history"
    store.write_history(status, path, batch_id=1)
    changed = status.withColumn("count", F.col("count") + 100)
    resolved = jobs.store_history(changed, path, batch_id=2).collect()
    assert not diff(resolved, changed.collect())


def test_consumer_run_twice_leaves_tables_unchanged(spark, sf001):
    root = store.run_folder(spark, "test_consumer")
    envelopes = tables.chat_envelopes(spark, sf001)
    latest_root = jobs.run_consumer_batch(envelopes, root)
    first = store.read_current(spark, latest_root, schemas.SCORES).collect()
    jobs.run_consumer_batch(envelopes, root)
    second = store.read_current(spark, latest_root, schemas.SCORES).collect()
    assert not diff(first, consumer.latest_scores(spark, sf001).collect())
    assert not diff(second, first)
    quarantine = jobs.read_quarantine(spark, root)
    assert not diff(quarantine.collect(), consumer.rejected_envelopes(spark, sf001).collect())
    decoded = jobs.read_records(spark, root, "decoded").select(*schemas.DECODED.fieldNames())
    assert not diff(decoded.collect(), consumer.decode_envelopes(spark, sf001).collect())


def test_rerun_on_less_input_leaves_only_its_own_rows(spark, sf001):
    root = store.run_folder(spark, "test_rerun")
    envelopes = tables.chat_envelopes(spark, sf001)
    fewer = envelopes.where("arrival_ts < '2026-03-13 23:00:00'")
    jobs.run_consumer_batch(envelopes, root)
    latest_root = jobs.run_consumer_batch(fewer, root)   # the batch again, on corrected input
    status = W.channel_status(E.decode_envelopes(fewer))
    stored = jobs.read_status(spark, root).select(*schemas.STATUS.fieldNames())
    assert not diff(stored.collect(), status.select(*stored.columns).collect())
    latest = store.read_current(spark, latest_root, schemas.SCORES)
    assert not diff(latest.collect(), S.latest_scores(status).select(*latest.columns).collect())
    assert not diff(jobs.read_quarantine(spark, root).collect(), E.rejected_envelopes(fewer).collect())


def test_windows_that_span_batches_count_all_messages(spark):
    root = store.run_folder(spark, "test_spans")

    def batch(first, last, viewers):   # made-up messages, one a second, around midnight
        start = dt.datetime(2024, 1, 1, 23, 59, 50)
        rows = [(i, 0, i, start, f'{{"Time": "{(start + dt.timedelta(seconds=i)).isoformat()}.000Z", "Channel": "a", '
                 f'"Viewers": {viewers}, "Game": "g", "Message": "one two"}}') for i in range(first, last)]
        return spark.createDataFrame(rows, schemas.CHAT_ENVELOPES)

    early, late = batch(0, 13, 5), batch(13, 25, 9)
    expected = W.channel_status(E.decode_envelopes(early.union(late))).collect()
    for number, rows in ((1, early), (2, late), (1, early), (2, late)):   # the last two repeat the runs
        latest_root = jobs.run_consumer_batch(rows, root, number)
        if number == 2:
            assert not diff(jobs.read_status(spark, root).drop("last_batch").collect(), expected)
            scores = S.latest_scores(spark.createDataFrame(expected, schemas.STATUS)).collect()
            assert not diff(store.read_current(spark, latest_root, schemas.SCORES).collect(), scores)
    jobs.run_consumer_batch(batch(0, 0, 0), root, 3)   # an empty run
    assert not diff(jobs.read_status(spark, root).drop("last_batch").collect(), expected)


def test_latest_scores_follow_every_scheduled_run(spark, sf001):
    envelopes = tables.chat_envelopes(spark, sf001)
    root = store.run_folder(spark, "test_runs")
    cuts = ["2026-03-13", "2026-03-13 23:00:05", "2026-03-13 23:40:00", "2026-03-15"]
    for number in range(3):
        latest_root = jobs.run_consumer_batch(envelopes.where(f"arrival_ts >= '{cuts[number]}' AND arrival_ts < '{cuts[number + 1]}'"), root, number)
        so_far = W.channel_status(E.decode_envelopes(envelopes.where(f"arrival_ts < '{cuts[number + 1]}'")))
        latest = store.read_current(spark, latest_root, schemas.SCORES)
        assert not diff(latest.collect(), S.latest_scores(so_far).select(*latest.columns).collect())


def test_batches_of_only_good_or_only_bad_records(spark, sf001):
    envelopes = tables.chat_envelopes(spark, sf001)
    bad = E.rejected_envelopes(envelopes).select("seq")
    for rows, kind in ((envelopes.join(bad, "seq", "left_semi"), "quarantine"), (envelopes.join(bad, "seq", "left_anti"), "decoded")):
        root = store.run_folder(spark, "test_kinds")
        jobs.run_consumer_batch(rows, root)
        counts = {k: jobs.read_records(spark, root, k).count() for k in ("decoded", "quarantine")}
        assert counts.pop(kind) == rows.count() > 0 and set(counts.values()) == {0}


def test_versioned_table_keeps_readers_on_committed_version(spark):
    root = f"{store.run_folder(spark, 'test_versions')}/latest"
    assert store.read_current(spark, root, schemas.SCORES).count() == 0
    one = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), 1.0, 1.0, 1.0, 1.0)], schemas.SCORES)
    store.write_version(one, root)
    reader = store.read_current(spark, root, schemas.SCORES)
    store.write_version(one.union(one.withColumn("channel", F.lit("b"))), root)
    assert reader.count() == 1
    assert store.read_current(spark, root, schemas.SCORES).count() == 2


def test_compaction_and_merge(spark, sf001):
    assert not diff(jobs.compact_history(spark, sf001).collect(), history.read_history(spark, sf001).collect())
    merged = jobs.merge_status_into_history(spark, sf001)
    new = consumer.channel_status(spark, sf001)
    old = H.resolve_history(tables.status_archive(spark, sf001)).drop("batch_id")
    keys = ["channel", "date", "time"]
    expected = (new.withColumn("source", F.lit("new"))
                .unionByName(old.join(new.select(*keys), keys, "left_anti").withColumn("source", F.lit("old"))))
    assert not diff(merged.collect(), expected.select(*merged.columns).collect())


def test_published_envelopes_decode_back(spark, sf001):
    from chatlens.plans import producer

    published = producer.publish_envelopes(spark, sf001)
    path = f"{store.run_folder(spark, 'test_topic')}/envelopes"
    topic.write_envelopes(published, "text", path)
    assert spark.read.text(path).count() == published.count()
    as_topic = published.select("seq", F.lit(0).alias("slot"), F.col("seq").alias("slot_offset"),
                                F.current_timestamp().alias("arrival_ts"), "value")
    decoded = E.decode_envelopes(as_topic)
    enriched = producer.enrich_chat_lines(spark, sf001)
    complete = enriched.where("viewers IS NOT NULL AND game IS NOT NULL AND sender IS NOT NULL")
    want = complete.select("seq", "channel", "viewers", "game", "message")
    got = decoded.join(want.select("seq"), "seq", "left_semi").select("seq", "channel", "viewers", "game", "message")
    assert not diff(got.collect(), want.collect())


def test_text_topic_round_trip(spark, sf001):
    from chatlens.plans import producer

    published = producer.publish_envelopes(spark, sf001)
    path = f"{store.run_folder(spark, 'test_text_topic')}/envelopes"
    topic.write_envelopes(published, "text", path)
    read_back = topic.read_text_envelopes(spark, path)
    assert not diff(read_back.select("value").collect(), published.select("value").collect())
    assert read_back.select("seq").distinct().count() == published.count()
    decoded = E.decode_envelopes(read_back)
    assert decoded.count() == published.count()
    assert decoded.where("NOT decoded").count() == \
        producer.enrich_chat_lines(spark, sf001).where("viewers IS NULL OR game IS NULL").count()


def test_every_request_is_answered_or_reported(spark, sf001, odd):
    from chatlens.operators import history as Hops

    for folder in (sf001, odd):
        requests = tables.history_requests(spark, folder)
        hist = history.read_history(spark, folder)
        answered = {r.request_id for r in Hops.answer_history_requests(requests, hist).select("request_id").distinct().collect()}
        reported = {r.request_id: r.reason for r in Hops.unanswered_requests(requests, hist).collect()}
        everyone = {r.request_id for r in requests.select("request_id").collect()}
        assert answered | set(reported) == everyone
        assert not answered & set(reported)
        assert set(reported.values()) <= {"no_channel", "unknown_metric", "unknown_span", "no_history"}


def test_every_envelope_is_decoded_or_quarantined_once(spark, sf001, odd):
    for folder in (sf001, odd):
        envelopes = tables.chat_envelopes(spark, folder)
        decoded = [r.seq for r in E.decode_envelopes(envelopes).select("seq").collect()]
        rejected = [r.seq for r in E.rejected_envelopes(envelopes).select("seq").collect()]
        everyone = [r.seq for r in envelopes.select("seq").collect()]
        assert sorted(decoded + rejected) == sorted(everyone)


def test_every_chat_line_is_enriched_or_dropped_once(spark, sf001, odd):
    from chatlens.plans import producer

    for folder in (sf001, odd):
        lines = tables.chat_lines(spark, folder).count()
        assert producer.enrich_chat_lines(spark, folder).count() + \
            producer.dropped_chat_lines(spark, folder).count() == lines
