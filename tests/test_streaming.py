"""Streams equal their batch queries, also across a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from chatlens.plans import consumer, directory
from chatlens.sources import schemas, store, tables
from chatlens.streaming import jobs as S
from chatlens.streaming import live
from compare import diff

ONCE = {"availableNow": True}


def _split(folder, name, parts):
    """Splits table ``name`` into ``parts`` files; ``_feed`` moves them into ``in``."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    base = tempfile.mkdtemp(prefix="stream-input-")
    os.makedirs(f"{base}/in")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{base}/part-{i:03d}.parquet")
    return base


def _feed(base, upto):
    for i in range(upto):
        src, dst = f"{base}/part-{i:03d}.parquet", f"{base}/in/part-{i:03d}.parquet"
        if not os.path.exists(dst):
            os.link(src, dst)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_decoding_stream_survives_restart(spark, folder_fixture, request):
    sf001 = request.getfixturevalue(folder_fixture)
    base = _split(sf001, "chat_envelopes", 4)
    out = store.run_folder(spark, "test_decode_stream")
    for upto in (2, 4):   # stop after half the files, then restart on the same checkpoint
        _feed(base, upto)
        stream = tables.read_table_stream(spark, f"{base}/in", "chat_envelopes", max_files_per_trigger=1)
        S._run(S.start_decoding(stream, out, ONCE))
    decoded = spark.read.schema(schemas.DECODED).parquet(f"{out}/decoded").select(*schemas.DECODED.fieldNames())
    assert not diff(decoded.collect(), consumer.decode_envelopes(spark, sf001).collect())
    quarantine = (spark.read.schema(schemas.REJECTED_ENVELOPES).parquet(f"{out}/quarantine")
                  .select(*schemas.REJECTED_ENVELOPES.fieldNames()))
    assert not diff(quarantine.collect(), consumer.rejected_envelopes(spark, sf001).collect())


def test_roster_stream_survives_restart(spark, sf001):
    base = _split(sf001, "directory_pages", 3)
    out = store.run_folder(spark, "test_roster_stream")
    for upto in (1, 3):
        _feed(base, upto)
        stream = tables.read_table_stream(spark, f"{base}/in", "directory_pages", max_files_per_trigger=1)
        S._run(S.start_roster(stream, out, ONCE))
    got = store.read_current(spark, f"{out}/roster", schemas.ROSTER).collect()
    assert not diff(got, directory.roster_versions(spark, sf001).collect())


def test_status_stream_equals_batch_for_any_file_layout(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/chat_envelopes.parquet")
    os.makedirs(tmp_path / "chat_envelopes.parquet")
    for i in range(6):   # every sixth row, newest file first
        rows = table.take(list(range(5 - i, table.num_rows, 6)))
        pq.write_table(rows, tmp_path / "chat_envelopes.parquet" / f"part-{i}.parquet")
    expected = consumer.channel_status(spark, sf001).collect()
    for folder in (sf001, str(tmp_path)):
        assert not diff(S.channel_status_stream(spark, folder).collect(), expected)


def test_status_stream_emits_closed_windows_once(spark, sf001):
    base = _split(sf001, "chat_envelopes", 3)
    out = store.run_folder(spark, "test_status_stream")
    _feed(base, 3)
    stream = tables.read_table_stream(spark, f"{base}/in", "chat_envelopes", max_files_per_trigger=1)
    S._run(S.start_status(stream, out, ONCE, delay_s=3600))
    rows = spark.read.schema(schemas.HISTORY).parquet(f"{out}/status")
    keys = rows.groupBy("channel", "window_end").count()
    assert keys.where("count > 1").count() == 0
    batch = {(r.channel, r.window_end): r for r in consumer.channel_status(spark, sf001).collect()}
    for r in rows.collect():
        b = batch[(r.channel, r.window_end)]
        assert (r["count"], r.messageLength, r.viewers, r.game) == (b["count"], b.messageLength, b.viewers, b.game)


def test_analytics_stream_survives_restart(spark, sf001):
    base = _split(sf001, "chat_envelopes", 4)
    out = store.run_folder(spark, "test_analytics_stream")
    resets = lambda: tables.board_resets(spark, sf001)
    for upto in (2, 4):
        _feed(base, upto)
        stream = tables.read_table_stream(spark, f"{base}/in", "chat_envelopes", max_files_per_trigger=1)
        S._run(S.start_analytics(stream, out, ONCE, resets=resets, delay_s=3600))
    history_rows = store.read_history_store(spark, f"{out}/history")
    # every window closed so far is stored once, with the batch rows' values
    assert history_rows.groupBy("channel", "window_end").count().where("count > 1").count() == 0
    latest = store.read_current(spark, f"{out}/latest", schemas.SCORES)
    from chatlens.operators import scores as SC
    expected = SC.latest_scores(history_rows.drop("batch_id"))
    assert not diff(latest.collect(), expected.collect())
    boards = store.read_current(spark, f"{out}/boards", schemas.BOARD)
    assert boards.count() > 0


def test_replayed_batch_is_not_duplicated(spark, sf001):
    base = _split(sf001, "chat_envelopes", 4)
    out = store.run_folder(spark, "test_replay_stream")
    _feed(base, 2)
    stream = tables.read_table_stream(spark, f"{base}/in", "chat_envelopes", max_files_per_trigger=1)
    S._run(S.start_decoding(stream, out, ONCE))
    # A crash after the batch's output was written but before it was marked
    # done: drop the newest commit marker so the restart replays that batch.
    commits = sorted(int(n) for n in os.listdir(f"{out}/_checkpoint/commits") if n.isdigit())
    for name in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        if os.path.exists(f"{out}/_checkpoint/commits/{name}"):
            os.remove(f"{out}/_checkpoint/commits/{name}")
    _feed(base, 4)
    stream = tables.read_table_stream(spark, f"{base}/in", "chat_envelopes", max_files_per_trigger=1)
    S._run(S.start_decoding(stream, out, ONCE))
    decoded = spark.read.schema(schemas.DECODED).parquet(f"{out}/decoded").select(*schemas.DECODED.fieldNames())
    assert not diff(decoded.collect(), consumer.decode_envelopes(spark, sf001).collect())


def test_roster_stream_with_pages_out_of_order(spark, sf001):
    base = _split(sf001, "directory_pages", 4)
    out = store.run_folder(spark, "test_roster_stream_late")
    os.makedirs(f"{base}/in", exist_ok=True)
    for i in (3, 1, 2, 0):   # later polls first: each run must renumber and rebuild
        os.link(f"{base}/part-{i:03d}.parquet", f"{base}/in/part-{i:03d}.parquet")
        stream = tables.read_table_stream(spark, f"{base}/in", "directory_pages", max_files_per_trigger=1)
        S._run(S.start_roster(stream, out, ONCE))
    got = store.read_current(spark, f"{out}/roster", schemas.ROSTER).collect()
    assert not diff(got, directory.roster_versions(spark, sf001).collect())


def test_publishing_stream_survives_restart(spark, sf001):
    from chatlens.plans import producer

    base = _split(sf001, "chat_lines", 4)
    out = store.run_folder(spark, "test_publish_stream")
    S.build_roster(tables.directory_pages(spark, sf001), out)
    for upto in (2, 4):
        _feed(base, upto)
        stream = tables.read_table_stream(spark, f"{base}/in", "chat_lines", max_files_per_trigger=1)
        S._run(S.start_publishing(stream, out, out, ONCE))
    published = live.read_topic(spark, f"{out}/topic").select("seq", "value")
    assert not diff(published.collect(), producer.publish_envelopes(spark, sf001).collect())
    dropped = spark.read.parquet(f"{out}/dropped").drop("batch_id")
    assert not diff(dropped.select("seq", "ts", "target", "channel", "reason").collect(),
                    producer.dropped_chat_lines(spark, sf001).collect())
