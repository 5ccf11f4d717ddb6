"""Producer and consumer side by side equal their batch queries."""

import os

import pyarrow.parquet as pq

from chatlens.operators import enrich as N
from chatlens.operators import windows as W
from chatlens.plans import jobs, producer
from chatlens.sources import schemas, store, tables
from chatlens.streaming import live
from compare import diff

ONCE = {"availableNow": True}


def _feed(table, folder, parts, numbers):
    """Writes some of the ``parts`` equal slices of ``table`` as files of ``folder``."""
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for number in numbers:
        pq.write_table(table.slice(number * step, step), f"{folder}/part-{number}.parquet")


def _forget_last_batch(checkpoint):
    """Leaves the stream as after a crash before its last batch was marked done."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_lines_wait_for_their_polls(spark, sf001, tmp_path):
    lines, pages = (pq.read_table(f"{sf001}/{name}.parquet") for name in ("chat_lines", "directory_pages"))
    expected = producer.enrich_chat_lines(spark, sf001).collect()
    out = store.run_folder(spark, "test_live")
    # Lines come before their polls; each step is a run of its own, and one batch is replayed.
    for new_lines, new_pages in (([0, 1], [0]), ([], [1]), ([2], [2])):
        _feed(lines, f"{tmp_path}/lines", 3, new_lines)
        _feed(pages, f"{tmp_path}/pages", 3, new_pages)
        live.start_enriching(tables.read_table_stream(spark, f"{tmp_path}/lines", "chat_lines"),
                             tables.read_table_stream(spark, f"{tmp_path}/pages", "directory_pages"), out, ONCE, page_delay_s=60).awaitTermination()
        if new_pages == [1]:
            assert 0 < live.read_enriched(spark, out).count() < len(expected)
            _forget_last_batch(f"{out}/_checkpoint")
    live.finish_enriching(spark, out)
    assert not diff(live.read_enriched(spark, out).collect(), expected)
    assert not diff(live.read_dropped(spark, out).collect(), producer.dropped_chat_lines(spark, sf001).collect())
    records = N.encode_envelopes(producer.enrich_chat_lines(spark, sf001))
    assert not diff(live.read_topic(spark, f"{out}/topic").select("seq", "value").collect(), records.collect())


def test_published_batches_are_consumed_once(spark, sf001):
    status = W.channel_status(N.lines_as_messages(producer.enrich_chat_lines(spark, sf001)))
    assert not diff(live.producer_consumer_handover_stream(spark, sf001).collect(), status.collect())

    envelopes = tables.chat_envelopes(spark, sf001).limit(100)
    out = store.run_folder(spark, "test_topic_log")
    live.create_topic(spark, f"{out}/topic")
    for batch, new in ((0, True), (0, False), (1, True)):   # batch 0 is repeated
        assert live.publish_batch(envelopes, f"{out}/topic", batch) == new
        live.start_consuming(spark, f"{out}/topic", f"{out}/consumer", ONCE).awaitTermination()
    assert jobs.read_records(spark, f"{out}/consumer", "decoded").count() + jobs.read_quarantine(spark, f"{out}/consumer").count() == 200
    assert schemas.CHAT_ENVELOPES.fieldNames() == live.read_topic(spark, f"{out}/topic").columns
