"""A topic archived as text files gives the same windows however it is split and read."""

import os

from pyspark.sql import functions as F

from chatlens.operators import envelopes as E
from chatlens.operators import windows as W
from chatlens.sources import store, tables, topic
from chatlens.streaming import replay
from compare import diff
from test_live import _forget_last_batch


def test_text_files_in_any_order(spark, sf001, tmp_path):
    records = tables.chat_envelopes(spark, sf001).withColumn("value", F.translate("value", "\n\r", "  "))
    split = E.split_envelopes(records.withColumn("arrival_ts", F.lit(None).cast("timestamp"))).cache()
    expected = W.channel_status(split.where("reason IS NULL AND ts IS NOT NULL")).collect()
    lines = [r.value for r in records.orderBy("seq").select("value").collect()]
    os.makedirs(f"{tmp_path}/topic")
    # One file, then four of which later ones are read first and a batch is replayed.
    for files, order in ((1, [0]), (4, [2, 0, 3, 1])):
        folder, root, step = f"{tmp_path}/topic/{files}", store.run_folder(spark, "test_text_replay"), -(-len(lines) // files)
        os.makedirs(folder)
        for turn, number in enumerate(order):
            with open(f"{folder}/part-{number}.txt", "w", encoding="utf-8", newline="\n") as out:
                out.writelines(f"{line}\n" for line in lines[number * step:(number + 1) * step])
            for again in range(1 + (turn == 1)):
                if again:
                    _forget_last_batch(f"{root}/_checkpoint")
                replay.start_replay(topic.read_text_records(spark, folder, stream=True), root, {"availableNow": True}).awaitTermination()
        assert not diff(replay.read_status(spark, root).collect(), expected)
        for kind, condition in (("quarantine", "reason IS NOT NULL"), ("undated", "reason IS NULL AND ts IS NULL")):
            left_out = replay.read_left_out(spark, root, kind)
            assert left_out.count() > 0 and not diff(left_out.select("value").collect(), split.where(condition).select("value").collect())
