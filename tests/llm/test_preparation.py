"""Main text, conversations, mixing, archives, shards, licences and quality."""

import gzip
import os
import random
import re
import time
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from chatlens.llm import corpus, curriculum, hash_ring, licences, main_text, quality, quotes, warc


def test_stored_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))

    before = shuffles()
    sums = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("total"))
    for keep in (lambda df: corpus.stored(df, "sums"), corpus.checkpointed):
        assert sum(r.total for r in keep(sums).collect()) == 499500
    deadline = time.time() + 20
    while shuffles() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffles() - before


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(1, 7)
        source, sink = ([rng.randint(0, 9) for _ in range(n)] for _ in range(2))
        ties = [(i, j, rng.randint(0, 6)) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(kept):
            return (sum(b if k else a for a, b, k in zip(source, sink, kept, strict=True))
                    + sum(c for i, j, c in ties if kept[i] != kept[j]))
        assert cost(main_text.minimum_cut(source, sink, ties)) == min(map(cost, product((False, True), repeat=n)))


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    # A page made up for the test.
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <nav><a href="/">Home</a></nav><article><h1>Rain &amp; wind</h1><p>It rained   all
      day, and the wind blew from the west.</p><div class="ad">Buy now!</div><p>Tomorrow will be dry again.</p></article>
      <div class="comments"><p>Great article, thank you for it.</p></div><footer>Contact us</footer></body></html>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.with_main_text(pages).collect()}
    assert found[1] == "Rain & wind\nIt rained all day, and the wind blew from the west.\nTomorrow will be dry again."
    assert found[2] == found[3] == ""


def test_articles_in_marked_wrappers_are_kept():
    # Pages made up for the test.
    text = ["Rain and wind", "It rained all day, and the wind blew from the west. " * 5, "Then it stopped.", "The river rose by a metre. " * 9]
    story = f"<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:])
    around = ('<nav><a href="/">Home</a></nav>%s<div class="comments"><article><p>' + "Great article, thank you for it. " * 9
              + '</p></article></div><div class="cookie-banner">We use cookies.</div><footer>Contact us.</footer>')
    wrappers = ["<div class='page has-sidebar'><article>%s</article></div>", "<div class='no-sidebar'>%s</div>",
                "<div class='post comments-open'>%s</div>", "<div class='overflow-hidden'>%s</div>",
                "<div class='social'><article>%s</article></div>", "<div class='widget'><main>%s</main></div>", "<div>%s</div>"]
    expected = "\n".join(t.strip() for t in text)
    for wrapper in wrappers:
        assert main_text.main_text("<body>" + around % (wrapper % story) + "</body>") == expected, wrapper
        for outer in ("<form id='aspnetForm'>%s</form>", "<div class='search'>%s</div>", "<div style='display:none'>%s</div>"):
            assert main_text.main_text("<body>" + outer % (around % (wrapper % story)) + "</body>") == expected, (outer, wrapper)


def test_replies_join_what_they_quote(spark):
    # Messages made up for the test.
    rows = [(1, 10, "Shall we meet?"), (2, 20, "On Monday Ann wrote:\n> Shall we  meet?\nYes, at noon."),
            (3, 30, ">> Shall we meet?\n> Yes, at noon.\nFine."), (4, 25, "Something else"), (5, 40, None), (None, 1, "x")]
    messages = spark.createDataFrame(rows, "message_id long, sent long, text string")
    found = {tuple(r) for r in quotes.conversations(messages).collect()}
    assert found == {(1, 0, 1, None, "Shall we meet?"), (1, 1, 2, 1, "Yes, at noon."), (1, 2, 3, 2, "Fine."),
                     (4, 0, 4, None, "Something else"), (5, 0, 5, None, "")}
    assert quotes.conversations(messages.where("false")).count() == 0


def test_interleaved_conversations_stay_apart(spark):
    # Messages made up for the test.  Others write the same lines before the replies come.
    rows = [(1, "Lunch?"), (2, "Tennis?"), (3, "> Lunch?\nThanks\nSee you Monday"), (4, "> Tennis?\nThanks"), (5, "See you Monday"),
            (6, "> Thanks\nWelcome\n> See you Monday\nFine"),              # quotes both lines of 3
            (7, ">> Lunch?\n> Thanks\nAt noon"),                          # one line of 3, and what 3 quoted
            (8, ">> Tennis?\n> Thanks\nAt six"),                          # 4
            (9, ">> Lunch?\n> No, a message that is missing\nPity"),       # bridged to 1
            (10, ">>> Tennis?\n>> Thanks\n> Lost as well\nPity")]          # bridged to 4
    messages = spark.createDataFrame([(i, i, text) for i, text in rows], "message_id long, sent long, text string")
    found = {r.message_id: (r.conversation_id, r.parent_id) for r in quotes.conversations(messages).collect()}
    assert found == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (2, 2), 5: (5, None), 6: (1, 3), 7: (1, 3), 8: (2, 4), 9: (1, 1), 10: (2, 4)}


def test_long_conversations_and_common_lines_span_ranges(spark):
    # Messages made up for the test: one chain of replies, in which every message also says hello.
    chain = [(i, i, f"> line {i - 1}\n> hello\nline {i}\nhello" if i else "line 0\nhello") for i in range(300)]
    messages = spark.createDataFrame([*chain, (1000, 1000, "alone")], "message_id long, sent long, text string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")   # keeps small ranges apart
    try:
        found = sorted(map(tuple, quotes.conversations(messages).drop("text").collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert found == [*((0, i, i, i - 1 if i else None) for i in range(300)), (1000, 0, 1000, None)]


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 50), rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None, 1), rows[0]], "doc_id long, text string, source string, weight int")
    plan = curriculum.plan_mix(docs)
    assert plan.where("mix_taken < 0 or mix_taken > 2 * mix_size").count() == 0
    sources = plan.groupBy("source").agg(F.sum("mix_taken").alias("taken"), F.first("mix_target").alias("target"),
                                         F.sum("mix_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 2 * r.size for r in sources)
    assert abs(sum(r.target for r in sources) - 1.5 * sum(r["size"] for r in sources)) < 1
    mixed = curriculum.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert curriculum.mixed_documents(docs.where("false")).count() == 0


def test_archives_give_back_every_page(spark):
    texts = [None, "", "short", "short", "x" * 200, "x" * 200, "\r\n\r\nWARC/1.1\r\n" * 20, "é\n" * 90, "a\rb\n\n"]
    rows = [(i, f"http://www.Example.com/{i % 3}", text) for i, text in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = corpus.run_folder(spark, "archive-test")
    warc.write_archives(pages, path, "made-up-run")
    records = warc.read_archives(spark, path, "made-up-run")
    found = {r.page_id: r for r in records.collect()}
    assert len(found) == len(texts) and all(r.intact for r in found.values())
    assert {i: found[r.refers_to if r.record_type == "revisit" else i].html for i, r in found.items()} == {
        i: text or "" for i, text in enumerate(texts)}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {5}
    index = [(r.url_key, r.captured, r.page_id) for r in warc.capture_index(records).collect()]
    assert len(index) == len(texts) and index == sorted(index)


def test_archives_with_many_repeats_are_whole_and_valid(spark):
    # Records without payload end in the same bytes as their closing lines; some of them straddle read buffers.
    pages = spark.range(150_000, numPartitions=2).select(
        F.when(F.col("id") != 7, F.col("id")).alias("page_id"), F.concat(F.lit("http://example.com/"), "id").alias("url"), F.lit("x" * 200).alias("html"))
    path, run = corpus.run_folder(spark, "archive-test"), "made-up-run"
    warc.write_archives(pages, path, run)
    records = warc.read_archives(spark, path, run)
    assert records.agg(F.count("*"), F.countDistinct("page_id"), F.count_if("intact")).first() == (150_000, 149_999, 150_000)

    # Read the way other tools do: a version line, headers, as many bytes as they say, two line ends.
    kinds = Counter()
    for _, data in spark.sparkContext.binaryFiles(f"{path}/*.gz").collect():
        data, at = gzip.decompress(data), 0
        while at < len(data):
            end = data.index(b"\r\n\r\n", at)
            version, *lines = data[at:end].decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            at = end + 4 + int(headers["Content-Length"]) + 4
            assert version == "WARC/1.1" and data[at - 4:at] == b"\r\n\r\n" and headers["WARC-Date"]
            info = headers["WARC-Record-ID"] if headers["WARC-Type"] == "warcinfo" else headers["WARC-Warcinfo-ID"]
            assert info == f"<urn:uuid:{run}>" and headers["WARC-Record-ID"]
            kinds[headers["WARC-Type"]] += 1
    assert kinds == {"warcinfo": 1, "response": 1, "revisit": 149_999}


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(6)
    for count in range(9):
        runs = [sorted((rng.randint(0, 20),) for _ in range(rng.randint(0, 12))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_shards_are_even_and_gapless(spark):
    rows = [(i % 900 if i % 3 else 7, f"t{i}", i) for i in range(1003)] + [(None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = hash_ring.assign_shards(docs).groupBy("ring_shard").agg(
        F.count("*").alias("n"), F.countDistinct("ring_slot").alias("slots"), F.max("ring_slot").alias("last")).collect()
    assert sum(r.n for r in placed) == 1004 and max(r.n for r in placed) - min(r.n for r in placed) <= 1
    assert all(r.slots == r.n == r["last"] + 1 for r in placed)
    assert hash_ring.assign_shards(docs.where("false")).count() == 0


def test_licence_notices_are_found(spark):
    rows = [(i, f"The {a} {b} was seen near the river in spring.\nNothing else happened to the {b}.")
            for i, (a, b) in enumerate(product("old new red big".split(), "boat house horse tree road".split()))]
    rows += [(100, "Some text.\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."),
             (102, "The driver showed a license to the officer."), (103, None), (104, "")]
    found = licences.licence_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(100, 1, "mit"), (101, 0, "apache")}


def test_quality_on_documents_held_out_of_training(spark):
    scores = quality.quality_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    row = (scores.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"),
        F.avg(F.when(F.col("quality") == 1, F.col("predicted"))).alias("kept"))).first()
    assert row.right > 0.85 and row.kept > 0.9


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(docs, labels).count() == 3


def test_long_and_short_pages_keep_their_text():
    paragraphs = [f"<p>Paragraph {i} of the story{'.' if i % 3 else ''}</p>" + "<ul><li><a href=x>More</a></li></ul>" * (i % 7 == 0) for i in range(50_000)]
    start = time.process_time()
    text = main_text.main_text(f"<article>{''.join(paragraphs)}</article>")
    assert time.process_time() - start < 60
    assert text.count("of the story") == 50_000
    assert main_text.main_text("<body><nav><a href=x>Home</a></nav><p>It rains.</p><p>Stay in.</p></body>") == "It rains.\nStay in."
    inside = main_text.main_text("<article><p>The area is <math><mi>r</mi></math> squared, as shown here.</p><object><p>A drawing of the circle.</p></object></article>")
    assert inside == "The area is r squared, as shown here.\nA drawing of the circle."
