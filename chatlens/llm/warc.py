"""Web archives: write pages as WARC records, read them back, index captures.

* **Writing.**  Each task writes one archive with the text writer, whose line
  separator is the blank lines that close a record.  Every record opens with
  the id of the run's warcinfo record, which is new for each run, so no
  payload can contain that opening and the archive is split at it when it is
  read.  The warcinfo record has an archive of its own.
* **Repeats.**  Of records with equal payloads, the one with the smallest id
  is a ``response``; the others are ``revisit`` records that name it and carry
  no payload.
* **Index.**  Each archive yields a run of index entries sorted by URL key and
  timestamp.  The key space is cut into ranges, and for every range a loser
  tree merges the runs' slices into one globally ordered capture history.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import corpus
from chatlens.sources.store import run_folder

# Payloads shorter than this many bytes are always written in full.
REVISIT_BYTES = 100
# Capture time of pages that come without one.
CAPTURED_AT = "2026-01-01T00:00:00Z"

VERSION = "WARC/1.1\r\n"
# Closes every record.
CLOSING = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """The sort key of a URL: host labels reversed, then path and query.

    Scheme, a leading ``www.``, port and fragment do not count; letters are
    lower-cased.  ``http://www.Example.com/a?b#c`` gives ``com,example)/a?b``.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*", 0), r"^www\.|:\d+$", "")
    path = F.regexp_replace(plain, r"^[^/?]*", "")
    return F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"),
                    F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def plan_records(pages: DataFrame) -> DataFrame:
    """Adds payload size, digest, record type and the record it refers to.

    Copies are found by digest: the smallest id per digest comes from partial
    aggregates, so a page with a third of all rows is no burden.
    """
    rows = pages.withColumns({
        "payload_bytes": F.octet_length(F.coalesce("html", F.lit(""))).cast("long"),
        "payload_digest": F.sha2(F.coalesce("html", F.lit("")), 256)})
    first = (rows.where(F.col("payload_bytes") >= REVISIT_BYTES)
             .groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return (rows.join(first, "payload_digest", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("first_id"))).drop("first_id"))


def _opening(run: str) -> str:
    """The first lines of every record but the warcinfo record.

    A reader that splits at them cannot miss one: what stands before them ends
    in blank lines, and no part of them does.
    """
    return f"{VERSION}WARC-Warcinfo-ID: <urn:uuid:{run}>\r\n"


def write_archives(pages: DataFrame, path: str, run: str, captured_at: str = CAPTURED_AT) -> None:
    """Writes one record per page (``page_id``, ``url``, ``html``) under ``path``."""
    rows = plan_records(pages)
    full = F.col("record_type") == "response"
    one_line = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    record = F.concat(
        F.lit(_opening(run)), header("WARC-Type", F.col("record_type")),
        F.when(F.col("url").isNotNull(), header("WARC-Target-URI", one_line)).otherwise(""),
        header("WARC-Date", F.lit(captured_at)),
        header("WARC-Record-ID", F.coalesce(F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")),
                                            F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        header("X-Payload-Length", F.col("payload_bytes")),
        F.when(full, "").otherwise(F.concat(
            header("WARC-Profile", F.lit(REVISIT_PROFILE)),
            header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("refers_to"), F.lit(0)), F.lit(">"))))),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(full, F.col("payload_bytes")).otherwise(0)),
        F.lit("\r\n"), F.when(full, F.coalesce("html", F.lit(""))).otherwise(""))
    about = "software: chatlens\r\nformat: WARC File Format 1.1\r\n"
    info = (f"{VERSION}WARC-Type: warcinfo\r\nWARC-Date: {captured_at}\r\nWARC-Record-ID: <urn:uuid:{run}>\r\n"
            f"Content-Type: application/warc-fields\r\nContent-Length: {len(about)}\r\n\r\n{about}")
    (pages.sparkSession.range(1, numPartitions=1).select(F.lit(info).alias("value")).union(rows.select(record.alias("value")))
     .write.option("lineSep", CLOSING).option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str, run: str) -> DataFrame:
    """The records under ``path``: headers parsed, payload as ``html``.

    ``archive`` names the file.  ``intact`` says whether the payload has the
    length and, for full records, the digest that the headers give.
    """
    # What stands before an archive's first opening is nothing or the warcinfo record.
    text = spark.read.option("lineSep", _opening(run)).text(path).where((F.col("value") != "") & ~F.col("value").startswith(VERSION))
    cut = F.locate("\r\n\r\n", F.col("value"))
    parts = text.select(F.input_file_name().alias("archive"), F.substring("value", F.lit(1), cut + 1).alias("head"),
                        F.substring("value", cut + 4, F.length("value") - cut - 3 - len(CLOSING)).alias("html"))

    def header(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r]*)\r\n", 1)
        return F.when(found != "", found)

    def page(name: str) -> Column:
        return F.regexp_extract("head", rf"(?:^|\r\n){name}: <urn:page:(-?\d+)>", 1).try_cast("bigint")

    rows = parts.select(
        "archive", page("WARC-Record-ID").alias("page_id"), header("WARC-Target-URI").alias("url"),
        F.date_format(F.to_timestamp(header("WARC-Date")), "yyyyMMddHHmmss").alias("captured"),
        header("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("X-Payload-Length").cast("long").alias("payload_bytes"),
        header("Content-Length").cast("long").alias("length"), "html")
    sound = (F.octet_length("html") == F.col("length")) & (
        (F.col("record_type") == "revisit") | (F.sha2("html", 256) == F.col("payload_digest")))
    return rows.withColumn("intact", sound).drop("length")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: one comparison per level and entry."""
    end = (1,)
    sources = [iter(run) for run in runs]
    heads = [(0, *row) if (row := next(s, None)) is not None else end for s in sources]
    size = 1
    while size < max(1, len(heads)):
        size *= 2
    heads += [end] * (size - len(heads))
    losers = [0] * size
    tree = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    winner = tree[1] if size > 1 else 0
    while heads[winner] != end:
        yield heads[winner][1:]
        row = next(sources[winner], None)
        heads[winner] = (0, *row) if row is not None else end
        node = (winner + size) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs of one key range; rows come run by run, each run sorted."""
    runs: list[list[tuple]] = []
    last, schema = None, None
    for batch in batches:
        schema = batch.schema
        names = batch.schema.names
        columns = {name: batch.column(i).to_pylist() for i, name in enumerate(names)}
        for i, archive in enumerate(columns["archive"]):
            if archive != last:
                runs.append([])
                last = archive
            known = columns["page_id"][i]
            runs[-1].append((columns["url_key"][i], columns["captured"][i], known is not None, known or 0,
                             len(runs), len(runs[-1]), *(columns[name][i] for name in names)))
    if schema is None:
        return
    rows: list[tuple] = []
    for row in merge_runs(runs):
        rows.append(row[6:])
        if len(rows) == 10_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def capture_index(records: DataFrame) -> DataFrame:
    """All records without payload, ordered by URL key, time and id.

    A range holds a slice of the keys *and* times, so the captures of one
    very common URL are spread over many ranges.
    """
    entries = records.drop("html").withColumn("url_key", url_key(F.col("url")))
    entries = entries.withColumn("captured", F.coalesce("captured", F.lit("")))
    ranges = entries.repartitionByRange("url_key", "captured", "page_id")
    runs = ranges.sortWithinPartitions("archive", "url_key", "captured", F.col("page_id").asc_nulls_first())
    return runs.mapInArrow(_merge_range, entries.schema)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to an archive, reads the archives back, and lists the
    captures in index order.

    A null page is an empty payload.  Payloads of at least ``REVISIT_BYTES``
    bytes that repeat are written once.
    """
    path, run = run_folder(spark, "warc"), str(uuid.uuid4())
    write_archives(corpus.read(spark, folder, "pages").select("page_id", "url", "html"), path, run)
    return capture_index(read_archives(spark, path, run)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "intact")
