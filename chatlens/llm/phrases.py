"""Collocations: phrases whose words stand together more often than by chance.

Phrases of up to five words are counted by dynamic itemset counting.  The
corpus is cut into shards that are scanned in turn, twice.  The first round
counts all words.  A longer phrase is counted, beside all shorter ones, as soon
as both phrases that are one word shorter (without its last and without its
first word) look frequent: they have a good part of their share of the threshold
in some shard.  Lengths so share their scans instead of taking one pass over the
corpus each.  A closing scan counts what looked frequent too late or never, such
as phrases that fill a single document.  There, longer phrases grow at once from
every one that has not been counted in all shards, so none is missed.

Those that look frequent are kept as bits of a filter of fixed size, which every
task gets.  A phrase may pass it by mistake and is then counted in vain.  A shard
keeps the filter of its last scan, so each phrase is counted in it exactly once.

The scans count hashes of 63 bits; only frequent phrases are told by their text,
from a few places each.  Two phrases with equal hashes would count as one.  With
a million frequent phrases among ten billion, the odds that this happens to any
of them are about one in a thousand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm import corpus
from chatlens.llm.shingles import mix, span_hashes
from chatlens.sources.store import run_folder

LONGEST = 5
SHARDS = 4
# Part of its even share of the threshold with which a phrase looks frequent.
EARLY = 1 / 3
# Bits of the filter, 2 MB.  Several times the number of frequent phrases keeps
# mistaken ones rare; a smaller filter only costs time.
FILTER_BITS = 1 << 24
# Parts of the corpus of which one, and then a sixteenth, is searched for the text of phrases.
PARTS = 256
# Bytes of text that a task counts at a time, and that it names phrases of.
WINDOW, NAMING_WINDOW = 1 << 19, 1 << 22

# Spaces and tabs part words; these marks and line ends part pieces, over which no phrase reaches.
_SPACES = b" \t"
_BREAKS = b".,;:!?\n\v\f\r"
_PARTS = re.compile(rb"[ \t.,;:!?\n\v\f\r]")
# What each byte is: 0 in a word, 1 between words, 2 between pieces.
_KINDS = bytes(2 if byte in _BREAKS else 1 if byte in _SPACES else 0 for byte in range(256))
_PLACES = np.random.default_rng(5).integers(1, 1 << 63, LONGEST, dtype=np.uint64) | np.uint64(1)

HASHED = "hash bigint, n int"
NAMED = "hash bigint, lang string, words int, phrase string, n bigint"


class Words:
    """The words of some text: their hashes, pieces, and places."""

    def __init__(self, raw: np.ndarray):
        kinds = np.frombuffer(raw.tobytes().translate(_KINDS), np.uint8)
        self.inside = kinds == 0
        padded = np.concatenate(([False], self.inside, [False]))
        edges = np.flatnonzero(padded[1:] != padded[:-1])
        self.first, self.last = edges[::2], edges[1::2]
        self.low = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
        self.hashes = span_hashes(self.low, self.first, self.last)
        self.piece = np.searchsorted(np.flatnonzero(kinds == 2), self.first)

    @cached_property
    def cleaned(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text with exactly one space after each word, so that a phrase is one slice, and where words start and end in it."""
        kept = self.inside.copy()
        kept[1:] |= self.inside[:-1]
        place = np.concatenate(([0], np.cumsum(kept)))
        return np.where(self.inside, self.low, np.uint8(32))[kept], place[self.first], place[self.last]

    def phrases(self, length: int, tags: np.ndarray) -> np.ndarray:
        """A hash of the ``length`` words from each word on; ``tags`` tell languages apart."""
        n = max(0, len(self.hashes) - length + 1)
        total = tags[:n] + np.uint64(length)
        for i in range(length):
            total = total + self.hashes[i:i + n] * _PLACES[i]
        # The sign of the longest ones' hashes tells them apart: no phrase grows from them.
        return mix(total) >> np.uint64(1) | np.uint64((length == LONGEST) << 63)

    def whole(self, length: int) -> np.ndarray:
        """Whether the ``length`` words from each word on stand in one piece."""
        n = max(0, len(self.piece) - length + 1)
        return self.piece[:n] == self.piece[length - 1:]

    def slices(self, at: np.ndarray, length: int) -> pa.Array:
        """The text of the phrases of ``length`` words that start at the words ``at``."""
        text, first, last = self.cleaned
        start, size = first[at], last[at + length - 1] - first[at]
        offsets = np.concatenate(([0], np.cumsum(size)))
        taken = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text[taken]))


def _language_tag(lang: str) -> np.uint64:
    raw = np.frombuffer(lang.encode(), np.uint8)
    return span_hashes(raw, np.array([0]), np.array([len(raw)]))[0] if len(raw) else np.uint64(0)


def _passing(bits: np.ndarray, hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the phrases that ``among`` marks a filter lets through."""
    marked = np.flatnonzero(among)
    at = hashes[marked] & np.uint64(len(bits) * 8 - 1)
    among = np.zeros(len(among), bool)
    among[marked] = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
    return among


def _longer(marked: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The phrases in one piece of which both parts that are one word shorter are marked."""
    return marked[:-1] & marked[1:] & whole


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[Words, int, np.ndarray, np.ndarray, list[str]]]:
    """The words of ``text, lang`` rows, a window at a time.

    Each comes with the number of leading words that the window before it has
    shown already, as phrases may start in them, the place of each word's
    language in a list, its tag, and the list.
    """
    for batch in batches:
        names = pc.fill_null(batch.column(1), "und").dictionary_encode()
        langs, codes = names.dictionary.to_pylist(), names.indices.to_numpy()
        tags = np.array([_language_tag(lang) for lang in langs], np.uint64)
        texts = [text or b"" for text in batch.column(0).cast(pa.binary()).to_pylist()]
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        joined = b"\n".join(texts)
        at, end, known = 0, 0, 0
        while end < len(joined):
            cut = _PARTS.search(joined, end + size)
            end = cut.start() if cut else len(joined)
            words = Words(np.frombuffer(joined, np.uint8, end - at, at))
            if len(words.first) > known:
                lang = codes[np.searchsorted(starts, words.first + at, "right") - 1]
                yield words, known, lang, tags[lang], langs
            known = min(LONGEST - 1, len(words.first))
            at = at + int(words.first[-known]) if known else end


def _count(now: Broadcast, before: Broadcast | None):
    """A task that counts the phrases which ``now`` lets through and ``before`` did not.

    ``before`` is None for the first scan, which counts the words, too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, known, _, tags, _ in _windows(batches, WINDOW):
            found, likely, old = [], None, None
            for length in range(1, LONGEST + 1):
                whole = words.whole(length)
                likely = whole if likely is None else _longer(likely, whole)
                if before is not None:
                    old = whole if old is None else _longer(old, whole)
                if not likely.any():
                    break
                hashes = words.phrases(length, tags)
                counts = likely.copy() if old is None else likely & ~old
                counts[:max(0, known - length + 1)] = False
                found.append(hashes[counts])
                likely = _passing(now.value, hashes, likely)
                if old is not None:
                    old = _passing(before.value, hashes, old)
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int32))], names=["hash", "n"])
    return run


def _rows(words: Words, lang: np.ndarray, names: pa.Array, length: int, hashes: np.ndarray,
          shown: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row for each different phrase that starts where ``shown`` holds; ``n`` is how often ``counts`` holds, too."""
    at = np.flatnonzero(shown)
    hashes, first, place = np.unique(hashes[at], return_index=True, return_inverse=True)
    n = np.bincount(place, counts[at], len(first)).astype(np.int64)
    at = at[first]
    return pa.record_batch([pa.array(hashes.view(np.int64)), names.take(pa.array(lang[at])), pa.array(np.full(len(at), length, np.int32)),
                            words.slices(at, length), pa.array(n)], names=["hash", "lang", "words", "phrase", "n"])


def _name(reached: Broadcast, unnamed: Broadcast):
    """A task that tells the text of the phrases which ``unnamed`` lets through.

    ``reached`` lets through all frequent phrases, so also the parts of these.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, lang, tags, langs in _windows(batches, NAMING_WINDOW):
            names, likely = pa.array(langs), None
            for length in range(1, LONGEST + 1):
                whole = words.whole(length)
                likely = whole if likely is None else _longer(likely, whole)
                if not likely.any():
                    break
                hashes = words.phrases(length, tags)
                likely = _passing(reached.value, hashes, likely)
                shown = _passing(unnamed.value, hashes, likely)
                if shown.any():
                    yield _rows(words, lang, names, length, hashes, shown, np.zeros(len(shown), bool))
    return run


def _finish(reached: Broadcast, unnamed: Broadcast, before: Broadcast, everywhere: Broadcast):
    """A task that counts what the scans have left out, by hash and with its text.

    ``before`` is the filter of this shard's last scan.  ``everywhere`` is the
    smallest of all shards' filters: what it let through has been counted in
    full.  Any other phrase may still turn out frequent, so longer ones grow
    from it at once.  Also tells the text of the phrases which ``unnamed`` lets
    through, and in a row of 0 words how many words a language has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, known, lang, tags, langs in _windows(batches, WINDOW):
            names, totals = pa.array(langs), np.bincount(lang[known:], minlength=len(langs))
            yield pa.record_batch([pa.array(np.zeros(len(langs), np.int64)), names, pa.array(np.zeros(len(langs), np.int32)),
                                   pa.array([""] * len(langs)), pa.array(totals)], names=["hash", "lang", "words", "phrase", "n"])
            likely, old, full = None, None, None
            for length in range(1, LONGEST + 1):
                whole = words.whole(length)
                if likely is None:
                    likely = old = full = whole
                else:
                    likely = _longer(likely, whole)
                    old, full = _longer(old, whole) & likely, _longer(full, whole) & likely
                if not likely.any():
                    break
                hashes = words.phrases(length, tags)
                counts = likely & ~old
                counts[:max(0, known - length + 1)] = False
                shown = counts | _passing(unnamed.value, hashes, likely)
                if shown.any():
                    yield _rows(words, lang, names, length, hashes, shown, counts)
                likely = _passing(reached.value, hashes, likely) | likely & ~full
                old, full = _passing(before.value, hashes, old), _passing(everywhere.value, hashes, full)
    return run


def _filter(hashes: DataFrame, size: int) -> np.ndarray:
    """The filter that lets ``hash`` through.

    At most one row for each 64 bits of the filter comes to the driver.
    """
    place = F.col("hash").bitwiseAND(size - 1)
    rows = (hashes.groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")).alias("bits")).toArrow())
    bits = np.zeros(size // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint8)


def frequent_phrases(docs: DataFrame, least: int = 100, shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to five words that occur ``least`` times in a language.

    Returns them as ``lang, words, phrase, n``, and the number of words of
    every language as ``lang, total``.  ``filter_bits`` is a power of two.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    drawn = F.xxhash64("text", "doc_id")
    (docs.select("text", "lang", F.pmod(F.shiftright(drawn, 32), F.lit(PARTS)).cast("int").alias("part"), F.pmod(drawn, F.lit(shards)).alias("shard"))
     .write.partitionBy("shard").parquet(f"{folder}/texts"))
    texts = spark.read.schema("text string, lang string, part int, shard int").parquet(f"{folder}/texts")

    def shared(bits: np.ndarray) -> Broadcast:
        return spark.sparkContext.broadcast(bits)

    scanned: dict[int, Broadcast] = {}  # the filter of each shard's last scan
    now = shared(np.zeros(filter_bits // 8, np.uint8))
    for number, shard in enumerate([*range(shards), *range(shards)]):
        counted = texts.where(F.col("shard") == shard).select("text", "lang").mapInArrow(_count(now, scanned.get(shard)), HASHED)
        path = f"{folder}/counts/scan={number}"
        with corpus.shuffles_freed(spark):
            counted.groupBy("hash").agg(F.sum("n").cast("int").alias("n")).write.parquet(path)
        outdated, scanned[shard] = scanned.get(shard), now
        if outdated is not None and outdated not in scanned.values():
            outdated.destroy()
        frequent = spark.read.schema(HASHED).parquet(path).where((F.col("n") >= EARLY * least / shards) & (F.col("hash") >= 0))
        now = shared(now.value | _filter(frequent, filter_bits))

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    # What reaches the threshold has its even share in some shard, which few
    # phrases have, so only the counts of those few are added up.
    counts = spark.read.schema(HASHED).parquet(f"{folder}/counts")
    likely = corpus.stored(counts.where(F.col("n") >= least / shards).select("hash").distinct(), "likely-phrases")
    early = corpus.stored(total(counts.join(likely, "hash", "left_semi")), "reached-phrases")

    # Most phrases show their text in a small part of the corpus, the most
    # frequent ones in a tiny one, so each comes from a few tasks, not from all.
    reached = unnamed = shared(_filter(early, filter_bits))
    seen, missing = [], early
    for part in (F.col("part") == 0, F.col("part").between(1, PARTS // 16)):
        seen.append(corpus.stored(texts.where(part).select("text", "lang").mapInArrow(_name(reached, unnamed), NAMED), "phrase-names"))
        missing = missing.join(seen[-1], "hash", "left_anti")
        unnamed = shared(_filter(missing, filter_bits))

    # Filters only grow, so that of the first shard is the smallest.
    last = corpus.stored(reduce(DataFrame.union, [
        texts.where(F.col("shard") == shard).select("text", "lang").mapInArrow(_finish(reached, unnamed, scanned[shard], scanned[0]), NAMED)
        for shard in range(shards)]), "last-phrases")
    late = corpus.stored(last.where("words > 0 AND n > 0").groupBy("hash").agg(F.sum("n").alias("n")), "late-phrases")
    complete = (early.join(late, "hash", "left_anti")
                .union(total(counts.join(late, "hash", "left_semi").select("hash", "n").union(late))))
    texts_of = (reduce(DataFrame.union, [*seen, last]).where("words > 0")
                .groupBy("hash").agg(F.min(F.struct("lang", "words", "phrase")).alias("named")))
    named = corpus.stored(complete.join(texts_of, "hash").select("named.*", "n"), "frequent-phrases")
    return named, last.where("words = 0").groupBy("lang").agg(F.sum("n").alias("total"))


def _part(first: Column, length: Column) -> Column:
    """``length`` words of ``phrase`` from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, least: int = 100, places: int = 2000) -> DataFrame:
    """The ``places`` strongest phrases of two to five words of every language.

    A phrase is as strong as the weakest of its cuts in two: how many times
    more often the parts stand together than they would by chance, in
    thousandths, rounded down.  Of equally weak cuts the first counts.
    Phrases that occur only inside one longer phrase are left out.

    Takes ``doc_id``, ``text`` and ``lang``.  Returns ``lang``, ``rank``,
    ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the parts),
    ``n`` (words of the language) and ``score``.  Null and blank texts hold
    nothing, a null language is ``und``, repeated rows count each time, and an
    empty table gives an empty result.
    """
    frequent, totals = frequent_phrases(docs, least)
    longer = frequent.where("words > 2")
    longest = (longer.select("lang", "n", F.explode(F.array(_part(F.lit(1), F.col("words") - 1), _part(F.lit(2), F.col("words") - 1))).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    phrases = (frequent.where("words > 1").join(longest, ["lang", "phrase"], "left")
               .where("inside IS NULL OR inside < n").select("lang", "words", "phrase", F.col("n").alias("a")))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("cut")), "right": _part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    parts = frequent.select("lang", "phrase", "n")
    cuts = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
            .join(totals, "lang"))
    score = F.expr("(1000BD * CAST(a AS DECIMAL(17,0)) * CAST(total AS DECIMAL(17,0))) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(18,0)))")
    weakest = (cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
               .select("lang", "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (weakest.withColumn("rank", rank).where(F.col("rank") <= places)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of ``documents``."""
    return collocations(corpus.read(spark, folder, "documents").select("doc_id", "text", "lang"))
