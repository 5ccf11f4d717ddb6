"""Exact deduplication over a cuckoo-filter index of live digests.

The index answers "seen before?" from a compact cuckoo filter that supports
insertion and deletion.  A hit is verified against the stored digests of the
bucket, so a fingerprint collision never merges two texts.  When an insertion
finds no free place, the filter doubles and is rebuilt from the stored keys.

Each task first runs its own rows through a small index, which replaces copies
by one entry before the shuffle; entries then meet by digest in a second
index.  A text with a third of all rows thus arrives as a few entries per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import corpus

# Live digests a task holds before the shuffle; the oldest leave when it is full.
LIVE = 200_000


class CuckooIndex:
    """A cuckoo filter over digests, with the stored entries behind it."""

    SLOTS = 4
    KICKS = 200

    def __init__(self, buckets: int = 1024):
        self.entries: dict[bytes, list] = {}
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.buckets: list[list[int]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:8], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def find(self, digest: bytes) -> list | None:
        """The entry of a live digest, or None."""
        mark, first, second = self._places(digest)
        if mark in self.buckets[first] or mark in self.buckets[second]:
            return self.entries.get(digest)
        return None

    def insert(self, digest: bytes, entry: list) -> None:
        """Adds a digest that is not live."""
        self.entries[digest] = entry
        if not self._place(digest):
            self._resize()

    def delete(self, digest: bytes) -> list | None:
        """Removes a live digest; returns its entry, or None if it is not live."""
        entry = self.entries.pop(digest, None)
        if entry is not None:
            mark, first, second = self._places(digest)
            self.buckets[first if mark in self.buckets[first] else second].remove(mark)
        return entry

    def _place(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            if len(self.buckets[bucket]) < self.SLOTS:
                self.buckets[bucket].append(mark)
                return True
        bucket = second
        for kick in range(self.KICKS):
            slots = self.buckets[bucket]
            mark, slots[kick % self.SLOTS] = slots[kick % self.SLOTS], mark
            bucket = self._other(bucket, mark)
            if len(self.buckets[bucket]) < self.SLOTS:
                self.buckets[bucket].append(mark)
                return True
        return False

    def _resize(self) -> None:
        size = 2 * (self.mask + 1)
        while True:
            self._clear(size)
            if all(self._place(digest) for digest in self.entries):
                return
            size *= 2


ENTRIES = "digest binary, keep_id bigint, copies bigint"
_ARROW = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64())])


def _batches(entries: Iterable[tuple[bytes, list]], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    digests, keeps, copies = [], [], []
    for digest, (keep, n) in entries:
        digests.append(digest)
        keeps.append(keep)
        copies.append(n)
        if len(digests) == size:
            yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(keeps, pa.int64()),
                                   pa.array(copies, pa.int64())], schema=_ARROW)
            digests, keeps, copies = [], [], []
    if digests:
        yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(keeps, pa.int64()),
                               pa.array(copies, pa.int64())], schema=_ARROW)


def merge_entries(live: int | None):
    """A task that merges entries of equal digests, holding at most ``live``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()

        def left() -> Iterator[tuple[bytes, list]]:
            for batch in batches:
                for digest, keep, copies in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    entry = index.find(digest)
                    if entry is None:
                        index.insert(digest, [keep, copies])
                        if live and len(index.entries) > live:
                            oldest = next(iter(index.entries))
                            yield oldest, index.delete(oldest)
                    else:
                        if keep is not None and (entry[0] is None or keep > entry[0]):
                            entry[0] = keep
                        entry[1] += copies
            yield from index.entries.items()

        yield from _batches(left())
    return run


def live_digests(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: ``digest``, ``keep_id``, ``copies``.

    ``digests`` has a ``digest`` and a ``doc_id`` for each document.
    """
    rows = digests.select("digest", F.col("doc_id").cast("bigint").alias("keep_id"), F.lit(1).cast("bigint").alias("copies"))
    partial = rows.mapInArrow(merge_entries(LIVE), ENTRIES)
    return partial.repartition("digest").mapInArrow(merge_entries(None), ENTRIES)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` for every row.  Texts are compared unchanged, by their
    SHA-256; a null text counts as empty.  A null id stays only if all ids of
    its group are null.  Repeated rows with the same id all count, and share
    one ``kept``.  An empty table gives an empty result.
    """
    digests = docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    return (digests.join(live_digests(digests), "digest")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts and the surviving document of every document."""
    return exact_duplicates(corpus.read(spark, folder, "documents").select("doc_id", "text"))
