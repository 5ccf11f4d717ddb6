"""Named queries of the directory and roster side (``directory_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens import settings
from chatlens.operators import directory as D
from chatlens.operators import roster as R
from chatlens.sources import schemas, store, tables


class Directory:
    """Polls, listings and roster tables derived from one set of pages.

    ``parsed=True`` means ``pages`` already holds the output of
    :func:`chatlens.operators.directory.page_faults` (typed listings).
    """

    def __init__(self, pages: DataFrame, sweep_every: int = settings.SWEEP_EVERY,
                 parsed: bool = False):
        self.sweep_every = sweep_every
        # Page bodies are parsed once; the typed listings are materialised
        # in the checkpoint folder and every derived table reads those.
        self.pages = pages if parsed else store.cut_lineage(D.page_faults(pages))
        self.polls = D.directory_polls(self.pages, sweep_every)
        self.snapshots = D.directory_snapshots(self.pages, self.polls)
        self.distinct = D.distinct_channels(self.snapshots)
        self.listings = R.channel_listings(self.snapshots, sweep_every)

    def versions(self) -> DataFrame:
        return R.roster_versions(self.listings, self.polls)

    def added(self) -> DataFrame:
        return R.channels_added(self.distinct, self.listings, self.polls, self.sweep_every)

    def removed(self) -> DataFrame:
        return R.channels_removed(self.listings, self.polls, self.sweep_every)


def directory(spark: SparkSession, folder: str) -> Directory:
    return Directory(tables.directory_pages(spark, folder))


def _table(spark: SparkSession, name: str) -> str:
    return f"{store.run_folder(spark, 'directory')}/{name}"


def directory_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Every poll with its validity, valid-poll number, epoch and sweep flag.

    Writes the polls table, invalid polls included, and returns it.
    """
    polls = D.public_polls(directory(spark, folder).polls)
    return store.write_run_table(polls, _table(spark, "polls"), schemas.POLLS_TABLE)


def rejected_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Polls the roster ignores, with the first fault found."""
    return D.rejected_polls(directory(spark, folder).polls)


def directory_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listings of every valid poll, duplicates and order kept.

    Writes the snapshots table, clustered by poll and position, and returns it.
    """
    snaps = D.public_snapshots(directory(spark, folder).snapshots)
    return store.write_run_table(snaps, _table(spark, "snapshots"), schemas.SNAPSHOTS,
                                 sort_by=["poll_id", "position"])


def distinct_channels(spark: SparkSession, folder: str) -> DataFrame:
    """One listing per channel and valid poll, the first one winning."""
    return directory(spark, folder).distinct


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Channels listed more than once by one valid poll."""
    return D.duplicate_listings(directory(spark, folder).snapshots)


def top_directory(spark: SparkSession, folder: str, n: int = settings.DIRECTORY_SIZE) -> DataFrame:
    """The first ``n`` listings of each valid poll."""
    return D.top_directory(directory(spark, folder).snapshots, n)


def roster_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Followed channels over time as a versioned dimension.

    Writes the roster table and returns it.
    """
    return store.write_run_table(directory(spark, folder).versions(), _table(spark, "roster"),
                                 schemas.ROSTER, sort_by=["channel", "valid_from"])


def roster_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Followed channels at the latest valid poll."""
    d = directory(spark, folder)
    at = d.polls.where("valid").select("poll_ts").agg({"poll_ts": "max"}).scalar()
    return R.roster_as_of(d.versions(), at)


def channels_added(spark: SparkSession, folder: str) -> DataFrame:
    """Channels each valid poll adds to the roster."""
    return directory(spark, folder).added()


def channels_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Followed channels each valid poll no longer lists, and whether it evicts them."""
    return directory(spark, folder).removed()


def roster_after_each_poll(spark: SparkSession, folder: str) -> DataFrame:
    """The roster right after every valid poll.

    Writes one roster state per valid poll (rows clustered by poll) and
    returns the table.
    """
    d = directory(spark, folder)
    states = R.roster_after_each_poll(d.listings, d.polls)
    return store.write_run_table(states, _table(spark, "roster_states"), schemas.ROSTER_STATES,
                                 sort_by=["poll_no", "channel"])


def roster_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid poll: listed, added, unlisted, evicted, roster size."""
    d = directory(spark, folder)
    return R.roster_churn(d.distinct, d.added(), d.removed(), d.polls)
