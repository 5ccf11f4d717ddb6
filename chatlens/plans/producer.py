"""Named queries of the producer side and of the whole system from raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens import settings
from chatlens.operators import boards as B
from chatlens.operators import enrich as N
from chatlens.operators import scores as S
from chatlens.operators import windows as W
from chatlens.plans.directory import directory
from chatlens.sources import store, tables, topic


def matched_lines(spark: SparkSession, folder: str,
                  bucket_s: int = settings.ENRICH_BUCKET_S) -> DataFrame:
    d = directory(spark, folder)
    return N.match_lines(tables.chat_lines(spark, folder), d.versions(), d.polls, bucket_s)


def enrich_chat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Chat lines with the roster values of their channel at arrival."""
    return N.enriched_lines(matched_lines(spark, folder))


def dropped_chat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Chat lines that were not enriched, with the reason."""
    return N.dropped_lines(matched_lines(spark, folder))


def untracked_chat_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Chat volume per unfollowed channel."""
    return N.untracked_volume(N.dropped_lines(matched_lines(spark, folder)))


def poll_enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Lines enriched and dropped in each valid poll interval."""
    d = directory(spark, folder)
    m = N.match_lines(tables.chat_lines(spark, folder), d.versions(), d.polls)
    return N.enrichment_coverage(m, d.polls)


def publish_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched chat lines as seven-member JSON envelopes.

    The envelopes are written as keyless text records to a folder (the same
    call publishes to a Kafka topic) and returned with their input numbers.
    """
    envelopes = N.encode_envelopes(enrich_chat_lines(spark, folder))
    topic.write_envelopes(envelopes, "text", f"{store.run_folder(spark, 'publish')}/envelopes")
    return envelopes


def status_from_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window channel status straight from chat lines and directory pages."""
    return W.channel_status(N.lines_as_messages(enrich_chat_lines(spark, folder)))


def boards_from_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The four boards straight from chat lines and directory pages."""
    return B.leaderboards(S.latest_scores(status_from_raw_lines(spark, folder)))
