"""Every named query returns its documented columns and types."""

import os

import pytest

from chatlens.plans import consumer, directory, history, jobs, producer, replay
from chatlens.streaming import jobs as streams

STATUS = ("channel string, date string, time bigint, count bigint, viewers int, game string, "
          "messageLength bigint, window_end timestamp")
SCORES = ("channel string, window_end timestamp, viewer_score double, activity_score double, "
          "engagement_score double, spam_score double")
BOARD = "rank int, name string, value double"
BOARDS = "board string, rank int, name string, value double"
ROSTER = ("channel string, valid_from timestamp, valid_to timestamp, viewers int, game string, "
          "delay int, poll_id bigint")
DECODED = "seq bigint, ts timestamp, channel string, viewers int, game string, message string"
SERIES = "channel string, date string, ts timestamp, metric string, value double"

EXPECTED = {
    (directory, "directory_polls"): "poll_id bigint, poll_ts timestamp, pages int, entries int, valid boolean, "
                                    "poll_no int, epoch int, sweep boolean",
    (directory, "directory_snapshots"): "poll_id bigint, poll_ts timestamp, poll_no int, position int, "
                                        "channel string, viewers int, game string, delay int",
    (directory, "rejected_polls"): "poll_id bigint, poll_ts timestamp, reason string, bad_pages int",
    (directory, "distinct_channels"): "poll_id bigint, channel string, position int, viewers int, game string, "
                                      "delay int, listings int",
    (directory, "duplicate_listings"): "poll_id bigint, channel string, listings int, first_position int, "
                                       "last_position int, first_viewers int, last_viewers int",
    (directory, "top_directory"): "poll_id bigint, position int, channel string, viewers int, game string, delay int",
    (directory, "roster_versions"): ROSTER,
    (directory, "roster_as_of"): "channel string, viewers int, game string, delay int, since timestamp",
    (directory, "channels_added"): "poll_id bigint, poll_no int, channel string, viewers int, game string, delay int",
    (directory, "channels_removed"): "poll_id bigint, poll_no int, channel string, evicted boolean",
    (directory, "roster_churn"): "poll_id bigint, poll_no int, listed bigint, added bigint, unlisted bigint, "
                                 "evicted bigint, roster_size bigint",
    (directory, "roster_after_each_poll"): "poll_id bigint, poll_no int, channel string, viewers int, "
                                           "game string, delay int, listed_now boolean",
    (consumer, "decode_envelopes"): DECODED + ", decoded boolean",
    (consumer, "rejected_envelopes"): "seq bigint, slot int, slot_offset bigint, arrival_ts timestamp, "
                                      "value string, reason string",
    (consumer, "decode_envelopes_strict"): DECODED,
    (consumer, "duplicate_deliveries"): "value string, deliveries bigint, first_seq bigint, "
                                        "first_arrival timestamp, last_arrival timestamp",
    (consumer, "late_envelopes"): "seq bigint, channel string, ts timestamp, arrival_ts timestamp, lag_ms bigint",
    (consumer, "word_counts"): "seq bigint, message string, words int",
    (consumer, "window_membership"): "seq bigint, channel string, window_start timestamp, window_end timestamp",
    (consumer, "channel_status"): STATUS,
    (consumer, "channel_status_tumbling"): STATUS,
    (consumer, "channel_status_strict"): STATUS,
    (consumer, "legacy_clock_status"): STATUS,
    (consumer, "legacy_store_view"): STATUS,
    (consumer, "window_scores"): SCORES,
    (consumer, "latest_scores"): SCORES,
    (consumer, "scores_after_reset"): SCORES,
    (consumer, "most_viewed"): BOARD,
    (consumer, "most_active"): BOARD,
    (consumer, "most_engaged"): BOARD,
    (consumer, "most_spammed"): BOARD,
    (consumer, "leaderboards"): BOARDS,
    (consumer, "boards_json"): "board string, doc string",
    (replay, "board_timeline"): "as_of timestamp, " + BOARDS,
    (jobs, "write_history"): STATUS,
    (jobs, "compact_history"): STATUS + ", batch_id bigint",
    (jobs, "merge_status_into_history"): STATUS + ", source string",
    (jobs, "analytics_batch_run"): SCORES,
    (history, "read_history"): STATUS + ", batch_id bigint",
    (history, "channel_history"): "date string, count bigint, time bigint, viewers int, messageLength bigint",
    (history, "channel_views_json"): "channel string, date string, doc string",
    (history, "metric_series"): SERIES,
    (history, "series_range"): SERIES,
    (history, "answer_history_requests"): "request_id bigint, ts timestamp, value double",
    (history, "leader_series"): "channel string, date string, ts timestamp, value double",
    (history, "channel_day_summary"): "channel string, date string, windows bigint, first_end timestamp, "
                                      "last_end timestamp, peak_viewers int, peak_count bigint, last_game string",
    (history, "rebuild_boards_from_history"): BOARDS,
    (producer, "enrich_chat_lines"): "seq bigint, ts timestamp, channel string, sender string, message string, "
                                     "viewers int, game string, delay int",
    (producer, "dropped_chat_lines"): "seq bigint, ts timestamp, target string, channel string, reason string",
    (producer, "poll_enrichment_coverage"): "poll_id bigint, poll_no int, enriched bigint, dropped bigint",
    (producer, "untracked_chat_volume"): "channel string, lines bigint, first_ts timestamp, last_ts timestamp",
    (producer, "publish_envelopes"): "seq bigint, value string",
    (producer, "status_from_raw_lines"): STATUS,
    (producer, "boards_from_raw_lines"): BOARDS,
    (streams, "decode_envelopes_stream"): DECODED + ", decoded boolean",
    (streams, "roster_versions_stream"): ROSTER,
    (streams, "publish_envelopes_stream"): "seq bigint, value string",
}


def _ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("key", sorted(EXPECTED, key=lambda k: k[1]), ids=lambda k: k[1])
def test_schema(spark, key):
    module, name = key
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert _ddl(getattr(module, name)(spark, folder)) == EXPECTED[key]
