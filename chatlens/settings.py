"""Default parameters of the analytics system.

Every value here is only a default; the operators take them as arguments.
"""

# Sliding window of the consumer job: 30 s windows that start every 10 s.
WINDOW_SIZE_S = 30
WINDOW_SLIDE_S = 10

# Event-time watermark delay of the streaming jobs.
WATERMARK_DELAY_S = 10

# Leaderboards: ten places; the engagement and spam boards leave out first
# place.  Board names and their score columns, in display order.
BOARD_SIZE = 10
BOARDS = (
    ("viewed", "viewer_score", 0),
    ("active", "activity_score", 0),
    ("engaged", "engagement_score", 1),
    ("spam", "spam_score", 1),
)

# Directory polling: channels that stop being listed are removed from the
# roster only on every 19th valid poll.  The directory is read as five pages
# of one hundred listings.
SWEEP_EVERY = 19
DIRECTORY_SIZE = 500

# The sentinel that replaces a chat record whose fields are missing or
# mistyped: channel, viewers, game, message.
ERROR_CHANNEL = "Error"
ERROR_VIEWERS = 0
ERROR_GAME = "Error"
ERROR_MESSAGE = ""

# Width of the time buckets used to split the as-of join of chat lines with
# roster versions, so a busy channel spreads over many join keys.  One poll
# interval: a roster version covers at most an epoch of buckets (19), and a
# channel with a third of the chat is cut into three keys per minute.
ENRICH_BUCKET_S = 20

# History ranges of the dashboard graph.
SPANS_MS = {"10m": 600_000, "1h": 3_600_000}
