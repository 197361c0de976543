"""The example deployment the job functions fall back to when no scope is given.

Its offset store keeps positions under namespace ``stream-core`` and root
``/kc/offsets``; the ``click-etl`` group reads ``clickstream`` and
``orders.v1``.  Every job takes its own scope, topics or config id.
"""

from tidemark.schemas import Scope

CLICK_ETL = Scope("stream-core", "/kc/offsets", "click-etl")
CLICK_ETL_TOPICS = ("clickstream", "orders.v1")

TELEMETRY_SINK = Scope("stream-core", "/kc/offsets", "telemetry-sink")
TELEMETRY_REPLAY_GROUP = "telemetry-replay"

# Config ids of the example applications used by config-driven jobs.
STREAMING_CONFIG_ID = 102
CATCH_UP_CONFIG_ID = 103
RESET_CONFIG_ID = 105

# A hand-typed subscription with spaces, a repeat and an empty item.
EXAMPLE_TOPIC_LIST = " clickstream,Payments, clickstream,,orders.v1 "
EMIT_TOPIC = "orders.v1"
