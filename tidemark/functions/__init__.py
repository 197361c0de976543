"""Column expressions: the clamp rule, UTF-8 decoding, line format, setting parsers."""

from tidemark.functions.offsets import clamp_start, clamp_status
from tidemark.functions.text import is_wellformed_utf8, printed_line, utf8_text
from tidemark.functions.topics import parse_topics, reset_policy, topic_set

__all__ = [
    "clamp_start",
    "clamp_status",
    "is_wellformed_utf8",
    "parse_topics",
    "printed_line",
    "reset_policy",
    "topic_set",
    "utf8_text",
]
