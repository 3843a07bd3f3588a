"""Response schemas for the endpoints landed in `api_pages`, limited to the fields that the jobs read."""

from __future__ import annotations

from civic_metrics.sources.json_pages import Endpoint

_POST_SCHEMA = """STRUCT<
    id: BIGINT, user_id: BIGINT, created_at: STRING, reads: BIGINT,
    actions_summary: ARRAY<STRUCT<id: BIGINT, count: BIGINT>>
>"""
_DAILY_REPORT_SCHEMA = (
    "STRUCT<report: STRUCT<data: ARRAY<STRUCT<x: STRING, y: BIGINT>>>>"
)
_CHANNEL_SCHEMA = "STRUCT<id: STRING, created: BIGINT, is_archived: BOOLEAN>"
_MESSAGE_SCHEMA = "STRUCT<ts: STRING, user: STRING, replies: ARRAY<STRING>>"
_TRAFFIC_REPORT_SCHEMA = "STRUCT<day: STRING, rows: ARRAY<ARRAY<STRING>>>"

FORUM_USERS = Endpoint(
    "forum_users", "ARRAY<STRUCT<created_at: STRING, last_seen_at: STRING>>"
)
FORUM_POSTS = Endpoint(
    "forum_posts", f"STRUCT<latest_posts: ARRAY<{_POST_SCHEMA}>>", ("latest_posts",)
)
FORUM_PAGEVIEWS = Endpoint("forum_pageviews", _DAILY_REPORT_SCHEMA, ("report", "data"))
FORUM_TOPICS = Endpoint("forum_topics", _DAILY_REPORT_SCHEMA, ("report", "data"))

CHAT_MEMBERS = Endpoint(
    "chat_members", "STRUCT<members: ARRAY<STRUCT<id: STRING>>>", ("members",)
)
CHAT_CHANNELS = Endpoint(
    "chat_channels", f"STRUCT<channels: ARRAY<{_CHANNEL_SCHEMA}>>", ("channels",)
)
CHAT_MESSAGES = Endpoint(
    "chat_messages", f"STRUCT<messages: ARRAY<{_MESSAGE_SCHEMA}>>", ("messages",)
)

TRAFFIC_TOTALS = Endpoint("traffic_totals", _TRAFFIC_REPORT_SCHEMA, ("rows",))
TRAFFIC_COUNTRIES = Endpoint("traffic_countries", _TRAFFIC_REPORT_SCHEMA, ("rows",))

SKILLS_SHEET = Endpoint(
    "skills_sheet", "STRUCT<values: ARRAY<ARRAY<STRING>>>", ("values",)
)

FORUM_ENDPOINTS = (FORUM_USERS, FORUM_POSTS, FORUM_PAGEVIEWS, FORUM_TOPICS)
CHAT_ENDPOINTS = (CHAT_MEMBERS, CHAT_CHANNELS, CHAT_MESSAGES)
TRAFFIC_ENDPOINTS = (TRAFFIC_TOTALS, TRAFFIC_COUNTRIES)
ALL_ENDPOINTS = (*FORUM_ENDPOINTS, *CHAT_ENDPOINTS, *TRAFFIC_ENDPOINTS, SKILLS_SHEET)
