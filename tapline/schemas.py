"""Declared schemas of the stored forum tables.

Tables are read with these schemas, never inferred, so a drifting file fails
loudly instead of silently changing a type.  Keys are listed beside each
schema; :mod:`tapline.operators.quality` checks them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS, D = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


THREADS = _struct(("name", S), ("id", L), ("url", S), ("title", S), ("ongoing", S),
                  ("start_date", D), ("end_date", D), ("organizer_id", L),
                  ("organizer", S))

PAGES = _struct(("name", S), ("number", I), ("url", S), ("html", S),
                ("last_post_num", I), ("last_post_id", L), ("fetched_at", TS))

POST_HTML = _struct(("id", L), ("thread_name", S), ("html", S))

ROUND_CHAT = _struct(("id", L), ("thread_name", S), ("user_id", L), ("html", S))

POSTS = _struct(("id", L), ("username", S), ("user_id", L), ("text", S),
                ("timestamp", TS), ("num", I), ("thread_page", I),
                ("thread_name", S), ("gifs", I), ("pics", I), ("other_media", I),
                ("hint", I), ("url", S))

LIKES = _struct(("post_id", L), ("user_id", L), ("timestamp", TS))

LIKE_PAGES = _struct(("post_id", L), ("html", S), ("fetched_at", TS))

USERS = _struct(("id", L), ("username", S), ("location", S), ("region", S),
                ("joindate", D))

PROFILE_PAGES = _struct(("user_id", L), ("html", S))

PARTICIPANTS = _struct(("thread_name", S), ("user_id", L), ("username", S),
                       ("my_sender", S), ("haul_id", L), ("sender", S),
                       ("sender_id", L), ("target", S), ("target_id", L),
                       ("partner", S), ("partner_id", L), ("list_order", I))

TEAMS = _struct(("thread_name", S), ("team_id", I), ("user_id", L))

REGION_MAP = _struct(("state", S), ("abbrev", S), ("region", S))

ERRORS = _struct(("post_id", L), ("url", S), ("notes", S), ("fetched_at", TS))

PAGE_ARCHIVE = _struct(("name", S), ("number", I), ("html", S), ("fetched_at", TS))

DIGEST_REQUESTS = _struct(("id", L), ("thread", S), ("selection", S), ("query", S))

OLD_STORE = _struct(("id", L), ("tbl", S), ("record", S))

# Thread catalog as exchanged in JSON: the id travels as thread_id and the
# title as thread_name_full.
CATALOG_JSON = _struct(("name", S), ("thread_id", L), ("thread_name_full", S),
                       ("url", S), ("ongoing", S), ("start_date", D),
                       ("end_date", D), ("organizer_id", L), ("organizer", S))

# Stored table name -> (schema, key columns).
TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "forum_threads": (THREADS, ("name",)),
    "thread_pages": (PAGES, ("name", "number")),
    "post_html": (POST_HTML, ("id",)),
    "forum_posts": (POSTS, ("id",)),
    "round_chat": (ROUND_CHAT, ("id",)),
    "forum_likes": (LIKES, ("post_id", "user_id")),
    "like_pages": (LIKE_PAGES, ("post_id", "fetched_at")),
    "forum_users": (USERS, ("id",)),
    "profile_pages": (PROFILE_PAGES, ("user_id",)),
    "participants": (PARTICIPANTS, ("thread_name", "user_id")),
    "teams": (TEAMS, ("thread_name", "user_id")),
    "region_map": (REGION_MAP, ("state",)),
    "page_archive": (PAGE_ARCHIVE, ("name", "number", "fetched_at")),
    "digest_requests": (DIGEST_REQUESTS, ("id",)),
    "old_store": (OLD_STORE, ("id",)),
}
