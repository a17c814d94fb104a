"""Report queries over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import quotes as QG
from tapline.operators import reports as R
from tapline.sources.tables import Store


def participation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per thread and poster, likes, media, pages and two ratios."""
    s = Store(spark, root)
    return R.participation_stats(s.forum_users, s.forum_posts, s.forum_likes, s.participants)


def likes_received(spark: SparkSession, root: str) -> DataFrame:
    """Likes received per thread and author, and those on gif posts."""
    s = Store(spark, root)
    return R.likes_received(s.forum_posts, s.forum_likes)


def likes_given(spark: SparkSession, root: str) -> DataFrame:
    """Likes given per thread and member."""
    s = Store(spark, root)
    return R.likes_given(s.forum_posts, s.forum_likes)


def liked_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts with at least one like, per thread."""
    s = Store(spark, root)
    return R.liked_per_thread(s.forum_posts, s.forum_likes)


def post_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per thread and author: posts, media, pages, last post time."""
    return R.post_activity(Store(spark, root).forum_posts)


def label_participants(spark: SparkSession, root: str) -> DataFrame:
    """Each poster of each thread, marked enrolled in that round or not."""
    s = Store(spark, root)
    return R.label_participants(s.forum_posts, s.participants)


def latest_round(spark: SparkSession, root: str) -> DataFrame:
    """The greatest round name among participants."""
    return R.latest_round(Store(spark, root).participants)


def tenure(spark: SparkSession, root: str) -> DataFrame:
    """Rounds joined per member, first and latest by name order."""
    s = Store(spark, root)
    return R.tenure(s.participants, s.forum_users)


def possible_senders(spark: SparkSession, root: str) -> DataFrame:
    """Participants not yet ruled out as the analyst's sender, per thread."""
    s = Store(spark, root)
    return R.possible_senders(s.participants, s.forum_users, s.forum_posts)


def last_like(spark: SparkSession, root: str) -> DataFrame:
    """Per thread, the highest liked post, its newest like and its age."""
    s = Store(spark, root)
    return R.last_like(s.forum_posts, s.forum_likes)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each member location, for inspection."""
    return R.value_counts(Store(spark, root).forum_users, "location")


def haul_latency(spark: SparkSession, root: str) -> DataFrame:
    """Days from each round's start to each participant's haul post."""
    s = Store(spark, root)
    return R.haul_latency(s.participants, s.forum_posts, s.forum_threads)


def quote_graph(spark: SparkSession, root: str) -> DataFrame:
    """Per thread, who quotes whom and how often."""
    s = Store(spark, root)
    return QG.quote_graph(s.forum_posts, s.post_html)


def region_participation(spark: SparkSession, root: str) -> DataFrame:
    """Participants of each round per region of the member's location."""
    s = Store(spark, root)
    return R.region_participation(s.participants, s.forum_users, s.region_map)


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per thread and day: posts, distinct posters and likes on those posts."""
    s = Store(spark, root)
    return R.daily_activity(s.forum_posts, s.forum_likes)
