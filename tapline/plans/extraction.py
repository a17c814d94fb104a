"""Extraction queries: stored markup -> rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import extract as X
from tapline.operators import ingest as I
from tapline.operators import rewrite as W
from tapline.sources.tables import Store, scan_pages as scan


def _parsed(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    return X.parsed_posts(Store(spark, root).post_html, fields=fields)


def strip_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Own text of every stored post."""
    return X.strip_quotes(_parsed(spark, root, "own_text"))


def render_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of every stored post with quoted lines marked."""
    return X.render_post_text(_parsed(spark, root, "quoted_text"))


def extract_authors(spark: SparkSession, root: str) -> DataFrame:
    """One author sighting per stored post."""
    return X.extract_authors(_parsed(spark, root, "author_href", "author_name", "panel"))


def distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct author records with their first post and sighting count."""
    return X.distinct_authors(X.extract_authors(_parsed(spark, root, "author_href", "author_name", "panel")))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Join dates of post author panels as dates."""
    return X.normalize_dates(_parsed(spark, root, "panel"))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Post times as timestamps."""
    return X.normalize_timestamps(_parsed(spark, root, "time_abbr", "time_title"))


def extract_images(spark: SparkSession, root: str) -> DataFrame:
    """Linked and attached images of every stored post."""
    return X.extract_images(_parsed(spark, root, "images"))


def extract_embeds(spark: SparkSession, root: str) -> DataFrame:
    """Embedded frames of every stored post, classified."""
    return X.extract_embeds(_parsed(spark, root, "embeds"))


def media_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unquoted gifs, pictures and other media per post."""
    return X.media_counts(_parsed(spark, root, "images", "embeds"))


def extract_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Users tagged in each stored post."""
    return X.extract_mentions(_parsed(spark, root, "mentions"))


def detect_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Each thread's roster from its first page."""
    return X.detect_rosters(Store(spark, root).thread_pages)


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page count and last post of every stored snapshot."""
    return X.index_pages(Store(spark, root).thread_pages)


def extract_threads(spark: SparkSession, root: str) -> DataFrame:
    """Thread id, organizer and start date from first pages."""
    return X.extract_threads(Store(spark, root).thread_pages)


def extract_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User records from member profile pages."""
    return X.extract_profiles(Store(spark, root).profile_pages)


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages that can hold posts, each identical row once."""
    return scan(Store(spark, root).thread_pages)


def collapse_blank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Post markup with runs of blank lines collapsed."""
    return W.collapse_blank_lines(Store(spark, root).post_html)


def localize_quote_links(spark: SparkSession, root: str) -> DataFrame:
    """Post markup with quote links pointing at in-page anchors."""
    return W.localize_quote_links(Store(spark, root).post_html)


def normalize_post_markup(spark: SparkSession, root: str) -> DataFrame:
    """Post markup with bullet lists and id anchors."""
    return W.normalize_post_markup(Store(spark, root).post_html)


def expand_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """Post markup with thumbnails replaced by full images."""
    return W.expand_thumbnails(Store(spark, root).post_html)


def inline_media_links(spark: SparkSession, root: str) -> DataFrame:
    """Post markup with media URLs written out before the media."""
    return W.inline_media_links(Store(spark, root).post_html)


def clean_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages without ads and notice panel."""
    return W.clean_pages(Store(spark, root).thread_pages)


def build_page_shells(spark: SparkSession, root: str) -> DataFrame:
    """One empty page shell per thread, for digests."""
    return W.build_page_shells(Store(spark, root).thread_pages)


def extract_likes(spark: SparkSession, root: str) -> DataFrame:
    """One row per liker listed on each fetched like page."""
    return X.extract_likes(Store(spark, root).like_pages)


def extract_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of the latest stored snapshot of every page, with their markup.

    One row per post element of each kept page; an id on two kept pages
    appears twice (the merge jobs pick the later-fetched page).
    """
    fresh = I.parse_snapshot_posts(I.newest_snapshots(Store(spark, root).thread_pages))
    return fresh.select(*I.POST_COLUMNS, "html")
