"""tapline: forum analytics on Apache Spark.

Turns stored forum thread pages into tables of posts, users, likes and
rosters, enriches posts from their markup, and reports on participation,
tenure and contests.  Every job is a DataFrame plan; the only Python that
runs on executors is the HTML parse in :mod:`tapline.functions.markup`.
"""

__version__ = "0.1.0"
