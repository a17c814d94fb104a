"""Side contests: numeric guesses in posts and reproducible raffle draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Inclusive range of a valid guess.
GUESS_MIN, GUESS_MAX = 1, 1000

# Contest threads are named with this prefix.
CONTEST_PREFIX = "LIF"

# Default seed and number of winners of a raffle.
RAFFLE_SEED, RAFFLE_WINNERS = 42, 3


def own_lines(text) -> F.Column:
    """Text without quoted lines (``> ``) and media lines (``[``)."""
    lines = F.filter(F.split(text, "\n"),
                     lambda ln: ~ln.startswith("> ") & ~ln.startswith("["))
    return F.array_join(lines, "\n")


def extract_guesses(posts: DataFrame, lo: int = GUESS_MIN, hi: int = GUESS_MAX) -> DataFrame:
    """Every whole-number token in range in each post's own text.

    Tokens split on any Unicode white space and must be digits with an
    optional leading ``+``, so ``500!`` and ``1,000`` are not guesses.
    Repeats are kept; ``order`` numbers the guesses of a post from ``#1``.
    Done with array functions on each row: no window and no shuffle.
    Guesses are 32-bit numbers, so ``hi`` may be 2,147,483,647 at most.
    """
    if hi > 2**31 - 1:
        raise ValueError(f"hi is {hi}; guesses go up to {2**31 - 1}")
    tokens = F.split(own_lines(F.col("text")), r"(?U)\s+")
    # A number beyond 64 bits becomes null and so is never in range.
    values = F.transform(F.filter(tokens, lambda t: t.rlike(r"^\+?[0-9]+$")),
                         lambda t: t.try_cast("bigint"))
    guesses = F.filter(values, lambda v: v.between(lo, hi))
    ex = posts.where(F.col("text").isNotNull()).select(
        "id", "username", "timestamp", "thread_page", "thread_name",
        F.posexplode(guesses).alias("k", "guess"))
    return ex.select(F.col("guess").cast("int").alias("guess"), "username", "timestamp",
                     F.col("id").alias("post_id"), "thread_page",
                     F.concat(F.lit("#"), (F.col("k") + 1).cast("string")).alias("order"),
                     "thread_name")


def draw_winners(entries: DataFrame, n: int = RAFFLE_WINNERS, seed: int = RAFFLE_SEED,
                 contest: str = "thread_name", entry: str = "user_id") -> DataFrame:
    """Uniform draw of ``n`` entries per contest without replacement.

    Each entry's rank is the order of SHA-256 of ``seed:contest:entry``, so
    the draw is reproducible and independent of partitioning.  The window is
    limited to ``n`` rows per contest, which Spark applies before the
    shuffle (a group limit), so a huge contest costs ``n`` rows per task.
    """
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(contest),
                             F.col(entry).cast("string")), 256)
    w = Window.partitionBy(contest).orderBy(key.asc(), F.col(entry).asc())
    ranked = entries.select(contest, entry).distinct().withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= n)
            .select(contest, F.col("rank").cast("int").alias("rank"), entry))


def raffle_entries(posts: DataFrame, prefix: str = CONTEST_PREFIX) -> DataFrame:
    """Distinct posters of each contest thread."""
    return (posts.where(F.col("thread_name").startswith(prefix) & F.col("user_id").isNotNull())
            .select("thread_name", "user_id").distinct())


RAFFLE_DRAW_SQL = """
SELECT thread_name, CAST(rank AS INTEGER) AS rank, user_id FROM (
  SELECT thread_name, user_id, row_number() OVER (PARTITION BY thread_name
         ORDER BY sha256('42:' || thread_name || ':' || CAST(user_id AS VARCHAR)), user_id) AS rank
  FROM (SELECT DISTINCT thread_name, user_id FROM forum_posts
        WHERE starts_with(thread_name, 'LIF') AND user_id IS NOT NULL))
WHERE rank <= 3
"""

GUESS_LEDGER_SQL = """
WITH own AS (
  SELECT id, username, timestamp, thread_page, thread_name,
         array_to_string(list_filter(string_split(text, chr(10)),
                         lambda l: NOT starts_with(l, '> ') AND NOT starts_with(l, '[')), chr(10)) AS t
  FROM forum_posts WHERE text IS NOT NULL),
tok AS (
  SELECT o.*, list_filter(regexp_split_to_array(t, '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+'),
                          lambda x: regexp_full_match(x, '\\+?[0-9]+')) AS d FROM own o),
num AS (
  SELECT tok.*, list_filter(list_transform(d, lambda x: CASE WHEN length(ltrim(ltrim(x, '+'), '0')) BETWEEN 1 AND 4
                 THEN CAST(ltrim(ltrim(x, '+'), '0') AS INTEGER) END), lambda v: v BETWEEN 1 AND 1000) AS g
  FROM tok)
SELECT g[i] AS guess, username, timestamp, id AS post_id, thread_page, '#' || CAST(i AS VARCHAR) AS "order",
       thread_name
FROM (SELECT num.*, unnest(generate_series(1, len(g))) AS i FROM num WHERE len(g) > 0)
"""
