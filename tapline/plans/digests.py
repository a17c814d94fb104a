"""Digests that follow the posts and members' requests.

Documents are written once for what they hold: a table beside them knows the
content of each, so a run writes only those that changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions import columns as C
from tapline.operators import digest as D
from tapline.operators import rewrite as W
from tapline.operators import selections as S
from tapline.operators.catalog import resolve_threads
from tapline.operators.own_queries import OwnQueries
from tapline.operators.ranking import number_within
from tapline.plans.streams import store_full_posts
from tapline.session import new_run_dir
from tapline.sources.keyed import KeyedStore
from tapline.sources.layers import LayeredTable
from tapline.sources.tables import Store
from tapline.streaming import ingest

# What members call the standard selections.
LABELS = {"all posts": "all_posts", "known hauls": "known_hauls", "derived hauls": "derived_hauls",
          "possible senders": "candidate_hints"}
OWN_QUERY = "own query"

_DOCUMENTS = T.StructType([T.StructField("thread_name", T.StringType()), T.StructField("selection", T.StringType()),
                           T.StructField("part", T.IntegerType()), T.StructField("posts", T.LongType()),
                           T.StructField("content", T.StringType()), T.StructField("document", T.StringType())])
_PART = ["thread_name", "selection", "part"]


def _labelled(selected: DataFrame) -> DataFrame:
    names = F.create_map(*[F.lit(x) for label, name in LABELS.items() for x in (name, label)])
    return selected.withColumn("selection", F.element_at(names, F.col("selection")))


def _written(spark: SparkSession, digests: DataFrame, path: str) -> DataFrame:
    """Write digest parts and return the path of each document."""
    out = D.write_digests(digests, path)
    files = spark.read.schema("value string, thread_name string, selection string, part int").text(out, wholetext=True)
    return files.select(*_PART, F.col("_metadata.file_path").alias("document"))


def _link(href: Column, text: Column) -> Column:
    return F.concat(F.lit('<li><a href="'), C.escaped(href), F.lit('">'), C.escaped(text), F.lit("</a></li>"))


def refresh_digests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring all digests up to date with the stored pages, and list what changed.

    New pages are parsed into the posts store first.  A digest part is
    written again only if its posts, their order or their markup changed;
    ``store`` keeps the documents, what each holds, and ``index``, one HTML
    document that links them all.  Returns the index as rows.
    """
    s, out = Store(spark, root), store or new_run_dir(spark, "refresh_digests")
    ks = KeyedStore(spark, out)
    posts = store_full_posts(spark, root, f"{out}/posts")
    html = ingest.post_html_table(spark, f"{out}/posts")
    selected = ks.write("selected", _labelled(S.standard_selections(posts, html, s.participants)).withColumn("part", D.part_of()))
    before = _labelled(S.standard_selections(s.forum_posts, s.post_html, s.participants))

    known = LayeredTable(spark, f"{out}/documents", _DOCUMENTS, _PART)
    # Sums of hashes: equal content has equal sums, whatever the order of the rows.
    rows = F.xxhash64("id", "markup", "ord", F.lit(1)), F.xxhash64("id", "markup", "ord", F.lit(2))
    content = F.concat_ws("-", *[F.sum(r.cast("decimal(20,0)")).cast("string") for r in rows])
    parts = ks.write("parts", selected.groupBy(*_PART).agg(F.count(F.lit(1)).alias("posts"), content.alias("content")))
    old = known.read()
    changed = ks.write("changed", parts.join(old.select(*_PART, "content"), [*_PART, "content"], "left_anti"))
    if not changed.isEmpty():
        again = selected.join(changed.select(*_PART), _PART, "left_semi")
        cards = D.render_post_cards(again, html, posts, s.forum_users)
        digests = D.build_digests(again, cards, W.build_page_shells(s.thread_pages))
        documents = changed.join(_written(spark, digests, f"{out}/html"), _PART)
    else:
        documents = changed.withColumn("document", F.lit(None).cast("string"))
    gone = old.join(parts, _PART, "left_anti")
    if not changed.isEmpty() or not gone.isEmpty():
        known.put(known.version() + 1, documents, gone=gone)
        title = F.concat_ws(", ", "thread_name", "selection", F.concat(F.lit("part "), F.col("part").cast("string")),
                            F.concat(F.col("posts").cast("string"), F.lit(" posts")))
        lines = known.read().select(*_PART, _link(F.col("document"), title).alias("line"))
        page = lines.agg(F.expr("listagg(line, '\n') WITHIN GROUP (ORDER BY struct(thread_name, selection, part))").alias("l"))
        ks.write("index", page.select(F.concat(F.lit("<!DOCTYPE html><html><body><ul>\n"), F.coalesce("l", F.lit("")),
                                               F.lit("\n</ul></body></html>")).alias("html")))

    key = ["thread_name", "selection", "id"]
    now = selected.groupBy(*key).agg(F.count(F.lit(1)).alias("times"))
    both = now.join(before.select(*key).distinct().withColumn("was", F.lit(True)), key, "full_outer")
    there = F.when(F.col("times").isNotNull(), F.col("id"))
    return both.groupBy("thread_name", "selection").agg(
        F.coalesce(F.sum("times"), F.lit(0)).alias("posts"), F.min(there).alias("first_id"), F.max(there).alias("last_id"),
        F.count_if(F.col("was").isNull()).alias("added"), F.count_if(F.col("times").isNull()).alias("gone"))


def requested_digests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Make the digests that members asked for and say which posts each holds,
    or why a request can't be met.

    Documents are written under ``store/html``, one per request, thread and
    part, with the request's id as selection.
    """
    s, out = Store(spark, root), store or new_run_dir(spark, "requested_digests")
    ks = KeyedStore(spark, out)
    asked = s.digest_requests.withColumnRenamed("id", "request_id")
    threads = resolve_threads(asked.select(F.col("thread").alias("request")), s.forum_threads, s.thread_pages)
    found = threads.where(F.col("name").isNotNull()).select(F.col("request").alias("thread"), F.col("name").alias("thread_name"))
    matched = ks.write("matched", asked.join(found, "thread"))

    # Each distinct query runs once, however many members sent it.
    texts = [r[0] for r in matched.where((F.col("selection") == OWN_QUERY) & F.col("query").isNotNull())
             .select("query").distinct().orderBy("query").collect()]
    queries, ran = OwnQueries(spark, root), {}
    for i, text in enumerate(texts):
        try:
            ran[text] = (f"query {i}", ks.write(f"query_{i}", queries.run(text)))
        except (PySparkException, ValueError):
            pass  # the request is reported as a bad query
    names = spark.createDataFrame([(t, name) for t, (name, _) in ran.items()], "query string, own string")
    label = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])
    known = F.when(F.col("selection") == OWN_QUERY, F.col("own")).otherwise(F.try_element_at(label, F.col("selection")))
    wanted = ks.write("wanted", matched.join(F.broadcast(names), "query", "left").withColumn("chosen", known))

    posts = S.standard_selections(s.forum_posts, s.post_html, s.participants)
    need = wanted.where(F.col("chosen").isNotNull()).select("thread_name", F.col("chosen").alias("selection")).distinct()
    numbered = [number_within(posts.join(need, ["thread_name", "selection"], "left_semi")
                              .select("thread_name", "selection", "id", "ord"), ["thread_name", "selection"],
                              [F.col("ord")], "position").drop("ord")]
    if ran:
        own = reduce(DataFrame.unionByName, [rows.withColumn("selection", F.lit(name)) for name, rows in ran.values()])
        readable = posts.where(F.col("selection") == "all_posts").select("thread_name", "id")
        own = own.join(need, ["thread_name", "selection"], "left_semi").join(readable, ["thread_name", "id"])
        numbered.append(number_within(own, ["thread_name", "selection"], [F.col("at")], "position").drop("at"))
    numbered = ks.write("numbered", reduce(DataFrame.unionByName, [n.withColumnRenamed("selection", "chosen") for n in numbered]))

    held = ks.write("held", wanted.where(F.col("chosen").isNotNull()).join(numbered, ["thread_name", "chosen"], "left").select(
        "request_id", "thread_name", F.col("position").cast("int").alias("position"), F.col("id").alias("post_id"),
        F.when(F.col("id").isNull(), "no posts").alias("problem")))
    unmet = wanted.where(F.col("chosen").isNull()).select("request_id", F.when(
        F.col("selection") == OWN_QUERY, "bad query").otherwise("unknown selection").alias("problem")).distinct()
    unmet = unmet.unionByName(asked.join(matched, "request_id", "left_anti").select("request_id", F.lit("unknown thread").alias("problem")))

    rows = held.where(F.col("post_id").isNotNull()).select(
        F.col("request_id").cast("string").alias("selection"), "thread_name", F.col("post_id").alias("id"), F.col("position").alias("ord"))
    rows = rows.join(s.forum_posts.select("id", "thread_page"), "id")
    cards = D.render_post_cards(rows, s.post_html, s.forum_posts, s.forum_users)
    ks.write("documents", _written(spark, D.build_digests(rows, cards, W.build_page_shells(s.thread_pages)), f"{out}/html"))
    return held.unionByName(unmet, allowMissingColumns=True)
