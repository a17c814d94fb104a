"""Numbering within groups equals a window's row numbers, also when one
group holds most rows (the rows are made up for the test)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tapline.operators.ranking import number_within
from tapline.plans import jobs
from tests.oracle import assert_same, duck


def test_number_within_matches_row_number_on_a_hot_group(spark):
    rows = [("hot", i % 7 if i % 5 else None, i) for i in range(3000)]
    rows += [(f"g{i % 40}", i % 3, i) for i in range(400)] + [(None, 1, 1), (None, None, 2)]
    df = spark.createDataFrame(rows, "g string, k int, t int")
    order = [F.col("k").asc_nulls_last(), F.col("t").asc()]
    got = number_within(df, ["g"], order, partitions=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


PAIR_PARTNERS_SQL = """
WITH m AS (SELECT DISTINCT thread_name, team_id, user_id FROM teams),
pairs AS (SELECT thread_name, team_id FROM m GROUP BY 1, 2 HAVING count(*) = 2),
e AS (SELECT thread_name, user_id, any_value(username) AS username,
             any_value(list_order) AS list_order FROM participants GROUP BY 1, 2),
mm AS (SELECT m.thread_name, m.team_id, m.user_id, e.username, e.list_order
       FROM m JOIN pairs USING (thread_name, team_id) JOIN e USING (thread_name, user_id)),
full_teams AS (SELECT thread_name, team_id, min(list_order) AS lo FROM mm
               GROUP BY 1, 2 HAVING count(*) = 2),
r AS (SELECT thread_name, team_id, dense_rank() OVER (PARTITION BY thread_name
             ORDER BY lo NULLS LAST, team_id) AS rk FROM full_teams)
SELECT a.thread_name, a.user_id, b.username AS partner, b.user_id AS partner_id,
       CAST(r.rk AS INTEGER) AS list_order
FROM mm a JOIN mm b ON a.thread_name = b.thread_name AND a.team_id = b.team_id
     AND a.user_id <> b.user_id
JOIN r ON r.thread_name = a.thread_name AND r.team_id = a.team_id
"""


def test_pair_partners_matches_sql(spark, data_dir):
    for store in ("sf0.01", "odd"):
        root = f"{data_dir}/{store}"
        assert_same(jobs.pair_partners(spark, root), duck(root), PAIR_PARTNERS_SQL)
