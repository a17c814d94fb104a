"""Native column functions on edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from tapline.functions import columns as C


def one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_forum_time(spark):
    got = one(spark, C.forum_time, ["Mar 6, 2018 at 12:05 AM", "Mar 6, 2018 at 12:05 pm",
                                    "Feb 30, 2018 at 1:00 PM", "MAR 26, 1999 at 9:48 PM",
                                    "Mar 6, 2018 at 13:05 PM", "Mar 6, 2018", None, "junk"])
    assert got == [dt.datetime(2018, 3, 6, 0, 5), dt.datetime(2018, 3, 6, 12, 5), None,
                   dt.datetime(1999, 3, 26, 21, 48), None, None, None, None]


def test_forum_date(spark):
    got = one(spark, C.forum_date, ["Mar 26, 2018", "Mar 26, 2018 at 9:48 PM", "Feb 30, 2018",
                                    "Today", "", None, "mar 1, 2011 extra"])
    assert got == [dt.date(2018, 3, 26), dt.date(2018, 3, 26), None, None, None, None,
                   dt.date(2011, 3, 1)]


def test_shorten_location(spark):
    got = one(spark, C.shorten_location, ["Greater Springfield Area", "Llanfairpwllgwyngyllgogery",
                                          "Short", None, "exactly eighteen c",
                                          "abcdefghijklmnopqr stu", "a\tbcdefghijklmnopqrstu"])
    assert got == ["Greater...", "Llanfairpwllgwyngy...", "Short", None, "exactly eighteen c",
                   "abcdefghijklmnopqr...", "a\tbcdefghijklmnopq..."]


def test_collapse_blank_lines_is_a_fixed_point(spark):
    cases = ["a\n\n\n\n\nb", "<br/>\n    <br/>\n    <br/>\n    <br/>x",
             "<br/>\n<br/>\n<br/>\n<br/>\n<br/>", "<br />\n<br />\n<br />", "plain"]
    once = one(spark, C.collapse_blank_lines, cases)
    assert once == ["a\n\nb", "<br/>\n    <br/>x", "<br/>\n<br/>", "<br />\n<br />\n<br />",
                    "plain"]
    assert one(spark, C.collapse_blank_lines, once) == once


def test_canonical_thread_url(spark):
    got = one(spark, C.canonical_thread_url, ["https://f.test/threads/a.1/page-3",
                                              "https://f.test/threads/a.1/page-12/",
                                              "https://f.test/threads/a.1/",
                                              "https://f.test/threads/a.1", None])
    assert got == ["https://f.test/threads/a.1/", "https://f.test/threads/a.1/",
                   "https://f.test/threads/a.1/", None, None]


def test_member_id(spark):
    got = one(spark, C.member_id, ["members/a-b.12/", "members/34/", "members/x/", None])
    assert got == [12, 34, None, None]
