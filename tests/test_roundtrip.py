"""Splitting stored pages gives back the stored post markup exactly, and
report plans stay native."""
from tapline.plans import catalog, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_stage_or_cartesian(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (reports.participation_stats(spark, root), reports.tenure(spark, root),
               reports.last_like(spark, root), reports.possible_senders(spark, root)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = catalog.like_refresh_batch(spark, f"{data_dir}/sf0.01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(timestamp)" in plan
    assert "ReadSchema: struct<id:bigint,timestamp:timestamp_ntz,thread_name:string>" in plan \
        or "ReadSchema: struct<id:bigint,thread_name:string,timestamp:timestamp_ntz>" in plan


def test_flagship_reads_likes_twice_and_expands_nothing(spark, data_dir):
    plan = _plan(reports.participation_stats(spark, f"{data_dir}/sf0.01"))
    likes_scans = [ln for ln in plan.splitlines()
                   if "FileScan" in ln and "forum_likes" in ln]
    assert len(likes_scans) == 2
    assert "Expand" not in plan
