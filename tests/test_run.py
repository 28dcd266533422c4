import os

from sparkworks import run


def test_runner_lists_every_plan_job(capsys):
    jobs = run.available_jobs()
    assert "text.inverted_index" in jobs and "graph.pagerank" in jobs
    assert all(name.count(".") == 1 for name in jobs)
    assert run.main(["--list"]) == 0
    assert "graph.top_routes" in capsys.readouterr().out


def test_runner_writes_a_job_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "counts")
    assert run.main(["fuel.out_by_distributor", small_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["distributer_name", "total_out"] and written.count() > 0
