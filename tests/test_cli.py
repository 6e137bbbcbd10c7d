import os
import subprocess
import sys

from skyledger.plans.lake import Lake


def test_cli_runs_a_report_and_a_daily_run(spark, sf01, scratch):
    lake = Lake.seed(spark, sf01, os.path.join(scratch, "lake"))
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = os.path.join(scratch, "export")
    done = subprocess.run([sys.executable, "-m", "skyledger", "report", "--lake", lake.root, "--query",
                           "daily_rollup", "--out", out, "--master", "local[2]"],
                          capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() > 0
    run = subprocess.run([sys.executable, "-m", "skyledger", "daily-run", "--lake", lake.root, "--day",
                          "2026-04-26", "--master", "local[2]"], capture_output=True, text=True, env=env, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "daily rows added" in run.stdout
