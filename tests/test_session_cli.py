"""The work folder and the command-line runner."""

from newslens.__main__ import jobs, main
from newslens.session import fresh_dir, work_dir


def test_work_folder_is_stable_and_runs_get_fresh_folders(spark):
    root = work_dir(spark)
    assert root and work_dir(spark) == root
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_command_line_lists_and_runs_jobs(spark, tiny, capsys):
    assert "sentiment_per_minute" in jobs() and "train_sentiment_model" in jobs()
    assert main(["list"]) == 0
    assert "sentiment_totals" in capsys.readouterr().out
    assert main(["sentiment_totals", tiny, "--show", "1"]) == 0
    assert "positive_share" in capsys.readouterr().out
