"""The command line lists the jobs and runs one by name."""

from conftest import data_dir
from yardstar.__main__ import main
from yardstar.jobs import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_runs_a_job_by_name(spark, capsys):
    assert main(["receivables_aging", data_dir("sf0.001"), "--rows", "3"]) == 0
    assert "faixa" in capsys.readouterr().out
