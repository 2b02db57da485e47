"""The command line lists jobs and writes one job's report."""

import os

import pytest

from closeflow.__main__ import job_names, main
from tests.conftest import data_root


def test_list_and_run(spark, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "close_set_based_job" in listed and len(job_names()) >= 70
    out = os.path.join(scratch, "report")
    assert main(["family_profile", data_root("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_options_of_a_job(spark, scratch, capsys):
    root = data_root("sf0.001")
    asked = spark.read.parquet(f"{root}/close_requests.parquet").select("acct_number")
    number = spark.read.parquet(f"{root}/accounts.parquet").where("status = 'ACTIVE' and acct_type = 1").join(asked, "acct_number", "left_semi").first().acct_number
    out = os.path.join(scratch, "report")
    assert main(["close_one_family", root, "--set", f"only={number}", "--set", "preview=true", "--output", out]) == 0
    report = spark.read.parquet(out).collect()
    assert report and {r.acct_number for r in report} == {number.strip().upper()} and not any(r.change_flag for r in report)
    for wrong in ("unknown=1", "preview=maybe"):
        with pytest.raises(SystemExit):
            main(["close_one_family", root, "--set", wrong])
    assert "it takes only, also, preview" in capsys.readouterr().err
