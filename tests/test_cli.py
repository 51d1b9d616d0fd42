"""The command-line runner lists every job."""

from __future__ import annotations

from paylens.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"payments_mart", "revenue_mart", "build_marts", "wallet_clusters"} <= set(listed)


def test_unknown_job_is_refused(capsys):
    assert main(["no_such_job", "in", "out"]) == 2
