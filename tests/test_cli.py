"""The command line lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

from eventide.__main__ import main
from eventide.jobs import available_jobs


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) > 60
    assert any(line.startswith("user_activity_daily_refresh: ") for line in lines)
