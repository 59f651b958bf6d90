"""The command line lists every job and runs one into a Parquet folder."""

import subprocess
import sys
import tempfile

import pytest

from railspark import __main__ as command
from railspark.__main__ import available_jobs


def test_every_job_is_listed():
    names = available_jobs()
    assert "travel_revenue" in names and "connection_search_batch" in names
    assert len(names) >= 70


def test_parameters_reach_the_job(small_dir, monkeypatch, capsys):
    asked = {}

    def user_balance(spark, root, email=None):
        asked.update(root=root, email=email)
        raise KeyboardInterrupt

    monkeypatch.setattr(command, "available_jobs", lambda: {"user_balance": user_balance})
    monkeypatch.setattr("railspark.session.build_session", lambda **settings: None)
    with pytest.raises(KeyboardInterrupt):
        command.main(["user_balance", small_dir, "out", "--set", "email=a=b@example.com"])
    assert asked == {"root": small_dir, "email": "a=b@example.com"}
    with pytest.raises(SystemExit):
        command.main(["user_balance", small_dir, "out", "--set", "mail=x"])
    assert "it takes: email" in capsys.readouterr().err


def test_run_one_job(small_dir):
    out = tempfile.mkdtemp(prefix="railspark-cli-") + "/result"
    done = subprocess.run([sys.executable, "-m", "railspark", "travel_list", small_dir, out],
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq

    assert pq.read_table(out).num_rows > 0
