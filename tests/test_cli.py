"""The command-line runner runs a named job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runner_writes_a_job_result(data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-cli-"), "hot_keys")
    done = subprocess.run(
        [sys.executable, "-m", "tidemark", "reports.hot_key_report", tables, "--out", out, "--master", "local[2]"],
        cwd=REPO, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
