"""The command line runs the daily jobs for a date and prints rows per job."""

import json
import os
import subprocess
import sys
from pathlib import Path


def test_list_and_daily(sf0001, scratch):
    root = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(root))
    listed = subprocess.run([sys.executable, "-m", "arrears", "list"], capture_output=True, text=True, env=env,
                            timeout=120, check=True)
    assert "portfolio_master" in listed.stdout.split()
    out = f"{scratch}/cli"
    run = subprocess.run(
        [sys.executable, "-m", "arrears", "--master", "local[2]", "daily", "--source", sf0001, "--output", out,
         "--date", "2024-06-28", "--jobs", "due_reminders_a,ivr_locator"],
        capture_output=True, text=True, env=env, timeout=600, check=True)
    counts = json.loads(run.stdout.strip().splitlines()[-1])
    assert set(counts) == {"due_reminders_a", "ivr_locator"}
    assert Path(out, "ivr_locator").exists()
