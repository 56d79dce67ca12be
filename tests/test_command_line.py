"""The command line starts from any folder and rejects options that exclude each other."""

import os
import subprocess
import sys

import pytest

import roadwatch
from roadwatch.plans import cli

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(roadwatch.__file__)))


@pytest.mark.parametrize("options", [["--typed", "--arrival-order"], ["--typed", "--strict"], ["--stream", "--strict"], ["--lateness", "1 hour"]])
def test_conflicting_options_are_rejected(options):
    with pytest.raises(SystemExit):
        cli.main(["in", "out", *options])


def test_the_job_runs_as_a_process_of_its_own(scratch):
    landed = os.path.join(scratch, "in")
    os.makedirs(landed)
    # Made-up deliveries for the test.
    with open(os.path.join(landed, "a.csv"), "w") as f:
        f.write("30,1,95,0,1,0,10,52800\nnot a report\n")
    out = os.path.join(scratch, "out")
    env = os.environ | {"PYTHONPATH": ROOT, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    subprocess.run([sys.executable, "-m", "roadwatch.plans.cli", landed, out], cwd=scratch, env=env, check=True, timeout=300)
    parts = [open(os.path.join(out, "speedfines.csv", p)).read() for p in os.listdir(os.path.join(out, "speedfines.csv")) if p.startswith("part-")]
    assert "".join(parts).split() == ["30,1,0,10,0,95"]
