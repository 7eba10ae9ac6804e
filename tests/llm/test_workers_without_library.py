"""All text and vector jobs run where only the driver has the library."""

from __future__ import annotations

import os
import subprocess
import sys

import tidemark

SCRIPT = """
import inspect, os, sys
sys.path.insert(0, sys.argv[1])  # the driver's path only, not that of Spark's Python workers
from tidemark.runtime import build_session
from tidemark.llm import queries
import corpus_pipeline
spark = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": os.path.join(sys.argv[3], "shared")})
jobs = {n: f for n, f in vars(queries).items() if inspect.isfunction(f) and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]}
for name, job in {**jobs, "pipeline": corpus_pipeline.run}.items():
    if name not in ("documents", "toxicity_model"):
        print(name, job(spark, sys.argv[2]).count() > 0)
"""


def test_jobs_start_from_another_folder(data_dir, scratch_dir):
    home = os.path.dirname(os.path.dirname(os.path.abspath(tidemark.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, home, os.path.join(data_dir, "sf0.001"), scratch_dir]
    done = subprocess.run(command, cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=900)
    assert done.returncode == 0, done.stderr[-3000:]
    said = [line.split() for line in done.stdout.splitlines() if line.endswith(("True", "False"))]
    assert len(said) >= 13 and all(found == "True" for _, found in said)
