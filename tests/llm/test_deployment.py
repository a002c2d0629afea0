import os
import subprocess
import sys
from pathlib import Path

JOB_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from churnmill.llm import queries
from churnmill.session import build_session

spark = build_session("local[*]", {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"})
for query in vars(queries).values():
    if getattr(query, "__module__", None) == queries.__name__:
        print(query.__name__, len(query(spark, sys.argv[2]).collect()))
"""


def test_all_queries_run_when_executors_cannot_import_the_package(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    args = [
        str(Path(__file__).resolve().parents[2]),
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
    ]
    job = subprocess.run(
        [sys.executable, "-c", JOB_SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
    )
    assert job.returncode == 0, job.stderr.decode()[-2000:]
    row_counts = [int(line.split()[1]) for line in job.stdout.splitlines()]
    assert len(row_counts) == 10 and all(row_counts)
