"""The shared folder of a session that names none: a fresh process with an
empty Spark configuration folder."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
    from tidemark.session import new_run_dir, shared_root
    first, second = shared_root(spark), shared_root(spark)
    assert first == second, (first, second)
    assert new_run_dir(spark, "job").startswith(first + "/job-")
    assert spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()
    print("OK", first)
    spark.stop()
    """
)


def test_local_session_without_checkpoint_folder_gets_one(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=str(REPO))],
        env=env, capture_output=True, text=True, timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "OK" in result.stdout
