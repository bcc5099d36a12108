import pytest

from tessera.__main__ import main
from tests.conftest import dataset


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["nowhere.job", "a", "b"])
    with pytest.raises(SystemExit):
        main(["catalogue.no_such_job", "a", "b"])


def test_cli_runs_a_job_and_writes_parquet(scratch):
    import os
    import subprocess
    import sys

    import duckdb
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(scratch, "out")
    env = {**os.environ, "PYTHONPATH": repo}
    subprocess.run([sys.executable, "-m", "tessera", "countries.countries_timezones_clean", dataset("sf0.001"), out,
                    "--conf", "spark.ui.enabled=false"], check=True, env=env, capture_output=True, timeout=300)
    n = duckdb.sql(f"SELECT count(*) FROM '{out}/*.parquet'").fetchall()[0][0]
    assert n == duckdb.sql(f"SELECT count(*) FROM '{dataset('sf0.001')}/countries.parquet'").fetchall()[0][0]


def test_cli_runs_a_stream_once(scratch):
    import os
    import subprocess
    import sys

    import duckdb
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    products = f"{dataset('sf0.001')}/products.parquet"
    duckdb.sql(f"COPY (SELECT * FROM '{products}') TO '{src}/part-0.parquet' (FORMAT PARQUET)")
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    env = {**os.environ, "PYTHONPATH": repo}
    cmd = [sys.executable, "-m", "tessera", "stream", "caffeine_alerts", "--source", src, "--out", out,
           "--checkpoint", ckpt, "--once", "--conf", "spark.ui.enabled=false"]
    subprocess.run(cmd, check=True, env=env, capture_output=True, timeout=300)
    subprocess.run(cmd, check=True, env=env, capture_output=True, timeout=300)  # a rerun adds nothing
    got = duckdb.sql(f"SELECT count(*) FROM '{out}/*.parquet'").fetchall()[0][0]
    want = duckdb.sql(f"SELECT count(*) FROM '{products}' WHERE caffeine_100g > 50").fetchall()[0][0]
    assert got == want
