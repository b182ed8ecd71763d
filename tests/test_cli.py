from repopulse import queries
from repopulse.__main__ import main


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == queries.available()
    assert "commit_velocity" in printed and "models" not in printed


def test_run_writes_parquet(spark, sf001, workdir):
    out = f"{workdir}/velocity"
    assert main(["run", "commit_velocity", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == queries.commit_velocity(spark, sf001).count()
