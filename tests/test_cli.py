"""The command-line entry lists the reports and writes one."""

from sootline.__main__ import available, main


def test_cli_lists_and_writes(spark, sf001, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "region_latest_averages" in listed and listed == sorted(available())
    out = str(tmp_path / "counts")
    assert main(["value_counts", sf001, "--out", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).columns == ["region", "n"]
