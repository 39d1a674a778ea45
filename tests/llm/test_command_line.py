"""Test the command-line interface for corpus reports."""

from fleetpulse.llm import __main__ as command_line


def test_writes_report_and_prints_output_path(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        [
            "secret_scan",
            "--source",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    report_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert (
        report_df.count()
        == spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).count()
    )
