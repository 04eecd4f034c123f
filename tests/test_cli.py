from tarnwell.cli import main


def test_builds_searches_exports_and_deletes_features(
    spark, data_dir, tmp_path, capsys
):
    def run_cli(*args):
        assert (
            main([*args, "--lake", str(tmp_path / "lake"), "--environment", "rc"]) == 0
        )
        return capsys.readouterr().out

    job_args = [
        "run",
        "snapshot_feature_job",
        "--data",
        data_dir(0.001),
        "--entity",
        "merchant",
    ]
    assert "payments_7d" in run_cli(
        *job_args, "--windows", "7d", "--as-of", "2021-12-01"
    )

    search_output = run_cli("search", "--tags", "money")
    assert "spend_7d" in search_output and "payments_7d" not in search_output

    config_json = '{"columns": {"spend_7d": "takings"}, "sink": "csv"}'
    export_args = [
        "export",
        "--entity",
        "merchant",
        "--document",
        config_json,
        "--to",
        str(tmp_path / "out"),
    ]
    assert "takings" in run_cli(*export_args)

    delete_output = run_cli(
        "delete", "--entity", "merchant", "--templates", "spend_{time_window}"
    )
    assert "payments_7d" in delete_output and "spend_7d" not in delete_output


def test_invalid_setting_prints_error_and_exits_nonzero(spark, data_dir, capsys):
    assert (
        main(
            ["run", "windowed_aggregates", "--data", data_dir(0.001), "--windows", "2w"]
        )
        == 1
    )
    assert "error: a window is a positive number of days" in capsys.readouterr().err
