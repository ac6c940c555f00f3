from forecourt import jobs
from forecourt.cli import main
from forecourt.sources.tsv import read_tsv


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == jobs.__all__


def test_export_with_options(spark, small_dir, tmp_path):
    options = [
        "--combine",
        "--no-geocode",
        "--brands-name",
        "logos.tsv",
        "--tokens",
        "24.",
        "25.",
    ]
    main(["export", small_dir, str(tmp_path), *options])
    output_names = {path.name for path in tmp_path.glob("*.?sv")}
    assert output_names == {
        "fuel_price.csv",
        "station_detail.csv",
        "logos.tsv",
        "all.csv",
    }
    assert not (tmp_path / "address_lookups").exists()


def test_run_writes_or_prints_result(spark, small_dir, tmp_path, capsys):
    main(["run", "validation_report", small_dir, str(tmp_path), "--format", "tsv"])
    assert read_tsv(spark, f"{tmp_path}/result").count() == 10
    assert (tmp_path / "failed_reports").is_dir()
    main(["run", "registered_brands", small_dir])
    assert "brand|" in capsys.readouterr().out
