import pyarrow.csv
import pyarrow.parquet

from rookery.plans.climate import jobs as climate
from rookery.plans.games import jobs as games
from rookery.plans.report import exploration, jobs
from rookery.sources.csv_files import list_superseded_exports
from rookery.sources.tables import Table
from tests.support.compare import assert_rows
from tests.support.stops import stopped_before_publishing
from tests.support.tables import append_rows


def test_interrupted_report_on_csv_inputs_resumes_from_cache(
    spark, run, data_root, data_dir, output_dir, tmp_path
):
    sample_dir = data_root / "sf0.001"
    data_dir.mkdir()
    for name in exploration.INPUTS:
        pyarrow.csv.write_csv(
            pyarrow.parquet.read_table(sample_dir / f"{name}.parquet"),
            data_dir / f"{name}.csv",
        )
    with stopped_before_publishing("favourite_win_rate"):
        run(jobs.exploration_report_run)

    report_outputs = jobs.exploration_report_run(
        spark, str(tmp_path / "inputs are gone"), output_dir
    ).collect()
    tables = {
        name: Table(spark, f"{output_dir}/report/{name}") for name, *_ in report_outputs
    }
    assert not list_superseded_exports(spark, tables.pop("games_clean").path)
    assert {table.manifest().version for table in tables.values()} == {1}
    for job in (
        games.favourite_win_rate,
        games.game_distribution_profile,
        climate.annual_anomaly_trend,
    ):
        assert_rows(tables[job.__name__].read(), job(spark, str(sample_dir)).collect())


def test_month_by_decade_anomaly_writes_wide_table_and_quarantines_malformed_months(
    spark, run, data_dir, output_dir
):
    readings = {
        "1949-01": 9.0,
        "1950-01": 1.0,
        "1959-01": 2.0,
        "2020-02": 3.0,
        "1986M01": 4.0,
    }
    rows = [
        {"station_id": 1, "source": "GISTEMP", "year": month, "mean": mean}
        for month, mean in readings.items()
    ]
    append_rows(data_dir, "temp_monthly", rows)
    assert run(climate.month_by_decade_anomaly).count() == 24
    wide_df = Table(spark, f"{output_dir}/month_by_decade_wide").read()
    assert wide_df.columns == ["month", "month_label", "1950", "2020"]
    assert_rows(
        wide_df.filter("month <= 2"), [(1, "Jan", 1.5, None), (2, "Feb", None, 3.0)]
    )
    quarantine_df = Table(spark, f"{output_dir}/temp_monthly_quarantine").read()
    assert_rows(quarantine_df.select("year", "reason"), [("1986M01", "month_format")])
