from tests.support import assert_same_rows
from tillstone.cli import JOBS, STREAMS, main
from tillstone.plans.report import REPORT_NAME
from tillstone.registry import get_named_queries
from tillstone.sources.catalog import Schema


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries()) and all(
        descriptions.values()
    )


def test_query_writes_result_for_as_of_date(spark, awkward_folder, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "activity_status",
            "--tables",
            awkward_folder,
            "--as-of",
            "2030-01-01",
            "--output",
            output,
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(output).select("activity_status", "pct"),
        [("4-Churning (90+ days)", 100.0)],
    )


def test_all_jobs_streams_and_the_report_can_share_one_schema(
    spark, awkward_folder, tmp_path
):
    common_args = [
        "--tables",
        awkward_folder,
        "--schema",
        "everything",
        "--location",
        str(tmp_path),
    ]
    common_args += ["--conf", "spark.tillstone.model.name=stand-in"]
    for command in (
        *(["job", name] for name in JOBS),
        *(["stream", name] for name in STREAMS),
    ):
        main([*command, *common_args], spark)
    refreshed_members = spark.table("everything.customer_golden_view").collect()
    main(["report", "--skip-load", *common_args], spark)

    assert_same_rows(spark.table("everything.customer_golden_view"), refreshed_members)
    tables = Schema(spark, "everything").tables()
    assert {
        "deep_dive_top_customers",
        "sales_upload_quarantine",
        "finished_answers",
        "exec_summary",
    } < set(tables)
    assert {REPORT_NAME, "pages", "customer_golden_view.csv"} < {
        file.name for file in (tmp_path / "files").iterdir()
    }
