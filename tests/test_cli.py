import pytest

from shelfrank.cli import build_parser, run
from shelfrank.jobs import JOBS
from shelfrank.sources.store import Store
from tests.support import assert_tables_equal, rows, run_reference_sql


def run_cli(spark, command: str) -> None:
    run(spark, build_parser().parse_args(command.split()))


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_job_accepts_table_target_and_job_specific_arguments(spark, shop, tmp_path):
    run_cli(
        spark,
        f"refresh_top_products --table meta={shop}/meta.parquet --target json:{tmp_path} --length 3",
    )
    assert (
        rows(Store(spark, f"json:{tmp_path}").read("top_products"))
        == rows(run_reference_sql(shop, "refresh_top_products"))[:3]
    )


def test_report_is_written_under_job_name_or_printed_without_target(
    spark, shop, tmp_path, capsys
):
    run_cli(spark, f"check_logins --source {shop} --target {tmp_path}")
    assert_tables_equal(
        Store(spark, tmp_path).read("check_logins"),
        run_reference_sql(shop, "check_logins"),
    )
    run_cli(spark, f"check_logins --source {shop}")
    assert "request_id" in capsys.readouterr().out


def test_writer_options_apply_to_default_export_format(spark, shop, tmp_path):
    run_cli(
        spark,
        f"export_catalog_documents --source {shop} --target {tmp_path} --option compression=gzip",
    )
    assert list(tmp_path.glob("meta.json/part-*.json.gz"))


def test_pipeline_runs_end_to_end_from_raw_exports_to_user_feed(
    spark, small_shop, tmp_path
):
    for job in ("load_reviews", "load_catalog", "load_id_dictionaries"):
        run_cli(spark, f"{job} --source {small_shop} --target {tmp_path}")
    for job in ("extend_product_dictionary", "full_refresh_cycle"):
        run_cli(spark, f"{job} --source {tmp_path} --target {tmp_path}")
    run_cli(
        spark, f"refresh_served_lists --source release:{tmp_path} --target {tmp_path}"
    )
    run_cli(spark, f"user_feed --source {tmp_path} --target {tmp_path}")

    recs_by_user = dict(
        rows(
            Store(spark, f"release:{tmp_path}").read("user_recommendations"),
            "num_id",
            "recommendations",
        )
    )
    feed = rows(
        Store(spark, tmp_path).read("user_feed"), "num_id", "slot", "num_product"
    )
    assert feed and all(
        recs_by_user[user][slot - 1]["num_product"] == product
        for user, slot, product in feed
    )
