import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from shelfrank.paths import SharedPath
from shelfrank.plans.inputs import read_model
from shelfrank.sources import versioned
from shelfrank.sources.store import Store
from shelfrank.staging import (
    RollingStage,
    ensure_checkpoint_folder,
    stage,
    staging_scope,
)
from tests.support import Stopped, assert_tables_equal, rows, write_table

RECOMMENDATIONS_SCHEMA = "num_id BIGINT, slot INT, num_product BIGINT, rating DOUBLE"


def make_recommendations_df(spark, *entries):
    return spark.createDataFrame(
        [(*entry, None) for entry in entries], RECOMMENDATIONS_SCHEMA
    )


def read_stored_recommendations(table) -> list[tuple]:
    return rows(table.read(), "num_id", "slot", "num_product")


@pytest.mark.parametrize("prefix", ["", "parquet:", "json:"])
@pytest.mark.parametrize("name", ["meta", "reviews"])
def test_replace_overwrites_table_and_round_trips(spark, odd, tmp_path, prefix, name):
    original_df = Store(spark, odd).read(name)
    store = Store(spark, f"{prefix}{tmp_path}")
    store.replace(name, original_df.union(original_df))
    store.replace(name, original_df)
    assert_tables_equal(store.read(name), original_df)


def test_csv_preserves_keys_but_reads_empty_string_as_null(spark, odd, tmp_path):
    users_df = Store(spark, odd).read("users")
    assert_tables_equal(
        Store(spark, f"csv:{tmp_path}").replace("users", users_df),
        users_df.replace("", None),
    )


def test_unversioned_table_rejects_self_overwrite(spark, odd, tmp_path):
    store = Store(spark, f"parquet:{tmp_path}/a shop")
    count = store.replace("users", Store(spark, odd).read("users")).count()
    with pytest.raises(ValueError, match="read from it"):
        store.replace("users", store.read("users").limit(1))
    assert store.read("users").count() == count


def test_failed_computation_leaves_unversioned_table_unchanged(spark, tmp_path):
    store = Store(spark, f"json:{tmp_path}")
    store.replace("stats", spark.sql("SELECT 7L AS user_max"))
    with pytest.raises(Exception, match="out of luck"):
        store.replace(
            "stats",
            spark.range(1).selectExpr(
                "if(id = 0, raise_error('out of luck'), id) AS user_max"
            ),
        )
    assert rows(store.read("stats")) == [(7,)]


def test_readers_see_previous_version_until_write_commits(spark, tmp_path, stop):
    table = Store(spark, tmp_path).versioned("served_recommendations")
    table.replace(make_recommendations_df(spark, (1, 1, 10)))
    with stop(after_markers=0), pytest.raises(Stopped):
        table.replace(make_recommendations_df(spark, (2, 1, 20)))
    assert read_stored_recommendations(table) == [(1, 1, 10)]


def test_upsert_replaces_all_rows_per_key_and_preserves_source_files(spark, tmp_path):
    write_table(
        tmp_path, "served_recommendations", [(1, 1, 10), (1, 2, 11), (2, 1, 20)]
    )
    table = Store(spark, tmp_path).versioned("served_recommendations")
    table.upsert(make_recommendations_df(spark, (1, 1, 12), (3, 1, 30), (3, 2, 31)))
    table.upsert(make_recommendations_df(spark, (3, 1, 32)))
    assert read_stored_recommendations(table) == [(1, 1, 12), (2, 1, 20), (3, 1, 32)]
    assert (
        Store(spark, f"parquet:{tmp_path}").read("served_recommendations").count() == 3
    )


def test_write_based_on_stale_read_is_rejected(spark, tmp_path):
    writer, other_writer = (Store(spark, tmp_path).versioned("log") for _ in range(2))
    writer.append(spark.range(1))
    next_row_df = writer.read().selectExpr("max(id) + 1 AS id")
    other_writer.append(spark.range(1, 2))
    with pytest.raises(RuntimeError, match="another job changed"):
        writer.append(next_row_df)
    assert rows(writer.read()) == [(0,), (1,)]


def test_only_one_of_two_concurrent_commits_succeeds(spark, tmp_path, monkeypatch):
    writer, other_writer = (Store(spark, tmp_path).versioned("log") for _ in range(2))
    original_mark = SharedPath.mark

    def mark_after_concurrent_append(path: SharedPath) -> None:
        monkeypatch.undo()
        with pytest.raises(RuntimeError, match="another job changed"):
            other_writer.append(spark.range(1, 2))
        original_mark(path)

    monkeypatch.setattr(SharedPath, "mark", mark_after_concurrent_append)
    writer.append(spark.range(1))
    assert rows(writer.read()) == [(0,)]


def test_stale_commit_lock_expires(spark, tmp_path):
    lock_file = tmp_path / "log" / "_claims" / "1-0"
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (1, 1))
    assert rows(Store(spark, tmp_path).versioned("log").append(spark.range(1))) == [
        (0,)
    ]


def test_labelled_append_is_idempotent(spark, tmp_path):
    for _ in range(2):
        Store(spark, tmp_path).versioned("log").append(
            spark.range(3), label="my-stream_0"
        )
    assert Store(spark, tmp_path).read("log").count() == 3


@pytest.mark.parametrize(
    ("stored_users", "base_is_rewritten"), [(20_000, False), (3, True)]
)
def test_upserts_are_compacted_and_writer_deletes_only_its_own_versions(
    spark, tmp_path, monkeypatch, stored_users, base_is_rewritten
):
    monkeypatch.setattr(versioned, "MAX_LIVE_CHANGES", 3)
    store = Store(spark, tmp_path)
    base_df = spark.range(stored_users).selectExpr(
        "id AS num_id", "1 AS slot", "id AS num_product", "0d AS rating"
    )
    store.replace("served_recommendations", base_df.coalesce(1))
    [base_version] = (tmp_path / "served_recommendations").glob("0*")

    table = store.versioned("served_recommendations")
    expected = {user: user for user in range(stored_users)}
    for step in range(6):
        table.upsert(make_recommendations_df(spark, (step % 4, 1, -step)))
        expected[step % 4] = -step
    assert read_stored_recommendations(table) == [
        (user, 1, product) for user, product in sorted(expected.items())
    ]
    version_folders = list((tmp_path / "served_recommendations").glob("0*"))
    assert base_version in version_folders and len(version_folders) <= 7
    assert (str(base_version) in table.superseded()) == base_is_rewritten


def test_compacted_appends_preserve_all_rows_and_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LIVE_CHANGES", 2)
    write_table(tmp_path, "users", [("delivered", 0)])
    store = Store(spark, tmp_path)
    store.versioned("users").append(
        spark.sql("SELECT 'signed up' AS user_id, 1L AS num, 77L AS request_id")
    )
    for num in (2, 3, 4):
        store.versioned("users").append(
            spark.sql(f"SELECT 'seen' AS user_id, {num}L AS num")
        )
    entries = rows(
        store.table("users", "request_id BIGINT").read(), "num", "request_id"
    )
    assert entries == [(0, None), (1, 77), (2, None), (3, None), (4, None)]


def test_unversioned_store_rejects_versioned_access(spark, tmp_path):
    with pytest.raises(ValueError, match="without a format prefix"):
        Store(spark, f"json:{tmp_path}").versioned("users")


def test_schema_check_reports_all_errors_and_accepts_narrower_id_types(spark):
    tables = {
        "users": spark.sql("SELECT 'ann' AS user_id, 1 AS num"),
        "products": spark.sql("SELECT '1' AS num"),
    }
    store = Store(spark, tables=tables)
    store.check("users")
    with pytest.raises(
        ValueError, match="parent_asin is missing.*num is string.*meta is missing"
    ):
        store.check("users", "products", "meta")


def test_model_override_takes_precedence_over_source_factors(spark, odd, tmp_path):
    Store(spark, tmp_path).replace(
        "model",
        spark.sql("SELECT 'product' AS entity, 5L AS id, array(1f) AS features"),
    )
    model = read_model(Store(spark, odd, {"model": f"versioned:{tmp_path}/model"}))
    assert rows(model.products) == [(5, [1.0])]


def test_loaded_spark_ml_model_matches_original_predictions(spark, tmp_path):
    ratings_df = spark.range(60).selectExpr(
        "id % 7 AS num_id", "id % 5 AS num_product", "id % 4 + 1d AS rating"
    )
    als_model = ALS(rank=3, maxIter=2, userCol="num_id", itemCol="num_product").fit(
        ratings_df
    )
    als_model.save(str(tmp_path / "model"))
    model = read_model(Store(spark, tables={"model": f"mllib:{tmp_path}/model"}))
    expected = rows(als_model.transform(ratings_df))
    assert rows(model.predict(ratings_df)) == [
        pytest.approx(row, abs=1e-5) for row in expected
    ]


def test_collections_resolve_from_uri_options_or_session_default(spark, tmp_path):
    """Use a fake connector that echoes the options it receives. All URIs are placeholders."""
    report_path = tmp_path / "written.json"

    class FakeReader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield json.dumps(self.options), 0

    class FakeWriter(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.seen = dict(options) | {"overwrite": overwrite}

        def write(self, iterator):
            report_path.write_text(
                json.dumps(self.seen | {"rows": len(list(iterator))})
            )
            return WriterCommitMessage()

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            return FakeReader(self.options)

        def writer(self, schema, overwrite):
            return FakeWriter(self.options, overwrite)

    spark.dataSource.register(FakeMongoDataSource)

    def get_read_options(store: Store) -> dict:
        return json.loads(store.read("users").first().user_id)

    uri = "mongodb://db.example/shop"
    assert get_read_options(Store(spark, uri)) == {
        "connection.uri": uri,
        "collection": "users",
    }
    assert get_read_options(Store(spark, tables={"users": f"{uri}.people"})) == {
        "connection.uri": f"{uri}.people"
    }
    options_store = Store(spark, "mongodb:", options={"database": "shop"})
    assert get_read_options(options_store) == {
        "database": "shop",
        "collection": "users",
    }
    options_store.replace("stats", spark.range(0, 2, 1, 1))
    assert json.loads(report_path.read_text()) == {
        "database": "shop",
        "collection": "stats",
        "overwrite": True,
        "rows": 2,
    }


def test_stage_writes_to_session_checkpoint_folder(spark):
    folder = (
        ensure_checkpoint_folder(spark).qualified().removeprefix("file:").lstrip("/")
    )
    assert all(folder in uri for uri in stage(spark.range(3)).inputFiles())


def test_rolling_stage_keeps_only_latest_state(spark):
    state = RollingStage(spark)
    first_df = state.advance(spark.range(0, 3, 1, 1))
    assert rows(state.advance(first_df.selectExpr("id + 1"))) == [(1,), (2,), (3,)]
    assert not Path(first_df.inputFiles()[0].removeprefix("file://")).exists()


def test_staging_scope_deletes_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_files = stage(outer_df).inputFiles()
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in scoped_files)
    assert outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_aliased_table_is_deduplicated_by_key(spark, tmp_path):
    for rating in (2, 5):
        rating_df = spark.sql(
            f"SELECT 'ann' AS user_id, 'A' AS parent_asin, {rating}d AS rating"
        )
        Store(spark, tmp_path).versioned("current_ratings").upsert(rating_df)
    source = Store(spark, tables={"reviews": f"versioned:{tmp_path}/current_ratings"})
    assert rows(source.read("reviews"), "user_id", "rating") == [("ann", 5.0)]
