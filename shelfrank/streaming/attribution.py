"""Attribute product views to the home page recommendations that led to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_join
from shelfrank.operators.visits import attribute_views, build_attribution_events
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.staging import stage
from shelfrank.streaming.runner import run_stream


def stream_recommendation_clicks(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert views of recommended products within 30 minutes of a home page visit into ``recommendation_clicks``.

    Requests can arrive out of order and arbitrarily late, so both types are stored in ``home_visits`` rather
    than in streaming join state. Each batch recomputes attribution only for views close in time to its requests.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    events_table = target_store.versioned("home_visits")
    clicks_table = target_store.versioned("recommendation_clicks")

    def attribute_batch(batch: DataFrame, label: str) -> None:
        new_events = events_table.append(
            build_attribution_events(
                batch,
                source_store.read("served_recommendations"),
                source_store.read("products"),
            ),
            label,
        )
        min_period, max_period = new_events.agg(
            F.min("period") - 1, F.max("period") + 1
        ).first()
        history = events_table.read().filter(
            F.col("period").between(min_period, max_period)
        )
        product_views = _filter_visits_by_period_offset(
            history.filter("slot IS NOT NULL"), new_events, steps=(0, 1)
        )
        home_visits = _filter_visits_by_period_offset(
            history.filter("slot IS NULL"), new_events, steps=(-1, 0, 1)
        )
        clicks_table.upsert(
            attribute_views(stage(home_visits.union(product_views))), label
        )

    requests = source_store.stream("site_requests", files_per_batch).filter(
        F.col("route").isin("index", "product")
    )
    run_stream(
        requests.dropna(subset="user_num"),
        "recommendation_clicks",
        target_store,
        attribute_batch,
        poll_seconds,
    )
    return clicks_table.read()


def _filter_visits_by_period_offset(
    visits: DataFrame, new_events: DataFrame, steps: tuple[int, ...]
) -> DataFrame:
    """Return visits whose period is offset by one of ``steps`` from a new event for the same user."""
    periods = F.explode(F.array(*[F.col("period") + offset for offset in steps]))
    affected_keys = new_events.select("user_num", periods.alias("period")).distinct()
    return skew_join(visits, affected_keys, affected_keys.columns, "left_semi")
