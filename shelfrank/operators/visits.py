"""Filter site requests and attribute product views to home page recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.times import period_number, interval_seconds
from shelfrank.functions.validity import has_key
from shelfrank.operators.dictionaries import select_product_keys
from shelfrank.operators.joins import skew_join

ATTRIBUTION_WINDOW_SECONDS = 30 * 60


def get_route_requests(requests: DataFrame, route: str, *columns: str) -> DataFrame:
    """Return the requests for a route, deduplicating repeated deliveries."""
    return (
        requests.filter(F.col("route") == route)
        .select("request_id", *columns)
        .distinct()
    )


def build_attribution_events(
    requests: DataFrame, recommendations: DataFrame, products: DataFrame
) -> DataFrame:
    """Union users' home page requests (null ``slot``) with their views of products recommended to them.

    ``period`` is the index of the 30-minute bucket that contains the request.
    """
    product_slots = (
        skew_join(
            recommendations,
            select_product_keys(products).filter(has_key("parent_asin")),
            "num_product",
        )
        .groupBy(F.col("num_id").alias("user_num"), "parent_asin")
        .agg(F.min("slot").alias("slot"))
    )
    signed_in_requests = requests.filter(F.col("user_num").isNotNull())
    home_requests = get_route_requests(
        signed_in_requests, "index", "user_num", "requested_at"
    )
    views = get_route_requests(
        signed_in_requests, "product", "user_num", "requested_at", "parent_asin"
    )
    events = skew_join(views, product_slots, ["user_num", "parent_asin"]).unionByName(
        home_requests, allowMissingColumns=True
    )
    return events.withColumn(
        "period", period_number(F.col("requested_at"), ATTRIBUTION_WINDOW_SECONDS)
    )


def attribute_views(events: DataFrame) -> DataFrame:
    """Attribute each view of a recommended product to the user's latest home page request in the prior 30 minutes.

    Each home request is replicated into the next period. A window partition therefore sorts at most one hour of
    a user's distinct request timestamps, and views are never joined to every earlier request.
    """
    period = F.col("period")
    home_requests = (
        events.filter(F.col("slot").isNull())
        .groupBy("user_num", "requested_at", "period")
        .agg(
            F.struct("requested_at", F.max("request_id").alias("request_id")).alias(
                "home"
            )
        )
        .withColumn("period", F.explode(F.array(period, period + 1)))
    )
    views = events.filter(F.col("slot").isNotNull()).distinct()
    view_times = views.select("user_num", "requested_at", "period").distinct()
    running_window = (
        Window.partitionBy("user_num", "period")
        .orderBy("requested_at", F.col("home").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    attributed_times = (
        home_requests.unionByName(view_times, allowMissingColumns=True)
        .withColumn("latest", F.last("home", ignorenulls=True).over(running_window))
        .filter(F.col("home").isNull())
        .filter(
            F.col("requested_at")
            <= F.col("latest.requested_at")
            + interval_seconds(ATTRIBUTION_WINDOW_SECONDS)
        )
        .select(
            "user_num",
            "requested_at",
            F.col("latest.request_id").alias("home_request_id"),
        )
    )
    attributed_views = skew_join(views, attributed_times, ["user_num", "requested_at"])
    return attributed_views.select(
        "request_id", "user_num", "parent_asin", "slot", "home_request_id"
    )
