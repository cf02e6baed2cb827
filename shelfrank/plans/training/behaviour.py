"""Models trained on implicit feedback (page views and clicks) rather than explicit ratings."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.catalog import image_url
from shelfrank.functions.conversions import parse_decimal
from shelfrank.functions.vectors import dot
from shelfrank.operators.als import AlsSettings, TrainingSet
from shelfrank.operators.catalog import key_by_product_num, deduplicate_catalog
from shelfrank.operators.dictionaries import attach_ids
from shelfrank.operators.joins import flag_known_key, skew_join
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.vector_search import ranked_rows, top_matches
from shelfrank.operators.visits import (
    attribute_views,
    build_attribution_events,
    get_route_requests,
)
from shelfrank.plans.inputs import read_model, read_served_recommendations
from shelfrank.sources.store import StoreAddress, Store, open_source, open_target
from shelfrank.staging import stage, stage_with_metrics

# Users are assigned to folds by hash. Fold 0 is held out from all reranker training.
_NUM_FOLDS = 5

# Number of pseudo-impressions used to smooth a product's click-through rate (CTR) towards the global CTR.
_PRIOR_IMPRESSIONS = 20


def implicit_feedback_recommendations(
    spark: SparkSession,
    source: StoreAddress,
    length: int = LIST_LENGTH,
    confidence: float = 20.0,
) -> DataFrame:
    """Recommend products using implicit ALS on product page views, which covers users who browse but don't rate."""
    store = open_source(spark, source)
    views = get_route_requests(
        store.read("site_requests"), "product", "user_num", "parent_asin"
    ).dropna()
    view_counts = (
        attach_ids(
            views, "parent_asin", store.read("products"), "parent_asin", "num_product"
        )
        .groupBy(F.col("user_num").alias("num_id"), "num_product")
        .agg(F.count("*").cast("double").alias("rating"))
    )
    model = TrainingSet(view_counts).fit(AlsSettings(confidence=confidence))
    return ranked_rows(
        top_matches(model.users, model.products, length), "num_id", "num_product"
    )


def hybrid_reranker(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Rerank each user's served recommendations by the probability of a click from the home page.

    A logistic regression predicts that probability (``score``) from the served order, the saved model, the
    catalog and other users' clicks. Writes ``reranked_recommendations``, and ``reranker_report`` with the
    mean reciprocal rank of held-out users' clicks before and after reranking. If the training data lacks
    either positive or negative examples, the served order is preserved.
    """
    target_store = open_target(spark, target)
    is_training = F.col("shown") & (F.col("fold") != 0)
    entries, metrics = stage_with_metrics(
        _build_labelled_entries(open_source(spark, source)),
        open_rate=F.avg(F.when(is_training, F.col("opened"))),
    )
    global_ctr = metrics["open_rate"] or 0.0
    if 0 < global_ctr < 1:
        scored = _with_click_probability(
            _with_features(entries, entries.filter(is_training), global_ctr),
            is_training,
        )
    else:
        scored = entries.withColumn("score", F.lit(global_ctr))
    rank = (
        F.row_number()
        .over(Window.partitionBy("num_id").orderBy(F.desc("score"), "slot"))
        .alias("rank")
    )
    reranked = target_store.replace(
        "reranked_recommendations",
        scored.select("num_id", rank, "num_product", "slot", "score"),
    )

    held_out_clicks = reranked.join(
        entries.filter("fold = 0 AND opened = 1"), ["num_id", "slot"], "left_semi"
    )
    report_exprs = [
        "count(*) AS opens",
        "avg(1 / slot) AS served_mrr",
        "avg(1 / rank) AS reranked_mrr",
    ]
    target_store.replace("reranker_report", held_out_clicks.selectExpr(*report_exprs))
    return reranked


def _build_labelled_entries(store: Store) -> DataFrame:
    """Return served entries with raw features, an impression flag (``shown``) and a click label (``opened``)."""
    requests = store.read("site_requests")
    products = store.read("products")
    served = read_served_recommendations(store).dropna(subset="num_product")
    clicks = attribute_views(
        stage(build_attribution_events(requests, served, products))
    )
    clicks = clicks.select(
        F.col("user_num").alias("num_id"), "slot", F.lit(1.0).alias("opened")
    ).distinct()
    viewers = requests.filter(F.col("route") == "index").selectExpr(
        "user_num AS num_id"
    )
    attributes = deduplicate_catalog(store.read("meta")).select(
        "parent_asin",
        "average_rating",
        "rating_number",
        parse_decimal(F.col("price")).alias("price"),
        image_url().isNotNull().alias("has_image"),
    )
    entries = read_model(store).predict(
        served.join(clicks, ["num_id", "slot"], "left"), keep_unknown=True
    )
    entries = skew_join(
        entries, key_by_product_num(attributes, products), "num_product", "left"
    )
    entries = flag_known_key(entries, viewers, "num_id", "shown").fillna(
        0.0, ["opened"]
    )
    return entries.withColumn("fold", F.pmod(F.xxhash64("num_id"), F.lit(_NUM_FOLDS)))


def _with_features(
    entries: DataFrame, examples: DataFrame, global_ctr: float
) -> DataFrame:
    """Add the ``features`` column. Product CTR is computed out-of-fold to avoid label leakage."""
    out_of_fold = (
        examples.groupBy("num_product", F.col("fold").alias("own_fold"))
        .agg(F.count("*").alias("showings"), F.sum("opened").alias("opens"))
        .withColumn(
            "fold",
            F.explode(F.sequence(F.lit(0), F.lit(_NUM_FOLDS - 1).cast("bigint"))),
        )
        .filter("fold != own_fold")
        .groupBy("num_product", "fold")
    )
    smoothed_ctr = (F.sum("opens") + _PRIOR_IMPRESSIONS * global_ctr) / (
        F.sum("showings") + _PRIOR_IMPRESSIONS
    )
    lifts = out_of_fold.agg(F.log(smoothed_ctr / global_ctr).alias("lift"))
    raw_features = [
        F.try_divide(F.lit(1), "slot"),
        F.col("rating"),
        F.col("prediction"),
        F.col("average_rating"),
        F.log1p("rating_number"),
        F.log1p("price"),
        F.col("has_image").cast("double"),
        F.col("lift"),
    ]
    features = F.concat(
        *[_impute_with_missing_indicator(feature) for feature in raw_features]
    )
    return skew_join(entries, lifts, ["num_product", "fold"], "left").withColumn(
        "features", features
    )


def _with_click_probability(entries: DataFrame, is_training: Column) -> DataFrame:
    examples = entries.filter(is_training).select(
        "opened", array_to_vector("features").alias("features")
    )
    model = LogisticRegression(
        labelCol="opened", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(examples)
    log_odds = dot("features", "weights", model.numFeatures) + model.intercept
    with_weights = entries.withColumn(
        "weights", F.lit(model.coefficients.toArray().tolist())
    )
    return with_weights.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _impute_with_missing_indicator(feature: Column) -> Column:
    """Encode a finite value as [value, 0], and a null or non-finite value as [0, 1]."""
    return F.when(
        F.abs(feature) < float("inf"), F.array(feature, F.lit(0.0))
    ).otherwise(F.lit([0.0, 1.0]))
