"""Registry of all jobs and reports, keyed by name."""

from shelfrank.plans.catalog.quality import detail_key_census, recompute_product_ratings
from shelfrank.plans.catalog.records import (
    catalog_as_text,
    export_catalog_documents,
    product_pages,
)
from shelfrank.plans.catalog.top_lists import (
    refresh_top_products,
    top_products_feed,
    top_products_per_category,
)
from shelfrank.plans.ids.accounts import check_logins, register_signups
from shelfrank.plans.ids.dictionaries import (
    build_id_dictionaries,
    dictionary_drift_audit,
    extend_product_dictionary,
    refresh_id_stats,
)
from shelfrank.plans.ingest.catalog import load_catalog, merge_catalog_delivery
from shelfrank.plans.ingest.dictionaries import load_id_dictionaries
from shelfrank.plans.ingest.reviews import (
    append_new_reviews,
    load_reviews,
    merge_submitted_ratings,
)
from shelfrank.plans.lists.from_likes import (
    explain_recommendations,
    neighbour_based_recommendations,
)
from shelfrank.plans.lists.quality import (
    recommendation_exposure,
    served_list_integrity,
    served_ranking_metrics,
)
from shelfrank.plans.lists.renewal import (
    recommendation_churn,
    refresh_active_user_lists,
    refresh_served_lists,
)
from shelfrank.plans.publishing.cycle import (
    copy_tables,
    full_refresh_cycle,
    sync_document_store,
)
from shelfrank.plans.publishing.enrichment import enrich_recommendations
from shelfrank.plans.ratings.audiences import (
    approx_category_audience,
    approx_most_reviewed,
    approx_shared_audience_pairs,
    co_rated_products,
)
from shelfrank.plans.ratings.losses import review_reject_audit, variant_key_loss
from shelfrank.plans.ratings.matrix import (
    rating_graph_components,
    rating_matrix_profile,
    rating_triples,
    train_test_split,
)
from shelfrank.plans.scoring.predictions import (
    approx_error_quantiles,
    batch_score_review_files,
    refresh_predictions,
    saved_model_rmse,
)
from shelfrank.plans.scoring.recommendations import (
    approx_user_recommendations,
    recommend_from_saved_model,
    recommend_unrated_products,
    top_users_per_product,
)
from shelfrank.plans.scoring.similarity import (
    approx_similar_products,
    product_taste_clusters,
    refresh_similar_products,
)
from shelfrank.plans.site.feeds import (
    home_feed_with_fallback,
    similar_products_feed,
    user_feed,
)
from shelfrank.plans.site.navigation import carousel_click_depth, carousel_page_rank
from shelfrank.plans.site.requests import (
    lookup_requested_products,
    personalise_similar_products,
    resolve_product_requests,
)
from shelfrank.plans.training.baseline import rating_bias_baseline
from shelfrank.plans.training.behaviour import (
    hybrid_reranker,
    implicit_feedback_recommendations,
)
from shelfrank.plans.training.evaluation import (
    als_grid_search,
    als_holdout_predictions,
    als_time_backtest,
)
from shelfrank.plans.training.refresh import (
    als_fit_factors,
    refresh_user_recommendations,
    retrain_similar_products,
)
from shelfrank.plans.training.updates import (
    cold_product_vectors,
    fold_in_new_users,
    warm_start_factors,
)
from shelfrank.streaming.attribution import stream_recommendation_clicks
from shelfrank.streaming.ingest import (
    stream_extend_user_dictionary,
    stream_latest_ratings,
    stream_load_reviews,
)
from shelfrank.streaming.learning import (
    stream_online_factors,
    stream_user_recommendations,
)
from shelfrank.streaming.popularity import stream_top_products, stream_trending_products
from shelfrank.streaming.scoring import stream_model_error, stream_score_reviews

JOBS = {
    job.__name__: job
    for job in (
        detail_key_census,
        recompute_product_ratings,
        product_pages,
        catalog_as_text,
        export_catalog_documents,
        refresh_top_products,
        top_products_feed,
        top_products_per_category,
        check_logins,
        register_signups,
        build_id_dictionaries,
        extend_product_dictionary,
        refresh_id_stats,
        dictionary_drift_audit,
        load_catalog,
        merge_catalog_delivery,
        load_id_dictionaries,
        load_reviews,
        append_new_reviews,
        merge_submitted_ratings,
        explain_recommendations,
        neighbour_based_recommendations,
        served_list_integrity,
        served_ranking_metrics,
        recommendation_exposure,
        refresh_served_lists,
        refresh_active_user_lists,
        recommendation_churn,
        full_refresh_cycle,
        copy_tables,
        sync_document_store,
        enrich_recommendations,
        co_rated_products,
        approx_shared_audience_pairs,
        approx_category_audience,
        approx_most_reviewed,
        review_reject_audit,
        variant_key_loss,
        rating_triples,
        train_test_split,
        rating_matrix_profile,
        rating_graph_components,
        batch_score_review_files,
        refresh_predictions,
        saved_model_rmse,
        approx_error_quantiles,
        recommend_from_saved_model,
        recommend_unrated_products,
        top_users_per_product,
        approx_user_recommendations,
        refresh_similar_products,
        approx_similar_products,
        product_taste_clusters,
        user_feed,
        similar_products_feed,
        home_feed_with_fallback,
        carousel_click_depth,
        carousel_page_rank,
        resolve_product_requests,
        lookup_requested_products,
        personalise_similar_products,
        rating_bias_baseline,
        implicit_feedback_recommendations,
        hybrid_reranker,
        als_grid_search,
        als_holdout_predictions,
        als_time_backtest,
        refresh_user_recommendations,
        als_fit_factors,
        retrain_similar_products,
        fold_in_new_users,
        warm_start_factors,
        cold_product_vectors,
        stream_recommendation_clicks,
        stream_load_reviews,
        stream_latest_ratings,
        stream_extend_user_dictionary,
        stream_user_recommendations,
        stream_online_factors,
        stream_top_products,
        stream_trending_products,
        stream_score_reviews,
        stream_model_error,
    )
}
