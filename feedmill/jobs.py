"""Registry of jobs that can be run by name."""

from feedmill.plans.feeds import archive, arrival, census, inferred, validation
from feedmill.plans.movies import (
    audience,
    biases,
    network,
    popularity,
    recommendations,
    similarity,
    stars,
    tables,
)
from feedmill.plans.orders import customers, export, items
from feedmill.plans.people import ages, updates
from feedmill.plans.snapshots import (
    drills,
    extracts,
    history,
    incremental,
    listing,
    loads,
)
from feedmill.plans.videos import chart, curated, prediction, tags, themes
from feedmill.plans.weather import climate, corrections, extremes, periods
from feedmill.plans.words import counts, sentences
from feedmill.streaming import curated as curated_stream
from feedmill.streaming import ratings, totals, videos, weather

JOBS = (
    # Orders
    customers.customer_spend_totals,
    customers.customer_spend_ranking,
    customers.top_items_per_customer,
    customers.largest_amounts_per_customer,
    customers.spend_by_age,
    items.item_amount_summary,
    items.approx_amount_quantiles,
    export.orders_sharded_export,
    # People
    ages.average_friends_by_age,
    ages.people_count_by_age,
    ages.friends_spread_by_age,
    ages.query_people,
    updates.people_json_load,
    updates.people_merge,
    # Words
    counts.word_count,
    counts.word_pair_counts,
    counts.approx_frequent_words,
    sentences.split_sentences,
    # Weather
    extremes.min_temperature_by_station,
    extremes.max_temperature_by_station,
    extremes.temperature_anomalies,
    periods.station_frost_spells,
    periods.station_reporting_gaps,
    climate.station_monthly_climate,
    climate.station_climate_clusters,
    corrections.weather_corrections_upsert,
    # Movies
    popularity.most_rated_movie,
    popularity.top_ten_movies_with_titles,
    popularity.movie_popularity_ranking,
    popularity.top_movies_per_age_group,
    stars.movie_rating_summary,
    stars.best_movies_per_genre,
    biases.movie_bias_adjusted_stars,
    biases.rating_prediction,
    network.movie_pagerank,
    similarity.similar_movies,
    recommendations.movie_recommendations,
    audience.approx_raters_per_movie,
    audience.approx_rolling_active_raters,
    tables.ratings_typed_table,
    tables.movie_title_upsert,
    # Videos
    curated.load_curated,
    curated.videos_curated_load,
    curated.video_records_curated_load,
    curated.mixed_types_to_struct,
    curated.drop_null_fields_nested,
    chart.video_view_gains,
    chart.top_videos_per_category_day,
    chart.channel_engagement,
    chart.video_time_to_trend,
    tags.video_tag_counts,
    tags.tag_clusters,
    tags.frequent_tag_sets,
    themes.top_title_words_per_category,
    themes.video_description_topics,
    prediction.video_category_prediction,
    prediction.video_likes_prediction,
    # Feeds
    archive.archive_deliveries,
    archive.transcode_feed,
    validation.feed_validation_report,
    arrival.feed_resent_lines,
    arrival.rating_lateness,
    census.json_schema_census,
    inferred.json_inferred_load,
    inferred.people_inferred_load,
    inferred.video_records_inferred_load,
    # Snapshots
    loads.snapshot_tables,
    loads.snapshot_database_table,
    loads.restore_version,
    loads.expire_versions,
    loads.reconcile_tables,
    extracts.snapshot_first_load,
    extracts.snapshot_refresh,
    extracts.snapshot_restore_and_expire,
    extracts.snapshot_in_each_format,
    extracts.snapshot_partitioned,
    incremental.incremental_table_load,
    incremental.accounts_incremental_load,
    history.snapshot_version_diff,
    history.snapshot_row_history,
    listing.snapshot_run_plan,
    listing.catalog_schema_drift,
    listing.catalog_copy_faults,
    drills.snapshot_restart_after_failure,
    drills.snapshot_run_properties,
    drills.snapshot_reconciliation,
    # Streams
    totals.stream_word_count,
    totals.stream_customer_spend,
    weather.stream_station_records,
    ratings.stream_distinct_ratings,
    ratings.stream_rating_sessions,
    ratings.stream_weekly_top_movies,
    videos.stream_video_latest_state,
    videos.videos_resumable_load,
    curated_stream.curated_resumable_load,
)
