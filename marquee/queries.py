"""The query catalogue: each function reads the stored tables under ``root`` and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` is the folder (or URI) holding the
``<table>.parquet`` datasets. Results are DataFrames; many queries write
intermediate tables to the shared checkpoint folder as soon as they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import audience, drilldown, incremental, jobs, prediction, quality, reports, star, timeline, views
from .plans import snapshot as snap
from .plans.snapshot import current_films, star_films
from .schemas import HISTORY_TRACKED_COLUMNS, MOVIE_COLUMNS
from .session import reliable_checkpoint, scratch_path
from .sources.tables import (
    read_catalog,
    read_certificates,
    read_feed,
    read_landing_files,
    read_versions,
)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_films(read_feed(spark, root))


def _star(spark: SparkSession, root: str) -> DataFrame:
    return star_films(_current(spark, root))


# ---- current state and staging -----------------------------------------------------------


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per film: its latest delivered version, with the file and line it came from."""
    return snap.current_snapshot(read_feed(spark, root))


def stage_movies(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the movie staging table (current films, missing metascore and gross as 0); returns it as stored."""
    return _warehouse(spark).publish("stg_movies", star.stage_movies(_current(spark, root)))


def fact_staging(spark: SparkSession, root: str) -> DataFrame:
    """The fact staging table: natural keys and measures per current film."""
    return star.fact_staging(_current(spark, root))


def staged_genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Film-genre token occurrences for the staging bridge, repeats kept."""
    return star.staged_pairs(_current(spark, root), "genre", "genre_name")


def staged_actor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Film-actor token occurrences for the staging bridge, repeats kept."""
    return star.staged_pairs(_current(spark, root), "stars", "actor_name")


# ---- dimensions, fact and bridges ------------------------------------------------------------


def dim_movies(spark: SparkSession, root: str) -> DataFrame:
    """The film dimension, keyed 1..N by ascending movie_id."""
    return star.dim_movies(star.keyed_films(_current(spark, root).select(*MOVIE_COLUMNS)))


def dim_directors(spark: SparkSession, root: str) -> DataFrame:
    """The director dimension, keyed by first appearance and stamped with the run time."""
    return star.dim_directors(_current(spark, root)).withColumn("created_at", star.run_timestamp(None))


def dim_genres(spark: SparkSession, root: str) -> DataFrame:
    """The genre dimension, keyed by first appearance."""
    return star.dim_tokens(_current(spark, root), "genre")


def dim_actors(spark: SparkSession, root: str) -> DataFrame:
    """The actor dimension, keyed by first appearance."""
    return star.dim_tokens(_current(spark, root), "stars")


def fact_movie_performance(spark: SparkSession, root: str) -> DataFrame:
    """The performance fact with resolved film and director keys, stamped with the run time."""
    current = reliable_checkpoint(_current(spark, root).select("movie_id", "director", "votes", "gross_millions"))
    fact = star.fact_movie_performance(star.keyed_films(current), star.dim_directors(current))
    return fact.withColumn("created_at", star.run_timestamp(None))


def bridge_movie_genre(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (movie_key, genre_key) pairs."""
    current = reliable_checkpoint(_current(spark, root).select("movie_id", "genre"))
    return star.bridge(star.keyed_films(current), star.dim_tokens(current, "genre"), "genre")


def bridge_movie_actor(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (movie_key, actor_key) pairs."""
    current = reliable_checkpoint(_current(spark, root).select("movie_id", "stars"))
    return star.bridge(star.keyed_films(current), star.dim_tokens(current, "stars"), "stars")


# ---- aggregate views -------------------------------------------------------------------------


def agg_director_stats(spark: SparkSession, root: str) -> DataFrame:
    """Standard measures per director, best-rated first."""
    return views.director_stats(_star(spark, root))


def agg_genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Standard measures and mean runtime per genre, most films first."""
    return views.genre_stats(views.film_genres(_star(spark, root)))


def agg_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Standard measures per release year."""
    return views.year_stats(_star(spark, root))


def agg_decade_stats(spark: SparkSession, root: str) -> DataFrame:
    """Standard measures per decade."""
    return views.decade_stats(_star(spark, root))


def load_summary_wide(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the seven core tables, side by side in one row."""
    return star.summary_counts(_current(spark, root))


# ---- reports -----------------------------------------------------------------------------------


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Films over ten rating bins of width one, empty bins included."""
    return reports.rating_histogram(_star(spark, root))


def votes_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    """Film counts on a grid of rating bin and vote magnitude."""
    return reports.votes_vs_rating(_star(spark, root))


def search_movies(spark: SparkSession, root: str) -> DataFrame:
    """Films whose title contains 'an', with a cast member containing 'ra' and a genre containing 'dr'."""
    return reports.search_movies(_star(spark, root), title="an", actor="ra", genre="dr")


def movie_details(spark: SparkSession, root: str) -> DataFrame:
    """One detail card per film."""
    return reports.movie_details(_star(spark, root))


def related_movies(spark: SparkSession, root: str) -> DataFrame:
    """Ten related films for each of the five most-voted films."""
    return reports.related_movies(_star(spark, root), k=10, n_seeds=5)


def actor_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's films in release order."""
    return reports.actor_filmography(_star(spark, root))


def actor_collaborations(spark: SparkSession, root: str) -> DataFrame:
    """Weighted collaboration edges between actors."""
    return reports.actor_collaborations(_star(spark, root))


def actor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Standard measures per actor."""
    return reports.actor_stats(_star(spark, root))


def filter_by_actors(spark: SparkSession, root: str) -> DataFrame:
    """Films with any, or all, of the two actors with the most films."""
    return reports.filter_by_actors(_star(spark, root), top_n=2)


def certificate_stats(spark: SparkSession, root: str) -> DataFrame:
    """Films, share and mean gross per certificate."""
    return reports.certificate_stats(_star(spark, root))


def movie_vs_genre(spark: SparkSession, root: str) -> DataFrame:
    """Each film's rating against the mean rating of each of its genres."""
    return reports.movie_vs_genre(_star(spark, root))


def percentile_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of every film by rating."""
    return reports.percentile_rankings(_star(spark, root))


def director_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top directors by revenue, number of films and mean rating."""
    return reports.director_leaderboard(_star(spark, root))


def top_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-grossing and the ten most-voted films."""
    return reports.top_movies(_star(spark, root))


def top_per_decade(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-grossing films of each decade."""
    return reports.top_per_decade(_star(spark, root))


def genre_decade_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Films per genre and decade."""
    return reports.genre_decade_heatmap(_star(spark, root))


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Standard measures per genre and release year."""
    return reports.genre_trends(_star(spark, root))


def yearly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Gross per year and its change from the previous year present."""
    return reports.yearly_revenue(_star(spark, root))


def director_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Yearly output and running film count per director."""
    return reports.director_timeline(_star(spark, root))


def compare_directors_and_genres(spark: SparkSession, root: str) -> DataFrame:
    """The two directors, and the two genres, with the most films side by side on each measure."""
    return reports.compare_members(_star(spark, root))


def compare_groups(spark: SparkSession, root: str) -> DataFrame:
    """The 1990s, 2000s and 2010s side by side on each standard measure."""
    return reports.compare_decades(_star(spark, root), (1990, 2000, 2010))


def decade_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Gross per decade with running totals before and after."""
    return reports.decade_waterfall(_star(spark, root))


def certificate_box_plot(spark: SparkSession, root: str) -> DataFrame:
    """Rating spread per certificate."""
    return reports.certificate_box_plot(_star(spark, root))


def revenue_box_plot(spark: SparkSession, root: str) -> DataFrame:
    """Gross spread per certificate."""
    return reports.revenue_box_plot(_star(spark, root))


def certificate_mix_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Share of films per certificate in each decade."""
    return reports.certificate_mix_by_decade(_star(spark, root))


def search_by_director(spark: SparkSession, root: str) -> DataFrame:
    """Films whose director's name contains 'mar'."""
    return reports.search_by_director(_star(spark, root), "mar")


def trending_films(spark: SparkSession, root: str) -> DataFrame:
    """The ten films per week that gained the most votes."""
    return reports.trending_films(read_feed(spark, root))


def approx_certificate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate vote quartiles per certificate."""
    return reports.approx_certificate_quantiles(_star(spark, root))


def approx_distinct_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct films and actors per genre."""
    return reports.approx_distinct_by_genre(_star(spark, root))


def preview_top_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of the director view."""
    return reports.preview_top_rows(_star(spark, root), 5)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline film count, mean rating and totals."""
    return reports.kpi_summary(_star(spark, root))


def director_genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Standard measures per director and genre."""
    return reports.director_genre_stats(_star(spark, root))


def director_genre_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each director's films in each genre."""
    return reports.director_genre_share(_star(spark, root))


def genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often two genres are listed on one film."""
    return reports.genre_pairs(_star(spark, root))


def actor_director_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often each actor works with each director."""
    return reports.actor_director_pairs(_star(spark, root))


def actor_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of the actor collaboration network."""
    return reports.actor_components(_star(spark, root))


def actor_separation(spark: SparkSession, root: str) -> DataFrame:
    """Degrees of separation from the most prolific actor."""
    return reports.actor_separation(_star(spark, root))


def revenue_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Years whose gross exceeds twice the mean of the three previous years."""
    return reports.revenue_spikes(_star(spark, root))


def revenue_per_vote(spark: SparkSession, root: str) -> DataFrame:
    """Gross per vote for each current film."""
    return reports.revenue_per_vote(_current(spark, root))


def runtime_category(spark: SparkSession, root: str) -> DataFrame:
    """Short, medium or long label per current film."""
    return reports.runtime_category(_current(spark, root))


# Salt for masking people's names in shared extracts.
MASK_SALT = "k7-film-salt"


def mask_columns(spark: SparkSession, root: str) -> DataFrame:
    """Director and cast replaced by salted SHA-256 digests."""
    return reports.mask_columns(_current(spark, root), MASK_SALT)


def rating_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Films rated more than three standard deviations from the mean."""
    return reports.rating_outliers(_current(spark, root))


def runtime_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Films whose runtime is beyond 1.5 interquartile ranges outside the quartiles."""
    return reports.runtime_outliers(_current(spark, root))


# ---- quality checks ------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing natural keys among current films."""
    return quality.check_not_null(_current(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Films delivered more than once on one day: exact repeats against conflicting versions."""
    return quality.check_unique(read_feed(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """History versions without a stored film and feed lines from unlisted files."""
    return quality.check_foreign_keys(
        read_versions(spark, root), read_catalog(spark, root), read_feed(spark, root), read_landing_files(spark, root)
    )


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Current films whose text exceeds the warehouse column limits."""
    return quality.check_type_bounds(_current(spark, root))


def validate_source(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and row count of every expected landing file."""
    return quality.validate_source(read_landing_files(spark, root), read_feed(spark, root))


def validate_schema(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the feed's columns and types against the declared schema."""
    return quality.validate_schema(spark, read_feed(spark, root))


def validate_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the required film fields."""
    return quality.validate_completeness(_current(spark, root))


def validate_rules(spark: SparkSession, root: str) -> DataFrame:
    """Current films breaking each documented value rule."""
    return quality.validate_rules(_current(spark, root))


def validate_dimension_usage(spark: SparkSession, root: str) -> DataFrame:
    """Unused certificate codes and film codes missing from the code list."""
    return quality.validate_dimension_usage(read_certificates(spark, root), _current(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The rule suite on the raw feed and on the current films."""
    feed = read_feed(spark, root)
    return quality.quality_report(feed, current_films(feed))


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that arrived after their delivery day."""
    return quality.late_deliveries(read_landing_files(spark, root))


def delivery_status_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Files expected, on time, late and missing, and lines found, per delivery day."""
    return quality.delivery_status_by_day(read_landing_files(spark, root), read_feed(spark, root))


def history_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, open versions, current-version counts and catalog disagreements in the history."""
    return quality.history_consistency(
        read_versions(spark, root), read_catalog(spark, root), list(HISTORY_TRACKED_COLUMNS)
    )


def quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Landing files ranked by lines breaking a quality rule."""
    return quality.quality_by_file(read_feed(spark, root))


# ---- warehouse jobs ------------------------------------------------------------------------------
# Jobs write to a fresh warehouse folder under the session's shared checkpoint folder.


def _warehouse(spark: SparkSession) -> jobs.Warehouse:
    return jobs.Warehouse(spark, scratch_path(spark, "warehouse"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse from the feed; row counts of every table."""
    return jobs.full_refresh(_warehouse(spark), read_feed(spark, root))


def load_staging_and_dims(spark: SparkSession, root: str) -> DataFrame:
    """Stage the feed and load the four dimensions; row counts of the eight tables."""
    return jobs.load_staging_and_dims(_warehouse(spark), read_feed(spark, root))


def load_fact_and_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Load staging and dimensions, then reload the fact and both bridges; their row counts."""
    wh = _warehouse(spark)
    jobs.load_staging_and_dims(wh, read_feed(spark, root))
    return jobs.load_fact_and_bridges(wh)


def core_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the feed's new films and names to the dimensions; rows before, appended and after."""
    wh = _warehouse(spark)
    wh.publish("dim_movies", read_catalog(spark, root).select("movie_key", *MOVIE_COLUMNS, "created_at", "updated_at"))
    return jobs.append_to_dimensions(wh, _current(spark, root), RUN_TS)


def truncate_core(spark: SparkSession, root: str) -> DataFrame:
    """Fill the core tables from the feed, then empty them; rows removed and left per table."""
    wh = _warehouse(spark)
    jobs.load_staging_and_dims(wh, read_feed(spark, root))
    jobs.load_fact_and_bridges(wh)
    return jobs.truncate_core(wh)


def load_summary_long(spark: SparkSession, root: str) -> DataFrame:
    """After a full refresh, the stored row count of each core table and view, one per row."""
    wh = _warehouse(spark)
    jobs.full_refresh(wh, read_feed(spark, root))
    return jobs.load_summary_long(wh)


def stage_row_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and rows written for every table of a full refresh, from observed write metrics."""
    wh = _warehouse(spark)
    jobs.full_refresh(wh, read_feed(spark, root))
    return wh.row_metrics()


def data_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Load the core tables, then count them and fail unless each has rows."""
    wh = _warehouse(spark)
    jobs.load_staging_and_dims(wh, read_feed(spark, root))
    jobs.load_fact_and_bridges(wh)
    return jobs.data_quality_check(wh)


def export_views(spark: SparkSession, root: str) -> DataFrame:
    """Compute, store and export the four views as headed CSV files; exported row counts."""
    films = _star(spark, root).withColumnRenamed("director", "director_name")
    genres = views.film_genres(films)
    wh = _warehouse(spark)
    return jobs.export_views(wh, films, genres, scratch_path(spark, "exports"))


def conform_names(spark: SparkSession, root: str) -> DataFrame:
    """Merge differing spellings of directors, actors and genres, and store the films under the merged names."""
    return jobs.conform_names(_warehouse(spark), _current(spark, root))


def quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    """Load each film's latest line that passes all rules; quarantine the other lines with their reasons."""
    return jobs.quarantine_load(_warehouse(spark), read_feed(spark, root))


# ---- incremental loads ------------------------------------------------------------------------

# Run time of the incremental loads, fixed so their results repeat.
RUN_TS = "2026-12-01 00:00:00"
# Delivery day read by the dated landing scan.
SCAN_DAY = "2026-10-15"


def dated_landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line delivered for one day; an empty result for a day without files."""
    from .sources.landing import day_rows

    return day_rows(read_feed(spark, root), SCAN_DAY)


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update, delete or unchanged for every film of the catalog or the feed."""
    return incremental.detect_changes(read_catalog(spark, root), _current(spark, root))


def incremental_append(spark: SparkSession, root: str) -> DataFrame:
    """Films not yet in the catalog, appended with keys after the largest stored key."""
    return jobs.append_new_films(read_catalog(spark, root), _current(spark, root), scratch_path(spark, "append"))


def upsert_scd1(spark: SparkSession, root: str) -> DataFrame:
    """The catalog merged with the current feed, keys kept stable."""
    return jobs.upsert_scd1(read_catalog(spark, root), _current(spark, root), scratch_path(spark, "scd1"), RUN_TS)


def dimension_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The film history after closing changed versions and opening new ones."""
    return jobs.dimension_scd2(
        read_versions(spark, root), _current(spark, root), scratch_path(spark, "scd2"), RUN_TS
    ).select("movie_id", "title", "year", "certificate", "runtime_minutes", "rating", "metascore",
             "valid_from", "valid_to", "is_current")


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The film history after replaying every delivery day in date order, stored as a table."""
    return jobs.history_backfill(read_versions(spark, root), read_feed(spark, root), scratch_path(spark, "history"))


# Point in time read from the stored film history.
HISTORY_AS_OF = "2025-06-01 00:00:00"


def catalog_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The stored film history read as of one point in time: one version per known film."""
    return incremental.history_as_of(read_versions(spark, root), HISTORY_AS_OF)


def changes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Films inserted, updated and unchanged per delivery day, applied in date order."""
    return incremental.changes_by_day(read_catalog(spark, root), read_feed(spark, root))


def field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked field changed by a delivery day, with its old and new value."""
    return incremental.field_changes(read_catalog(spark, root), read_feed(spark, root))


def daily_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after applying every delivery day in date order, with recorded progress."""
    return jobs.daily_incremental_load(
        spark, read_feed(spark, root), read_catalog(spark, root), scratch_path(spark, "daily")
    )


def incremental_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the seven core tables from the last delivery day, keeping existing keys.

    The warehouse before that day holds the stored film catalog merged with the films
    delivered earlier, and the other core tables built from those films. Returns per table
    the rows before and after, and how many earlier members changed key (always 0).
    """
    feed = read_feed(spark, root)
    last_day = feed.select(F.max("load_date")).first()[0]
    wh = _warehouse(spark)
    wh.publish_all(jobs.core_before_day(read_catalog(spark, root), feed, last_day, RUN_TS))
    return jobs.refresh_warehouse_from_day(wh, feed.filter(F.col("load_date") == last_day), RUN_TS)


def incremental_view_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the four stored views up to date with the last delivery day; returns the groups that changed."""
    feed = read_feed(spark, root)
    last_day = F.lit(feed.select(F.max("load_date")).first()[0]).cast("date")
    wh = _warehouse(spark)
    jobs.refresh_views(wh, feed.filter(F.col("load_date") < last_day))
    return jobs.refresh_views(wh, feed.filter(F.col("load_date") == last_day))


def withdraw_incomplete_files(spark: SparkSession, root: str) -> DataFrame:
    """Put films back to their last sound state where a landing file was incomplete; returns those films."""
    return jobs.withdraw_incomplete_files(_warehouse(spark), read_feed(spark, root), read_landing_files(spark, root), read_catalog(spark, root))


def rating_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Each film's rating with the record that its director and cast had before it first appeared."""
    return jobs.rating_training_table(_warehouse(spark), read_feed(spark, root))


def rating_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rating of every current film, and whether its own rating was held out."""
    return prediction.rating_predictions(_current(spark, root))


def version_at_arrival(spark: SparkSession, root: str) -> DataFrame:
    """For every delivered line, the film version the catalogue held when it arrived."""
    return timeline.version_at_arrival(read_feed(spark, root), read_versions(spark, root))


def ambiguous_titles(spark: SparkSession, root: str) -> DataFrame:
    """Different films that carried the same title and release year at the same time."""
    return timeline.ambiguous_titles(read_versions(spark, root))


def measures_with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Film measures by decade, certificate and genre, with every subtotal and the grand total."""
    return drilldown.measures_with_subtotals(_star(spark, root))


def distinct_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct films and actors per day, week, month and in all, from stored day summaries."""
    return audience.distinct_by_period(audience.store_new_days(read_feed(spark, root), scratch_path(spark, "audience")))
