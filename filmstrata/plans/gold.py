"""Gold tables and dashboard reports built on the star schema.

Where possible, ratings are pre-aggregated by movie before joining to the bridge table. This bounds
the number of rows per join key and avoids skew from heavily rated movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    isnull,
    lit,
    month,
    months_between,
    nullif,
    percentile,
    posexplode,
    size,
    sort_array,
    struct,
    trim,
    trunc,
    when,
    year,
)

from filmstrata.functions.ratings import (
    RATING_SUM_TYPE,
    combined_totals,
    mean_of,
    mean_rating,
    rating_totals,
    sum_ratings,
)
from filmstrata.functions.text import lower_ascii
from filmstrata.model import DIM_MOVIE, FACT_RATING, STAR_SCHEMA
from filmstrata.operators.frames import top_per_key, union_by_name
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.merge import INSERTED
from filmstrata.plans.load import load_newest, open_warehouse
from filmstrata.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    create_metadata_df,
)
from filmstrata.sources.store import TableStore
from filmstrata.sources.tables import read_table, read_tables
from filmstrata.sources.warehouse import Load, Warehouse

_STAR_TABLES = ("dim_genre", "dim_movie", "bridge_movie_genre", "fact_rating")


def build_genre_lists(genres: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return a ``genres`` array of (id, name) structs, sorted by id, for each movie with known genres."""
    movie_genres = lookup_join(
        bridge.withColumnRenamed("genre_id", "id"), genres, ["id"]
    )
    return movie_genres.groupBy("movie_id").agg(
        sort_array(collect_list(struct("id", "name"))).alias("genres")
    )


def _genre_names() -> Column:
    return concat_ws("|", col("genres.name")).alias("genre_names")


def _known_revenue() -> Column:
    return when(col("revenue") > 0, col("revenue"))


def _revenue_sum() -> Column:
    return coalesce(F.sum(_known_revenue().cast("decimal(38,0)")), lit(0)).alias(
        "revenue_sum"
    )


def _month() -> Column:
    return trunc(col("rated_at").cast("date"), "month")


def _rename_id_to_movie_id(movies: DataFrame) -> DataFrame:
    return movies.withColumnRenamed("id", "movie_id")


def movie_overview(
    genres: DataFrame, movies: DataFrame, bridge: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return every movie with its genre names, rating count, rating sum and latest rating timestamp."""
    totals = ratings.groupBy("movie_id").agg(
        *rating_totals(), F.max("rated_at").alias("last_rated_at")
    )
    enriched_movies = _rename_id_to_movie_id(movies).join(
        build_genre_lists(genres, bridge), "movie_id", "left"
    )
    return enriched_movies.join(totals, "movie_id", "left").select(
        col("movie_id").alias("id"),
        *DIM_MOVIE.value_columns,
        _genre_names(),
        coalesce("rating_count", lit(0)).alias("rating_count"),
        coalesce("rating_sum", lit(0)).alias("rating_sum"),
        "last_rated_at",
    )


def rating_mart(
    genres: DataFrame, movies: DataFrame, bridge: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Enrich ratings with movie attributes and genres. Dimensions are pre-joined so ratings need only one join."""
    enriched_movies = _rename_id_to_movie_id(movies).join(
        build_genre_lists(genres, bridge), "movie_id", "left"
    )
    attributes = enriched_movies.select(
        "movie_id", "title", "original_language", "release_date", _genre_names()
    )
    rating_date = col("rated_at").cast("date")
    return lookup_join(
        ratings, materialize(attributes, "movie-attributes"), ["movie_id"]
    ).select(
        *FACT_RATING.columns,
        year(rating_date).alias("rating_year"),
        "title",
        "original_language",
        "genre_names",
        datediff(rating_date, "release_date").alias("days_since_release"),
    )


def publish_rating_mart(gold_store: TableStore, *star_tables: DataFrame) -> DataFrame:
    """Atomically overwrite the ``rating_mart`` table, partitioned by rating year."""
    return gold_store.replace("rating_mart", rating_mart(*star_tables), ["rating_year"])


def movie_scorecard(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute rating statistics per movie. The exact median uses a histogram of at most 199 values per movie."""
    histogram = ratings.groupBy("movie_id", "rating").agg(
        *rating_totals(),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    rating_stats = histogram.groupBy("movie_id").agg(
        *combined_totals(),
        percentile("rating", 0.5, col("rating_count")).alias("median_rating"),
        F.min("first_rated_at").alias("first_rated_at"),
        F.max("last_rated_at").alias("last_rated_at"),
    )
    movie_stats = (
        _rename_id_to_movie_id(movies)
        .join(rating_stats, "movie_id", "left")
        .fillna(0, ["rating_count"])
    )
    return movie_stats.select(
        "movie_id",
        "title",
        "rating_count",
        mean_rating(),
        "median_rating",
        "first_rated_at",
        "last_rated_at",
    )


def genre_scorecard(
    genres: DataFrame, movies: DataFrame, bridge: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute movie and rating metrics per genre, aggregated separately so join fan-out cannot inflate revenue."""
    movie_genres = materialize(
        bridge.join(
            _rename_id_to_movie_id(movies).select("movie_id", "revenue"), "movie_id"
        ),
        "genre-movies",
    )
    movie_stats = movie_genres.groupBy("genre_id").agg(
        count("*").alias("movie_count"), _revenue_sum()
    )
    rating_stats = (
        lookup_join(ratings, movie_genres.drop("revenue"), ["movie_id"])
        .groupBy("genre_id")
        .agg(*rating_totals(), count_distinct("user_id").alias("user_count"))
    )
    metrics = ["movie_count", "revenue_sum", "rating_count", "user_count"]
    return (
        genres.withColumnRenamed("id", "genre_id")
        .join(movie_stats, "genre_id", "left")
        .join(rating_stats, "genre_id", "left")
        .select(
            "genre_id",
            "name",
            *[coalesce(name, lit(0)).alias(name) for name in metrics],
            mean_rating(),
        )
    )


def top_movies_by_genre(
    movies: DataFrame,
    bridge: DataFrame,
    ratings: DataFrame,
    top_n: int = 10,
    min_ratings: int = 10,
) -> DataFrame:
    """Return the ``top_n`` highest-rated movies per genre among those with at least ``min_ratings`` ratings."""
    totals = (
        ratings.groupBy("movie_id")
        .agg(*rating_totals())
        .filter(col("rating_count") >= min_ratings)
    )
    candidates = totals.join(_rename_id_to_movie_id(movies), "movie_id").join(
        bridge, "movie_id"
    )
    # Use decimals: distinct means of heavily rated movies could compare equal as doubles.
    exact_mean = col("rating_sum").cast("decimal(38,22)") / col("rating_count")
    ranked = top_per_key(
        candidates,
        ["genre_id"],
        [exact_mean.desc(), desc("rating_count"), "movie_id"],
        top_n,
    )
    return ranked.select(
        "genre_id", "place", "movie_id", "title", "rating_count", mean_rating()
    )


def genre_totals(bridge: DataFrame, ratings: DataFrame, grain: str) -> DataFrame:
    """Aggregate ratings by genre and the ``grain`` column. A rating counts towards every genre of its movie."""
    movie_totals = ratings.groupBy("movie_id", grain).agg(*rating_totals())
    return (
        movie_totals.join(bridge, "movie_id")
        .groupBy("genre_id", grain)
        .agg(*combined_totals())
    )


def monthly_rating_trend(bridge: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean, running count and rolling three-calendar-month mean per genre and month."""
    monthly_totals = genre_totals(
        bridge, ratings.withColumn("month_start", _month()), "month_start"
    )
    month_window = Window.partitionBy("genre_id").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    rolling_window = month_window.rangeBetween(-2, 0)
    return monthly_totals.select(
        "genre_id",
        "month_start",
        "rating_count",
        mean_rating(),
        F.sum("rating_count").over(month_window).alias("running_count"),
        mean_of(
            F.sum("rating_sum").over(rolling_window),
            F.sum("rating_count").over(rolling_window),
        ).alias("mean_3_months"),
    )


def rating_distribution(bridge: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the count, share and cumulative share of each rating value within each genre."""
    genre_window = Window.partitionBy("genre_id")
    genre_rating_count = F.sum("rating_count").over(genre_window)
    return genre_totals(bridge, ratings, "rating").select(
        "genre_id",
        "rating",
        "rating_count",
        (col("rating_count") / genre_rating_count).alias("rating_share"),
        (
            F.sum("rating_count").over(genre_window.orderBy("rating"))
            / genre_rating_count
        ).alias("cumulative_share"),
    )


def revenue_by_language_and_year(movies: DataFrame) -> DataFrame:
    """Aggregate movie counts and known revenue by language and release year. "ALL" marks subtotals and the total."""
    language = nullif(lower_ascii(trim("original_language")), lit(""))
    dimensions = {
        "language_code": language,
        "release_year": year("release_date").cast("string"),
    }
    # A null placeholder row makes the cube emit a grand total for empty input without affecting the aggregates.
    placeholder = create_metadata_df(movies.sparkSession, [(None,)], "id bigint")
    return (
        union_by_name([movies, placeholder])
        .withColumns(
            {
                name: coalesce(value, lit("UNKNOWN"))
                for name, value in dimensions.items()
            }
        )
        .cube(*dimensions)
        .agg(
            count("id").alias("movie_count"),
            count(_known_revenue()).alias("known_count"),
            _revenue_sum(),
            F.max(_known_revenue()).alias("revenue_max"),
        )
        .filter((col("movie_count") > 0) | isnull(coalesce(*dimensions)))
        .fillna("ALL", list(dimensions))
    )


def user_activity(bridge: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean, active days, activity period, genre count and most-rated genre."""
    activity = ratings.groupBy("user_id").agg(
        *rating_totals(),
        count_distinct(col("rated_at").cast("date")).alias("active_days"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    rated_genres = lookup_join(
        ratings.select("user_id", "movie_id"), bridge, ["movie_id"]
    )
    user_genre_counts = rated_genres.groupBy("user_id", "genre_id").count()
    top_genre = F.min(struct(-col("count"), "genre_id"))["genre_id"].alias(
        "top_genre_id"
    )
    genre_stats = user_genre_counts.groupBy("user_id").agg(
        count("*").alias("genre_count"), top_genre
    )
    return activity.join(genre_stats, "user_id", "left").select(
        "user_id",
        "rating_count",
        mean_rating(),
        "active_days",
        "first_rated_at",
        "last_rated_at",
        coalesce("genre_count", lit(0)).alias("genre_count"),
        "top_genre_id",
    )


def genre_pairs(bridge: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the movie count, lift and rating statistics for each pair of co-occurring genres.

    Movies are pre-aggregated by genre set, so pairs are generated once per distinct set rather
    than per movie or rating. The size of each set is bounded by the genre dimension.
    """
    genre_sets = bridge.groupBy("movie_id").agg(
        sort_array(collect_set("genre_id")).alias("genres")
    )
    genre_set_totals = materialize(
        genre_sets.join(
            ratings.groupBy("movie_id").agg(*rating_totals()), "movie_id", "left"
        )
        .groupBy("genres")
        .agg(count("*").alias("movie_count"), *combined_totals()),
        "genre-sets",
    )
    (total_movies,) = genre_set_totals.agg(F.sum("movie_count")).first()
    exploded_genres = genre_set_totals.select(
        "*", posexplode("genres").alias("index", "genre_a")
    )
    pairs = (
        exploded_genres.withColumn(
            "genre_b", explode(F.slice("genres", col("index") + 2, size("genres")))
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movie_count").alias("movie_count"), *combined_totals())
    )
    genre_movie_counts = exploded_genres.groupBy("genre_a").agg(
        F.sum("movie_count").cast("double")
    )
    lift = (
        col("movie_count")
        * float(total_movies or 0)
        / (col("movies_a") * col("movies_b"))
    )
    return (
        pairs.join(genre_movie_counts.toDF("genre_a", "movies_a"), "genre_a")
        .join(genre_movie_counts.toDF("genre_b", "movies_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "movie_count",
            lift.alias("lift"),
            "rating_count",
            mean_rating(),
        )
    )


def user_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    user_months = ratings.select("user_id", _month().alias("month")).distinct()
    months_by_user = user_months.groupBy("user_id").agg(
        collect_list("month").alias("months")
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every user is active in their first month, so the maximum active user count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        months_by_user.select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def publish_reports(
    warehouse: Warehouse, gold_store: TableStore
) -> dict[str, DataFrame]:
    """Compute the dashboard reports from a single warehouse version and publish them in one commit."""
    genres, movies, bridge, ratings = warehouse.read_all(STAR_SCHEMA)
    reports = {
        "movie_scorecard": movie_scorecard(movies, ratings),
        "genre_scorecard": genre_scorecard(genres, movies, bridge, ratings),
        "top_movies_by_genre": top_movies_by_genre(movies, bridge, ratings),
        "monthly_rating_trend": monthly_rating_trend(bridge, ratings),
        "rating_distribution": rating_distribution(bridge, ratings),
        "revenue_by_language_and_year": revenue_by_language_and_year(movies),
        "genre_pairs": genre_pairs(bridge, ratings),
        "user_activity": user_activity(bridge, ratings),
        "user_retention": user_retention(ratings),
    }
    staged = run_concurrently(
        gold_store.spark,
        lambda name: (name, [gold_store.stage(name, reports[name])]),
        list(reports),
    )
    commit = gold_store.publish(gold_store.head(), dict(staged))
    return {
        name: gold_store.read(name, df.schema.toDDL(), commit)
        for name, df in reports.items()
    }


class MovieTotals:
    """Persisted rating totals per movie, updated incrementally from each load's changes."""

    NAME = "movie_rating_totals"
    SCHEMA = f"movie_id bigint, rating_count bigint, rating_sum {RATING_SUM_TYPE}, changed_ratings bigint"

    def __init__(self, store: TableStore) -> None:
        self.store = store

    def read(self) -> DataFrame:
        return self.store.read(self.NAME, self.SCHEMA)

    def rebuild(self, warehouse: Warehouse) -> None:
        """Fully recompute the totals from the current fact table."""
        base_commit = self.store.head()
        source_commit = warehouse.store.head()
        changed_ratings = lit(0).cast("bigint").alias("changed_ratings")
        totals = (
            warehouse.read(FACT_RATING, source_commit)
            .groupBy("movie_id")
            .agg(*rating_totals(), changed_ratings)
        )
        self.store.publish(
            base_commit,
            {self.NAME: [self.store.stage(self.NAME, totals)]},
            {self.NAME: source_commit.version},
        )

    def refresh(self, load: Load) -> None:
        """Apply a fact table load. Committing the load version with the totals makes this idempotent."""
        base_commit = self.store.head()
        applied_version = base_commit.marks.get(self.NAME, 0)
        if load.version <= applied_version:
            return
        if load.version_before > applied_version:
            raise ValueError(
                f"the totals are at version {applied_version} and have missed a load; rebuild them"
            )
        deltas = load.changes.groupBy("movie_id").agg(
            count_if(col("change") == INSERTED).alias("rating_count"),
            sum_ratings(col("rating") - coalesce("previous_rating", lit(0))).alias(
                "rating_sum"
            ),
            count("*").alias("changed_ratings"),
        )
        current_totals = self.store.read(
            self.NAME, self.SCHEMA, base_commit
        ).withColumn("changed_ratings", lit(0))
        grouped = union_by_name([current_totals, deltas]).groupBy("movie_id")
        refreshed = grouped.agg(
            *combined_totals(), F.sum("changed_ratings").alias("changed_ratings")
        )
        self.store.publish(
            base_commit,
            {self.NAME: [self.store.stage(self.NAME, refreshed)]},
            {self.NAME: load.version},
        )


def gold_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard reports atomically to keep them consistent, and return their row counts."""
    gold_store = TableStore(spark, f"{new_scratch_path(spark, 'lake')}/gold")
    published = publish_reports(open_warehouse(spark, data_dir), gold_store)
    return union_by_name(
        df.agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, df in published.items()
    )


def gold_rating_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's denormalized ratings table, partitioned by rating year."""
    gold_store = TableStore(spark, f"{new_scratch_path(spark, 'lake')}/gold")
    return publish_rating_mart(gold_store, *read_tables(spark, data_dir, *_STAR_TABLES))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rating totals per movie, then refresh them incrementally from the latest load."""
    totals = MovieTotals(TableStore(spark, f"{new_scratch_path(spark, 'lake')}/gold"))
    warehouse = open_warehouse(spark, data_dir)
    totals.rebuild(warehouse)
    totals.refresh(load_newest(warehouse, data_dir, FACT_RATING))
    return totals.read()


def gold_movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating statistics for every movie in the catalogue."""
    return movie_scorecard(*read_tables(spark, data_dir, "dim_movie", "fact_rating"))


def gold_genre_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the movie count, revenue, rating and user counts, and mean rating per genre."""
    return genre_scorecard(*read_tables(spark, data_dir, *_STAR_TABLES))


def gold_top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-rated movies in each genre."""
    return top_movies_by_genre(
        *read_tables(spark, data_dir, "dim_movie", "bridge_movie_genre", "fact_rating")
    )


def gold_monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly rating count and mean per genre, with a running total and a three-month rolling mean."""
    return monthly_rating_trend(
        *read_tables(spark, data_dir, "bridge_movie_genre", "fact_rating")
    )


def gold_revenue_by_language_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movie counts and revenue by language and release year, with subtotals and a grand total."""
    return revenue_by_language_and_year(read_table(spark, data_dir, "dim_movie"))


def gold_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity metrics and the most-rated genre for each user with ratings."""
    return user_activity(
        *read_tables(spark, data_dir, "bridge_movie_genre", "fact_rating")
    )


def gold_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of rating values per genre."""
    return rating_distribution(
        *read_tables(spark, data_dir, "bridge_movie_genre", "fact_rating")
    )


def gold_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence and rating statistics for each genre pair."""
    return genre_pairs(
        *read_tables(spark, data_dir, "bridge_movie_genre", "fact_rating")
    )


def gold_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly user retention by first-rating cohort."""
    return user_retention(read_table(spark, data_dir, "fact_rating"))
