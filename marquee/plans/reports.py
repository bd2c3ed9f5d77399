"""Report datasets over the star films: rankings, distributions, comparisons and pairings.

Inputs are the star films (one row per film with a director). Scalability rules used here:

* Rankings with a fixed k use ``orderBy(...).limit(k)`` (a per-partition top-k merged once)
  or ``row_number() <= k`` per group, which Spark turns into a partial group limit before the
  shuffle, so a hot group never travels whole.
* Windows without a partition key only run over aggregates whose size has a proven bound:
  distinct years or decades, distinct ratings of a decimal(3,1) column (at most 1,999), or
  the k rows of a top-k.
* Global statistics (mean, deviation, quartiles) are scalar subqueries, computed once and
  inlined; no cross join is needed to attach them.
* Exact quantiles use ``percentile``, whose buffer is a map from distinct value to count:
  bounded by the distinct ratings or runtimes, not by the number of films.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import (
    STANDARD_MEASURES,
    decade,
    digit_count,
    exact_mean_of_decimal,
    rating_bin,
    standard_measures,
    total_gross,
)
from ..functions.text import contains_ignore_case, distinct_tokens, salted_sha256, split_list
from ..operators.graph import connected_components, hops_from
from ..operators.latest import latest_per_key
from ..operators.numbering import number_within_groups
from ..schemas import DELIVERY_ORDER
from ..session import reliable_checkpoint
from .views import FILM_MEASURES, director_stats, film_actors, film_genres

DEC = "decimal(20,2)"


def _gross() -> Column:
    return F.coalesce(F.col("gross_millions"), F.lit(0).cast("decimal(10,2)"))


def _ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k (a top-k, then a window over k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ---- distributions -------------------------------------------------------------------------


def rating_histogram(star: DataFrame) -> DataFrame:
    """Films per rating bin 1..10 (b-1 <= r < b, 10.0 in bin 10), empty bins as 0."""
    counts = star.select(rating_bin("rating").alias("bin")).filter(F.col("bin").isNotNull()).groupBy("bin").count()
    all_bins = star.sparkSession.range(1, 11).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select("bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("films"))
        .orderBy("bin")
    )


def votes_vs_rating(star: DataFrame) -> DataFrame:
    """Film counts on a grid of rating bin and number of vote digits; empty cells absent."""
    cells = star.select(rating_bin("rating").alias("rating_bin"), digit_count("votes").alias("votes_bin"))
    return (
        cells.filter(F.col("rating_bin").isNotNull() & F.col("votes_bin").isNotNull())
        .groupBy("rating_bin", "votes_bin")
        .agg(F.count(F.lit(1)).alias("films"))
    )


def certificate_stats(star: DataFrame) -> DataFrame:
    """Films, share of all star films and exact mean gross per exact certificate value."""
    per_code = star.groupBy("certificate").agg(
        F.count(F.lit(1)).alias("films"),
        exact_mean_of_decimal(_gross(), 2, 20).alias("avg_gross_millions"),
    )
    # One row per distinct certificate value, so the total is a window over a small aggregate.
    total = F.sum("films").over(Window.partitionBy())
    return per_code.select("certificate", "films", (F.col("films") / total).cast("double").alias("share"), "avg_gross_millions")


def certificate_box_plot(star: DataFrame, value: str | Column = "rating", name: str = "rating") -> DataFrame:
    """Minimum, quartiles, median and maximum of ``value`` per certificate (linear interpolation)."""
    rows = star.select("certificate", (F.col(value) if isinstance(value, str) else value).cast("double").alias("_v"))
    q = F.percentile("_v", [0.25, 0.5, 0.75])
    return rows.groupBy("certificate").agg(
        F.min("_v").alias(f"min_{name}"),
        q.alias("_q"),
        F.max("_v").alias(f"max_{name}"),
    ).select(
        "certificate",
        f"min_{name}",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        f"max_{name}",
    )


def revenue_box_plot(star: DataFrame) -> DataFrame:
    """The spread of gross per certificate, a missing gross as 0: minimum, quartiles and maximum.

    Gross has too many distinct values for a certificate's to meet in one task. Films are counted
    per value, the counts added up over slices of a million, and then within each slice; that gives
    the positions at which each value stands in order, and with them the exact quartiles.
    """
    slice_ = F.floor("gross")
    counts = star.groupBy("certificate", _gross().alias("gross")).agg(F.count(F.lit(1)).alias("n"))
    counts = reliable_checkpoint(counts.withColumns({"slice": slice_, "code": F.coalesce(F.concat(F.lit("="), "certificate"), F.lit(""))}))
    slices = counts.groupBy("code", "slice").agg(F.sum("n").alias("slice_n"))
    whole = Window.partitionBy("code")
    slices = slices.select("code", "slice", F.sum("slice_n").over(whole.orderBy("slice")).alias("up_to"), "slice_n", F.sum("slice_n").over(whole).alias("films"))
    within = Window.partitionBy("code", "slice").orderBy("gross")
    places = counts.join(slices, ["code", "slice"]).withColumn("end", F.col("up_to") - F.col("slice_n") + F.sum("n").over(within))

    def quantile(share: float) -> Column:
        place = F.lit(share) * (F.col("films") - 1)
        at = lambda i: F.max(F.when((i < F.col("end")) & (i >= F.col("end") - F.col("n")), F.col("gross").cast("double")))
        part = F.max(place - F.floor(place))
        return at(F.floor(place)) * (1 - part) + at(F.ceil(place)) * part

    value = F.col("gross").cast("double")
    return places.groupBy("certificate").agg(
        F.min(value).alias("min_gross"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"), F.max(value).alias("max_gross")
    )


def certificate_mix_by_decade(star: DataFrame) -> DataFrame:
    """Films per decade and certificate, and their share of the decade's films."""
    films = star.groupBy(decade("year").alias("decade"), "certificate").agg(F.count(F.lit(1)).alias("films"))
    # The window runs over one row per certificate of a decade.
    return films.withColumn("share", F.col("films") / F.sum("films").over(Window.partitionBy("decade")))


def search_by_director(star: DataFrame, text: str) -> DataFrame:
    """Films whose director's name contains ``text``, ignoring case; an empty text finds all."""
    return star.filter(contains_ignore_case("director", text)).select(
        "movie_id", "title", "year", F.col("director").alias("director_name")
    )


def trending_films(feed: DataFrame, top: int = 10) -> DataFrame:
    """Per week (from Monday) the ``top`` films that gained the most votes between deliveries.

    A day's gain is what its greatest vote count adds to that of all earlier days; a film's
    first day gives none. The windows see one row per film and delivery day, or per film and week.
    """
    daily = feed.filter("votes > 0").groupBy("movie_id", "load_date").agg(F.max("votes").cast("bigint").alias("votes"))
    earlier = Window.partitionBy("movie_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    gain = F.greatest(F.col("votes") - F.max("votes").over(earlier), F.lit(0))
    weekly = (
        daily.select("movie_id", F.trunc("load_date", "week").alias("week_start"), gain.alias("gain"))
        .groupBy("week_start", "movie_id")
        .agg(F.sum("gain").alias("votes_gained"))
        .filter("votes_gained > 0")
    )
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("votes_gained"), "movie_id"))
    chart = weekly.withColumn("rank", place).filter(F.col("rank") <= top)
    titles = latest_per_key(feed.join(chart.select("movie_id").distinct(), "movie_id", "left_semi"), ["movie_id"], DELIVERY_ORDER)
    return chart.join(titles.select("movie_id", "title"), "movie_id").select("week_start", "rank", "movie_id", "title", "votes_gained")


def approx_certificate_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of votes per certificate from a bounded-size quantile sketch."""
    q = F.percentile_approx("votes", [0.25, 0.5, 0.75], accuracy)
    return star.groupBy("certificate").agg(q.alias("_q")).select(
        "certificate",
        F.col("_q")[0].cast("bigint").alias("q1"),
        F.col("_q")[1].cast("bigint").alias("median"),
        F.col("_q")[2].cast("bigint").alias("q3"),
    )


def approx_distinct_by_genre(star: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct films and distinct actors per exact genre (HyperLogLog++ sketches)."""
    genres = star.select("movie_id", F.explode(distinct_tokens("genre")).alias("genre_name"), "stars")
    # One pass: a row per (genre, cast token), or one row with a null token for a film
    # without cast; both sketches ignore nulls and repeats.
    rows = genres.select("genre_name", "movie_id", F.explode_outer(split_list("stars")).alias("actor"))
    return rows.groupBy("genre_name").agg(
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("films_estimate"),
        F.approx_count_distinct("actor", rsd).cast("double").alias("actors_estimate"),
    )


def percentile_rankings(star: DataFrame) -> DataFrame:
    """pct_rank = films with a strictly lower rating / (n - 1); null rating gives null.

    Counts per distinct rating are cumulated over at most 1,999 rows, then joined back.
    """
    films = reliable_checkpoint(star.select("movie_id", "rating"))
    per_rating = films.filter(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("_n"))
    lower = F.coalesce(
        F.sum("_n").over(Window.orderBy("rating").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    n = F.sum("_n").over(Window.partitionBy())
    ranks = per_rating.select(
        "rating",
        F.when(n == 1, F.lit(0.0)).otherwise(lower / (n - 1)).cast("double").alias("pct_rank"),
    )
    return films.join(F.broadcast(ranks), "rating", "left").select("movie_id", "rating", "pct_rank")


# ---- rankings ------------------------------------------------------------------------------


def director_leaderboard(star: DataFrame, top_revenue: int = 10, top_prolific: int = 10, top_rating: int = 20):
    """Top directors by total gross, by film count and by rounded mean rating."""
    per_director = reliable_checkpoint(
        star.groupBy(F.col("director").alias("director_name")).agg(
            total_gross().alias("revenue"),
            F.count(F.lit(1)).alias("films"),
            exact_mean_of_decimal("rating", 2, 20).alias("rating"),
        )
    )
    boards = []
    for board, measure, k in [
        ("revenue", "revenue", top_revenue),
        ("prolific", "films", top_prolific),
        ("rating", "rating", top_rating),
    ]:
        candidates = per_director.filter(F.col(measure).isNotNull()).select(
            "director_name", F.col(measure).cast(DEC).alias("value")
        )
        ranked = _ranked(candidates, [F.col("value").desc(), F.col("director_name").asc()], k)
        boards.append(ranked.select(F.lit(board).alias("board"), F.col("rank").cast("int"), "director_name", "value"))
    return boards[0].unionByName(boards[1]).unionByName(boards[2])


def top_movies(star: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-grossing films (missing gross as 0) and the k most-voted films."""
    star = reliable_checkpoint(star.select("movie_id", "title", "gross_millions", "votes"))
    gross = star.select("movie_id", "title", _gross().cast(DEC).alias("value"))
    votes = star.filter(F.col("votes").isNotNull()).select("movie_id", "title", F.col("votes").cast(DEC).alias("value"))
    order = [F.col("value").desc(), F.col("movie_id").asc()]
    out = []
    for board, frame in [("gross", gross), ("votes", votes)]:
        ranked = _ranked(frame, order, k)
        out.append(ranked.select(F.lit(board).alias("board"), F.col("rank").cast("int"), "movie_id", "title", "value"))
    return out[0].unionByName(out[1])


def top_per_decade(star: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-grossing films of each decade (null decade its own group)."""
    films = star.select("movie_id", "title", decade("year").alias("decade"), _gross().alias("gross_millions"))
    w = Window.partitionBy("decade").orderBy(F.col("gross_millions").desc(), F.col("movie_id").asc())
    return (
        films.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("decade", F.col("rank").cast("int"), "movie_id", "title", "gross_millions")
    )


def preview_top_rows(star: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of the director view in its report order, with their position."""
    view = director_stats(star)
    order = [F.col("avg_rating").desc_nulls_first(), F.col("director_name").asc()]
    top = view.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *view.columns)


def kpi_summary(star: DataFrame) -> DataFrame:
    """Film count, exact mean rating, total votes and total gross in one row."""
    return star.agg(
        F.count(F.lit(1)).alias("total_movies"),
        exact_mean_of_decimal("rating").alias("avg_rating"),
        F.sum("votes").cast("bigint").alias("total_votes"),
        total_gross().alias("total_gross_millions"),
    )


# ---- trends and comparisons ------------------------------------------------------------------


def yearly_totals(star: DataFrame) -> DataFrame:
    """Total gross per non-null release year."""
    return star.filter(F.col("year").isNotNull()).groupBy("year").agg(total_gross().alias("total_gross_millions"))


def yearly_revenue(star: DataFrame) -> DataFrame:
    """Gross per year and its change from the nearest earlier year present (a window over years)."""
    w = Window.orderBy("year")
    totals = yearly_totals(star)
    return totals.select(
        "year",
        "total_gross_millions",
        (F.col("total_gross_millions") - F.lag("total_gross_millions").over(w)).cast(DEC).alias("change"),
    )


def revenue_spikes(star: DataFrame, factor: float = 2.0, years_back: int = 3) -> DataFrame:
    """Years whose gross exceeds ``factor`` times the mean of the previous years present."""
    w = Window.orderBy("year").rangeBetween(-years_back, -1)
    totals = yearly_totals(star)
    with_base = totals.withColumn("baseline", F.avg("total_gross_millions").over(w).cast("double"))
    return with_base.select(
        "year",
        "total_gross_millions",
        "baseline",
        F.coalesce(
            F.col("baseline").isNotNull() & (F.col("total_gross_millions").cast("double") > factor * F.col("baseline")),
            F.lit(False),
        ).alias("is_spike"),
    )


def decade_waterfall(star: DataFrame) -> DataFrame:
    """Gross per decade with the running total before and after it."""
    totals = (
        star.filter(F.col("year").isNotNull())
        .groupBy(decade("year").alias("decade"))
        .agg(total_gross().alias("total_gross_millions"))
    )
    before = Window.orderBy("decade").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("total_gross_millions").over(before), F.lit(0)).cast(DEC)
    return (
        totals.withColumn("running_start", start)
        .withColumn("running_end", (F.col("running_start") + F.col("total_gross_millions")).cast(DEC))
        .orderBy("decade")
    )


def director_timeline(star: DataFrame) -> DataFrame:
    """Per director and year: output, mean rating, votes, gross and a running film count."""
    yearly = (
        star.filter(F.col("year").isNotNull())
        .groupBy(F.col("director").alias("director_name"), "year")
        .agg(
            F.count(F.lit(1)).alias("films"),
            exact_mean_of_decimal("rating").alias("avg_rating"),
            F.sum("votes").cast("bigint").alias("total_votes"),
            total_gross().alias("total_gross_millions"),
        )
    )
    # After aggregation a director has at most one row per distinct year.
    w = Window.partitionBy("director_name").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.withColumn("films_to_date", F.sum("films").over(w).cast("bigint"))


def compare_members(star: DataFrame, directors: Sequence[str] = (), genres: Sequence[str] = ()) -> DataFrame:
    """Two directors and two genres side by side, one row per kind and standard measure.

    Without a choice, the two with the most films are compared, ties by name. A chosen member
    without films has a null name and null values.
    """

    def compared(kind: str, groups: DataFrame, chosen: Sequence[str]) -> DataFrame:
        stats = groups.groupBy("name").agg(*standard_measures())
        if chosen:
            place = F.array_position(F.array(*map(F.lit, chosen)), F.col("name"))
            two = stats.filter(F.col("name").isin(*chosen)).withColumn("_place", place)
        else:
            most_films = [F.col("total_movies").desc(), F.col("name")]
            two = stats.orderBy(*most_films).limit(2).withColumn("_place", F.row_number().over(Window.orderBy(*most_films)))
        values = [F.coalesce(m, F.lit(0)) if m == "total_votes" else F.col(m) for m in STANDARD_MEASURES]
        member = F.struct("name", *(v.cast(DEC).alias(m) for v, m in zip(values, STANDARD_MEASURES, strict=True)))
        sides = two.agg(*(F.max(F.when(F.col("_place") == place, member)).alias(side) for place, side in ((1, "a"), (2, "b"))))
        rows = [
            F.struct(F.lit(kind).alias("kind"), F.lit(m).alias("measure"), *(x for s in "ab" for x in (F.col(f"{s}.name").alias(f"name_{s}"), F.col(f"{s}.{m}").alias(f"value_{s}"))))
            for m in STANDARD_MEASURES
        ]
        return sides.select(F.inline(F.array(*rows)))

    by_director = star.select(F.col("director").alias("name"), *FILM_MEASURES)
    by_genre = film_genres(star).withColumnRenamed("genre_name", "name")
    return compared("director", by_director, directors).unionByName(compared("genre", by_genre, genres))


def compare_decades(star: DataFrame, decades: Sequence[int] = (1990, 2000, 2010)) -> DataFrame:
    """The standard measures for chosen decades side by side, one row per measure.

    One aggregation computes every measure for every decade with conditional aggregates;
    counts and sums are 0 for a decade without films, means null.
    """
    d = decade("year")
    meta = F.coalesce("metascore", F.lit(0).cast("decimal(5,2)"))
    aggs = []
    for dec in decades:
        inside = d == dec
        aggs += [
            F.count_if(inside).cast(DEC).alias(f"total_movies_{dec}"),
            exact_mean_of_decimal(F.when(inside, F.col("rating")), 2, 20).alias(f"avg_rating_{dec}"),
            exact_mean_of_decimal(F.when(inside, meta), 2, 20).alias(f"avg_metascore_{dec}"),
            F.coalesce(F.sum(F.when(inside, F.col("votes"))), F.lit(0)).cast(DEC).alias(f"total_votes_{dec}"),
            F.coalesce(F.sum(F.when(inside, _gross())), F.lit(0)).cast(DEC).alias(f"total_gross_millions_{dec}"),
        ]
    wide = star.agg(*aggs)
    measures = ["total_movies", "avg_rating", "avg_metascore", "total_votes", "total_gross_millions"]
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"), *[F.col(f"{m}_{dec}").cast(DEC).alias(f"d{dec}") for dec in decades]
            )
            for m in measures
        ]
    )
    return wide.select(F.inline(rows))


# ---- genre and actor reports -----------------------------------------------------------------


def genre_decade_heatmap(star: DataFrame) -> DataFrame:
    """Films per (genre, decade) cell; empty cells absent."""
    genres = film_genres(star, "year")
    return genres.groupBy("genre_name", decade("year").alias("decade")).agg(F.count(F.lit(1)).alias("films"))


def genre_trends(star: DataFrame) -> DataFrame:
    """Standard measures per genre and release year."""
    return film_genres(star, "year").groupBy("genre_name", "year").agg(*standard_measures())


def director_genre_stats(star: DataFrame) -> DataFrame:
    """Standard measures per director and genre."""
    genres = film_genres(star, "director")
    return genres.groupBy(F.col("director").alias("director_name"), "genre_name").agg(*standard_measures())


def director_genre_share(star: DataFrame) -> DataFrame:
    """Per director and genre: films, and their share of the director's films.

    A film with several genres counts once in each, so a director's shares can add up to
    more than 1. Both counts are partial-then-final aggregations, so a director with a large
    share of all films is combined where the films are read; the join pairs two aggregates.
    """
    counts = (
        film_genres(star, "director")
        .groupBy(F.col("director").alias("director_name"), "genre_name")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    per_director = star.groupBy(F.col("director").alias("director_name")).agg(
        F.count(F.lit(1)).alias("director_films")
    )
    return counts.join(per_director, "director_name").select(
        "director_name",
        "genre_name",
        "films",
        (F.col("films") / F.col("director_films")).cast("double").alias("share"),
    )


def actor_stats(star: DataFrame) -> DataFrame:
    """Standard measures per exact actor name."""
    return film_actors(star).groupBy("actor_name").agg(*standard_measures())


def movie_vs_genre(star: DataFrame) -> DataFrame:
    """Each rated film against the exact mean rating of each of its genres."""
    genres = reliable_checkpoint(film_genres(star.select("movie_id", "genre", *FILM_MEASURES)))
    means = genres.groupBy("genre_name").agg((F.sum("rating") / F.count("rating")).cast("double").alias("genre_avg"))
    return (
        genres.filter(F.col("rating").isNotNull())
        .join(means, "genre_name")
        .select(
            "movie_id",
            "genre_name",
            "rating",
            "genre_avg",
            (F.col("rating").cast("double") - F.col("genre_avg")).alias("delta"),
        )
    )


def _pairs_within(star: DataFrame, column: str, kind: str, count: str) -> DataFrame:
    """Films per unordered pair of different tokens of a list column.

    Each film's pairs are built inside its own row, from its sorted distinct tokens.
    """

    def with_later(tokens: Column) -> Column:
        later = lambda a, i: F.transform(F.slice(tokens, i + 2, F.size(tokens)), lambda b: F.struct(a.alias("a"), b.alias("b")))
        return F.flatten(F.transform(tokens, later))

    tokens = star.select(F.array_sort(distinct_tokens(column)).alias("tokens")).filter(F.size("tokens") > 1)
    pairs = tokens.select(F.explode(with_later(F.col("tokens"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias(f"{kind}_a"), F.col("p.b").alias(f"{kind}_b")).agg(F.count(F.lit(1)).alias(count))


def genre_pairs(star: DataFrame) -> DataFrame:
    """Films listing both genres, per unordered pair of different genres."""
    return _pairs_within(star, "genre", "genre", "films")


def actor_collaborations(star: DataFrame) -> DataFrame:
    """Shared films per unordered pair of different actors (the collaboration edges)."""
    return _pairs_within(star, "stars", "actor", "shared_movies")


def actor_director_pairs(star: DataFrame) -> DataFrame:
    """Films per (actor, director) pair."""
    return (
        star.select(F.col("director").alias("director_name"), F.explode(distinct_tokens("stars")).alias("actor_name"))
        .groupBy("actor_name", "director_name")
        .agg(F.count(F.lit(1)).alias("films"))
    )


def actor_filmography(star: DataFrame) -> DataFrame:
    """Each actor's films by year (nulls last) then movie_id, numbered 1..n per actor."""
    films = star.select("movie_id", "year", "title", F.explode(distinct_tokens("stars")).alias("actor_name"))
    numbered = number_within_groups(
        films, ["actor_name"], [F.col("year").asc_nulls_last(), F.col("movie_id").asc()], "seq"
    )
    return numbered.select("actor_name", "seq", "movie_id", "year", "title")


def top_actors(star: DataFrame, k: int) -> DataFrame:
    """The k actors with the most star films, ties by name (a top-k over per-actor counts)."""
    counts = (
        star.select(F.explode(distinct_tokens("stars")).alias("actor_name"))
        .groupBy("actor_name")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    return counts.orderBy(F.col("films").desc(), F.col("actor_name").asc()).limit(k)


def filter_by_actors(star: DataFrame, chosen: DataFrame | None = None, top_n: int = 2) -> DataFrame:
    """Films with any, and films with all, of the chosen actors (one row per mode and film).

    ``chosen`` holds a short, user-picked list of names in ``actor_name``, so it is broadcast;
    without it the ``top_n`` actors with the most films are chosen.
    """
    cast_rows = reliable_checkpoint(
        star.select("movie_id", F.explode(distinct_tokens("stars")).alias("actor_name"))
    )
    if chosen is None:
        chosen = (
            cast_rows.groupBy("actor_name")
            .agg(F.count(F.lit(1)).alias("films"))
            .orderBy(F.col("films").desc(), F.col("actor_name").asc())
            .limit(top_n)
        )
    wanted = reliable_checkpoint(chosen.select("actor_name").distinct())
    n = wanted.select(F.count(F.lit(1))).scalar()
    hits = cast_rows.join(F.broadcast(wanted), "actor_name").groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    any_mode = hits.select(F.lit("any").alias("mode"), "movie_id")
    all_mode = hits.filter(F.col("_n") == n).select(F.lit("all").alias("mode"), "movie_id")
    return any_mode.unionByName(all_mode)


def search_movies(star: DataFrame, title: str | None, actor: str | None, genre: str | None) -> DataFrame:
    """Films whose title, some cast token and some genre token contain the given texts.

    Matching lower-cases both sides; a filter given as None is not applied.
    """
    cond = F.lit(True)
    if title is not None:
        cond = cond & contains_ignore_case("title", title)
    if actor is not None:
        cond = cond & F.coalesce(F.exists(split_list("stars"), lambda t: contains_ignore_case(t, actor)), F.lit(False))
    if genre is not None:
        cond = cond & F.coalesce(F.exists(split_list("genre"), lambda t: contains_ignore_case(t, genre)), F.lit(False))
    return star.filter(cond).select("movie_id", "title")


def _sorted_join(c: str) -> Column:
    tokens = F.array_sort(distinct_tokens(c))
    return F.when(F.col(c).isNotNull(), F.array_join(tokens, ", "))


def movie_details(star: DataFrame) -> DataFrame:
    """One card per film: director, measures, and its distinct genres and cast, sorted."""
    return star.select(
        "movie_id",
        "title",
        "year",
        F.col("director").alias("director_name"),
        "rating",
        "votes",
        _gross().alias("gross_millions"),
        _sorted_join("genre").alias("genres"),
        _sorted_join("stars").alias("cast"),
    )


def features(star: DataFrame) -> DataFrame:
    """Each film's feature set: 'g:' genre tokens, 'a:' cast tokens and 'd:' director."""
    g = F.transform(F.coalesce(split_list("genre"), F.array().cast("array<string>")), lambda t: F.concat(F.lit("g:"), t))
    a = F.transform(F.coalesce(split_list("stars"), F.array().cast("array<string>")), lambda t: F.concat(F.lit("a:"), t))
    d = F.array(F.concat(F.lit("d:"), F.col("director")))
    return star.select("movie_id", "director", "stars", F.array_distinct(F.concat(g, a, d)).alias("features"))


def related_movies(star: DataFrame, seeds: DataFrame | None = None, k: int = 10, n_seeds: int = 5) -> DataFrame:
    """For each seed film, the k candidates with the highest Jaccard score over features.

    Candidates share a cast token or the director with the seed. ``seeds`` (a column
    movie_id) is a short list, so its features are broadcast; candidate lookup is a join on
    the shared cast token or director, never a pairing of all films. Without ``seeds`` the
    ``n_seeds`` most-voted films are the seeds. The films are materialised once, since every
    branch below reads them.
    """
    star = reliable_checkpoint(star.select("movie_id", "director", "genre", "stars", "votes"))
    if seeds is None:
        seeds = top_voted_seeds(star, n_seeds)
    seeds = reliable_checkpoint(seeds.select("movie_id"))
    feats = features(star)
    seed_feats = feats.join(F.broadcast(seeds.select("movie_id").distinct()), "movie_id").select(
        F.col("movie_id").alias("seed_id"),
        F.col("director").alias("seed_director"),
        F.col("stars").alias("seed_stars"),
        F.col("features").alias("seed_features"),
    )
    seed_actors = seed_feats.select("seed_id", F.explode(F.array_distinct(split_list("seed_stars"))).alias("actor"))
    film_actors_ = star.select("movie_id", F.explode(distinct_tokens("stars")).alias("actor"))
    by_actor = film_actors_.join(F.broadcast(seed_actors), "actor").select("seed_id", "movie_id")
    by_director = star.select("movie_id", "director").join(
        F.broadcast(seed_feats.select("seed_id", F.col("seed_director").alias("director"))), "director"
    ).select("seed_id", "movie_id")
    candidates = by_actor.unionByName(by_director).distinct().filter(F.col("seed_id") != F.col("movie_id"))
    scored = candidates.join(feats.select("movie_id", "features"), "movie_id").join(
        F.broadcast(seed_feats.select("seed_id", "seed_features")), "seed_id"
    )
    common = F.size(F.array_intersect("features", "seed_features"))
    union = F.size(F.array_union("features", "seed_features"))
    scored = scored.select(
        "seed_id", F.col("movie_id").alias("related_id"), (common / union).cast("double").alias("score")
    )
    w = Window.partitionBy("seed_id").orderBy(F.col("score").desc(), F.col("related_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("seed_id", F.col("rank").cast("int"), "related_id", "score")
    )


def top_voted_seeds(star: DataFrame, n: int = 5) -> DataFrame:
    """The n films with the most votes (null votes excluded, ties by movie_id)."""
    return (
        star.filter(F.col("votes").isNotNull())
        .orderBy(F.col("votes").desc(), F.col("movie_id").asc())
        .limit(n)
        .select("movie_id")
    )


# ---- derived film columns and outliers ------------------------------------------------------


def revenue_per_vote(current: DataFrame, places: int = 4) -> DataFrame:
    """Gross (missing as 0) per vote, exactly divided and rounded half away from zero; 0 without votes."""
    gross = _gross()
    # A wide divisor type keeps about twenty exact decimal places before the final rounding.
    ratio = F.round(gross / F.col("votes").cast("decimal(20,0)"), places)
    value = F.when(F.col("votes").isNull() | (F.col("votes") == 0), F.lit(0)).otherwise(ratio)
    return current.select(
        "movie_id", gross.alias("gross_millions"), "votes", value.cast(f"decimal(10,{places})").alias("revenue_per_vote")
    )


def runtime_category(current: DataFrame, short_below: int = 90, long_above: int = 150) -> DataFrame:
    """'short' under 90 minutes, 'medium' 90 to 150, 'long' above 150; null stays null."""
    r = F.col("runtime_minutes")
    label = F.when(r < short_below, "short").when(r <= long_above, "medium").when(r > long_above, "long")
    return current.select("movie_id", "runtime_minutes", label.alias("runtime_category"))


def mask_columns(current: DataFrame, salt: str, columns: Sequence[str] = ("director", "stars")) -> DataFrame:
    """Replace people's names with a salted SHA-256 digest of the whole field."""
    return current.select("movie_id", *[salted_sha256(c, salt).alias(f"{c}_masked") for c in columns])


def rating_outliers(current: DataFrame, limit: float = 3.0) -> DataFrame:
    """Films whose rating is more than ``limit`` sample deviations from the mean."""
    rated = reliable_checkpoint(current.filter(F.col("rating").isNotNull()).select("movie_id", "rating"))
    stats = rated.select(
        F.struct(
            F.avg(F.col("rating").cast("double")).alias("mean"),
            F.stddev_samp(F.col("rating").cast("double")).alias("sd"),
        )
    ).scalar()
    mean, sd = stats["mean"], stats["sd"]
    z = (F.col("rating").cast("double") - mean) / sd
    return (
        rated.select("movie_id", "rating", F.when(sd.isNotNull() & (sd != 0), z).alias("z_score"))
        .filter(F.abs("z_score") > limit)
    )


def runtime_outliers(current: DataFrame, k: float = 1.5) -> DataFrame:
    """Films whose runtime lies more than ``k`` interquartile ranges outside the quartiles."""
    current = reliable_checkpoint(current.filter(F.col("runtime_minutes").isNotNull()).select("movie_id", "runtime_minutes"))
    quartiles = current.select(F.percentile(F.col("runtime_minutes").cast("double"), [0.25, 0.75])).scalar()
    q1, q3 = quartiles[0], quartiles[1]
    lower = q1 - F.lit(k) * (q3 - q1)
    upper = q3 + F.lit(k) * (q3 - q1)
    fenced = current.filter(F.col("runtime_minutes").isNotNull()).select(
        "movie_id", "runtime_minutes", lower.alias("lower_fence"), upper.alias("upper_fence")
    )
    return fenced.filter(
        (F.col("runtime_minutes") < F.col("lower_fence")) | (F.col("runtime_minutes") > F.col("upper_fence"))
    )


# ---- collaboration network ------------------------------------------------------------------


def cast_membership(star: DataFrame) -> DataFrame:
    """(movie_id, actor_name) edges: each distinct cast token once per film."""
    return star.select("movie_id", F.explode(distinct_tokens("stars")).alias("actor_name"))


def actor_components(star: DataFrame) -> DataFrame:
    """Connected groups of actors linked by shared films, named by their smallest actor."""
    return connected_components(cast_membership(star), "movie_id", "actor_name")


def actor_separation(star: DataFrame) -> DataFrame:
    """Least number of shared-film links from the actor with the most films to every actor."""
    seed = top_actors(star, 1).select("actor_name")
    return hops_from(cast_membership(star), "movie_id", "actor_name", seed).select(
        "actor_name", F.col("hops").cast("int")
    )
