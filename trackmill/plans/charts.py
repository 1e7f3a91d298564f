"""Datasets for the distribution charts: histograms, box plots, densities and scatter plot samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.features import popularity_cohort
from trackmill.functions.sql import string_array_literal
from trackmill.operators.density import contour_levels, density_curves, density_grids
from trackmill.operators.distributions import box_stats, histogram
from trackmill.operators.quantiles import quantiles
from trackmill.operators.sampling import (
    count_by_fingerprint,
    draw_samples,
    fetch_sampled_rows,
)
from trackmill.operators.series import count_values, melt, with_feature_names, tally
from trackmill.operators.skew import join_lookup
from trackmill.plans.artists import artist_popularity_stats
from trackmill.plans.cells import rollup_tracks, count_tracks
from trackmill.plans.genres import largest_genres
from trackmill.schema import AUDIO_FEATURES
from trackmill.workspace import create_constant_table, materialize, settle

# Number of bins in each histogram.
FEATURE_BINS = {"popularity": 50, "duration_min": 60}
COHORT_BINS = 30

PAIR_PLOT_FEATURES = ("danceability", "energy", "instrumentalness", "tempo")

# Sample size and seed for each scatter plot. The genre scatter samples only the largest genres.
CHART_SAMPLES = {
    "tier_scatter": (5000, 42),
    "genre_scatter": (3000, 42),
    "pair_plot": (2000, 42),
    "duration_scatter": (8000, 1),
}

_BOX_STAT_COLUMNS = ("q1", "median", "q3", "whisker_low", "whisker_high")


def shared_value_counts(tracks: DataFrame) -> DataFrame:
    """Compute value counts that can replace `tracks` as input to histograms, box plots, tier densities and violins."""
    features = ("popularity", *PAIR_PLOT_FEATURES, "loudness", "duration_min")
    # Only popularity is charted by genre, and only the pair plot's features by tier.
    genre = F.expr("IF(feature_no = 0, genre, NULL) AS genre")
    tier = F.expr(
        f"IF(feature_no BETWEEN 1 AND {len(PAIR_PLOT_FEATURES)}, popularity_tier, NULL) AS popularity_tier"
    )
    grouped = melt(tracks, features, by=["popularity_tier", "genre"]).groupBy(
        tier, genre, "feature_no", "value"
    )
    return with_feature_names(grouped.agg(F.expr("count(*) AS weight")), features)


def feature_histograms(tracks: DataFrame) -> DataFrame:
    """Compute popularity and duration histograms, each with its mean and exact median."""
    value_counts = tally(tracks, list(FEATURE_BINS))
    medians = quantiles(value_counts, ["feature"], {"median": 0.5}).select(
        "feature", "median"
    )
    bins = histogram(value_counts, ["feature"], _feature_bins()).withColumnRenamed(
        "count", "track_count"
    )
    return bins.join(medians, "feature")


def histogram_curves(tracks: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute density curves to overlay on `feature_histograms`, scaled to the bar heights."""
    curves = density_curves(
        tally(tracks, list(FEATURE_BINS)), ["feature"], num_points, cut=0
    )
    height = F.expr("density * value_count * (maximum - minimum)") / _feature_bins()
    return curves.select(
        "feature", "point_no", "x", _zero_if_negligible(height).alias("height")
    )


def histogram_by_tier(
    tracks: DataFrame, num_bins: int = FEATURE_BINS["popularity"]
) -> DataFrame:
    """Compute a popularity histogram per tier, using the same bin edges for all tiers."""
    value_counts = tally(
        tracks.dropna(subset="popularity_tier"), ["popularity"], by=["popularity_tier"]
    )
    bin_counts = histogram(
        value_counts, ["feature"], num_bins, split=["popularity_tier"]
    )
    return bin_counts.drop("feature", "mean").withColumnRenamed("count", "track_count")


def artist_cohort_histograms(
    tracks: DataFrame, num_bins: int = COHORT_BINS
) -> DataFrame:
    """Compute histograms of popularity stddev for prolific artists and of popularity for one-track artists."""
    artist_stats = artist_popularity_stats(tracks).filter("cohort != 'other'")
    measures = artist_stats.selectExpr(
        "cohort", "IF(cohort = 'prolific', std_pop, avg_pop) AS measure"
    )
    value_counts = materialize(
        count_values(measures, ["measure"], by=["cohort"]), "tally"
    )
    return (
        histogram(value_counts, ["cohort"], num_bins)
        .drop("mean")
        .withColumnRenamed("count", "artist_count")
    )


def feature_boxes(
    tracks: DataFrame, features: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Compute `box_stats` for each feature that has values, as input to `box_summary` and `outlying_points`."""
    return settle(box_stats(tally(tracks, features), ["feature"]), "boxes")


def box_summary(
    boxes: DataFrame, features: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Return one row of box plot statistics per feature, including features with no values."""
    joined = create_constant_table(
        boxes.sparkSession, zip(features), "feature string"
    ).join(boxes, "feature", "left")
    stats = joined.select("feature", "value_count", *_BOX_STAT_COLUMNS, "outlier_count")
    return stats.fillna(0, ["value_count", "outlier_count"])


def outlying_points(
    tracks: DataFrame, boxes: DataFrame, features: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Return every value outside its box plot fences, with its feature and track ID."""
    values = with_feature_names(melt(tracks, features, by=["track_id"]), features)
    outliers = join_lookup(values, boxes, ["feature"]).filter(
        "value NOT BETWEEN lower_fence AND upper_fence"
    )
    return outliers.select("feature", "track_id", "value")


def tier_feature_densities(
    tracks: DataFrame,
    features: Sequence[str] = PAIR_PLOT_FEATURES,
    num_points: int = 200,
) -> DataFrame:
    """Compute each feature's density per tier, scaled so that its three curves have a total area of 1."""
    value_counts = tally(
        tracks.dropna(subset="popularity_tier"), features, by=["popularity_tier"]
    )
    totals = value_counts.groupBy("feature").agg(F.expr("sum(weight) AS feature_total"))
    curves = density_curves(
        value_counts, ["feature", "popularity_tier"], num_points, cut=3
    ).join(totals, "feature")
    density = _zero_if_negligible(F.expr("density * value_count / feature_total"))
    return curves.select(
        "feature", "popularity_tier", "point_no", "x", density.alias("density")
    )


def genre_violins(
    tracks: DataFrame, k: int = 5, num_points: int = 100, cells: DataFrame | None = None
) -> DataFrame:
    """Compute popularity density and box plot statistics for the `k` largest genres, ranked from `cells` if given."""
    genres = settle(
        largest_genres(tracks if cells is None else cells, k), "largest-genres"
    )
    keys = ["genre", "place"]
    value_counts = tally(
        join_lookup(tracks, genres, ["genre"]), ["popularity"], by=keys
    )
    violins = density_curves(value_counts, keys, num_points, cut=2).join(
        box_stats(value_counts, keys), keys
    )
    return violins.select(
        *keys,
        "point_no",
        "x",
        _zero_if_negligible(F.col("density")).alias("density"),
        *_BOX_STAT_COLUMNS,
    )


def dance_energy_density(tracks: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute the 2D density of danceability and energy for popular and unpopular tracks."""
    cohorts = tracks.withColumn("cohort", popularity_cohort())
    return density_grids(cohorts, "danceability", "energy", ["cohort"], num_points)


def dance_energy_contours(
    tracks: DataFrame, num_levels: int = 8, lowest_mass: float = 0.05
) -> DataFrame:
    """Compute the contour levels for plotting `dance_energy_density`."""
    return contour_levels(
        dance_energy_density(tracks), ["cohort"], num_levels, lowest_mass
    )


def chart_samples(
    tracks: DataFrame,
    samples: Mapping[str, tuple[int, int]] = CHART_SAMPLES,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Draw the random samples for all scatter plots together. Passing the tracks' rollup as `cells` saves a scan."""
    projected = tracks.select(
        "track_id", "genre", "duration_ms", "popularity", *PAIR_PLOT_FEATURES
    )
    if cells is None:
        cells = settle(rollup_tracks(tracks, ["genre"], features=()), "genre-cells")
    in_large_genre = F.col("genre").isin(
        [row.genre for row in largest_genres(cells).collect()]
    )
    total_count, large_genre_count = cells.agg(
        count_tracks(cells), count_tracks(cells, in_large_genre)
    ).first()
    sample_specs = create_constant_table(
        tracks.sparkSession,
        [
            (name, large_genre_count if name == "genre_scatter" else total_count, *spec)
            for name, spec in samples.items()
        ],
        "sample_name string, pool_size bigint, sample_size int, seed int",
    )
    pools = (
        count_by_fingerprint(projected, ["genre"])
        .selectExpr("*", f"explode({string_array_literal(samples)}) AS sample_name")
        .filter((F.col("sample_name") != "genre_scatter") | in_large_genre)
    )
    sampled = draw_samples(
        join_lookup(pools, sample_specs, ["sample_name"]), by=["sample_name"]
    )
    return fetch_sampled_rows(sampled, projected).select(
        "sample_name", "draw_no", *projected.columns
    )


def _feature_bins() -> Column:
    cases = " ".join(
        f"WHEN '{feature}' THEN {num_bins}"
        for feature, num_bins in FEATURE_BINS.items()
    )
    return F.expr(f"CASE feature {cases} END")


def _zero_if_negligible(height: Column) -> Column:
    """Replace negligible values in the tail of a curve with 0."""
    return F.when(height < 1e-9, 0.0).otherwise(height)
