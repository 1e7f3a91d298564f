"""Analysis jobs that publish a track-level table and return a summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmill.operators.clustering import fit_kmeans
from trackmill.operators.outliers import filter_inliers
from trackmill.operators.trimming import steps_until_stable
from trackmill.plans import charts, models
from trackmill.plans.outliers import TRIMMED_COLUMNS, removal_audit
from trackmill.sources.warehouse import publish
from trackmill.workspace import run_concurrently, compact_for_write, releasing_tables


def write_outliers(tracks: DataFrame, location: str) -> DataFrame:
    """Publish audio feature outliers as `outlying_points` and return the box plot statistics."""
    box_stats = charts.feature_boxes(tracks)
    publish(
        location,
        outlying_points=compact_for_write(charts.outlying_points(tracks, box_stats)),
    )
    return charts.box_summary(box_stats)


@releasing_tables()
def write_trimmed_tracks(
    tracks: DataFrame, location: str, columns: Sequence[str] = TRIMMED_COLUMNS
) -> DataFrame:
    """Iteratively remove outliers until none remain, publish `trimmed_tracks` and return a per-step audit."""
    steps = steps_until_stable(tracks, columns)
    audit, _ = run_concurrently(
        tracks.sparkSession,
        lambda: removal_audit(tracks, steps),
        lambda: publish(location, trimmed_tracks=filter_inliers(tracks, steps)),
    )
    return audit.selectExpr(
        f"int((step_no - 1) DIV {len({step.column for step in steps})} + 1) AS round_no",
        "column_name",
        "lower_fence",
        "upper_fence",
        "rows_removed",
        "rows_left",
    )


def write_clusters(tracks: DataFrame, location: str, k: int = 5) -> DataFrame:
    """Cluster tracks by tempo and energy with k-means, publish `track_clusters` and return a cluster summary."""
    features = models.CLUSTER_FEATURES
    points = models.filter_finite(tracks, features).select(
        "track_id", "genre", *features
    )
    model = fit_kmeans(points, features, k)
    assignments = publish(location, track_clusters=model.assign(points)).read(
        "track_clusters"
    )
    return models.cluster_summary(assignments, model)
