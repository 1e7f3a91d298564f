"""Build the tables for the dashboard's overview, explorer, trend and artist pages from one user's selections."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trackmill.jobs.reports import write_report
from trackmill.plans import artists, charts, explorer, overview, trends
from trackmill.plans.reporting import REPORT_YEARS, Range
from trackmill.schema import AUDIO_FEATURES, CLEANED_TRACKS, EXPLORER_SETTINGS
from trackmill.sources.csv_files import read_cleaned_csv
from trackmill.sources.warehouse import Snapshot
from trackmill.workspace import create_constant_table, materialize, releasing_tables


@dataclass(frozen=True)
class DashboardOptions:
    """Selected artists, explorer filters and scatter axes, and the year range for the trend page."""

    first_artist: str
    second_artist: str | None = None
    genres: Sequence[str] = ()
    years: Range = explorer.DEFAULT_YEARS
    popularity: Range = explorer.DEFAULT_POPULARITY
    axes: Sequence[str] = explorer.DEFAULT_AXES
    trend_years: Range = REPORT_YEARS

    def __post_init__(self) -> None:
        if len(self.axes) != 2 or not set(self.axes) <= set(AUDIO_FEATURES):
            raise ValueError(
                f"The scatter chart's axes must be two of {', '.join(AUDIO_FEATURES)}."
            )


@releasing_tables()
def write_dashboard_report(
    spark: SparkSession,
    export: str,
    location: str,
    choices: DashboardOptions,
    schema: StructType = CLEANED_TRACKS,
) -> Snapshot:
    """Publish the 13 dashboard tables, replacing any previous report. The cleaned CSV `export` is parsed once."""
    # These columns are never null after cleaning, so nulls read from the export were empty strings.
    tracks = read_cleaned_csv(spark, export, schema).fillna(
        "", ["track_id", "track_name", "artist_name", "genre"]
    )
    tracks = materialize(
        tracks.drop("album_name", "country", "label"), "exported-tracks"
    )
    settings_row = (1, list(choices.genres), *choices.years, *choices.popularity)
    settings = create_constant_table(spark, [settings_row], EXPLORER_SETTINGS.toDDL())
    artist_request = artists.build_single_request(
        tracks, choices.first_artist, choices.second_artist
    )
    builders = {
        "dashboard_explorer": lambda: explorer.setting_summaries(tracks, settings),
        "explorer_samples": lambda: explorer.setting_samples(
            tracks, settings, features=choices.axes
        ),
        "explorer_correlations": lambda: explorer.setting_correlations(
            tracks, settings
        ),
        "selector_values": lambda: overview.selector_values(tracks),
        "category_shares": lambda: overview.category_shares(tracks),
        "histogram_by_tier": lambda: charts.histogram_by_tier(tracks),
        "dashboard_overview": lambda: overview.overview_metrics(tracks),
        "top_artists_unrounded": lambda: artists.top_artists_unrounded(tracks),
        "dashboard_trends": lambda: trends.popularity_band(tracks, choices.trend_years),
        "genre_volume": lambda: trends.genre_volume(tracks, choices.trend_years),
        "dashboard_artist_page": lambda: artists.artist_pages(*artist_request),
        "artist_tracks": lambda: artists.artist_tracks(*artist_request),
        "artist_head_to_head": lambda: artists.compare_artists(*artist_request),
    }
    return write_report(spark, location, builders)
