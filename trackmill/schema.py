"""Schemas for the input tables and for tracks at each pipeline stage."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The 19 raw track columns, in order.
_TRACK_TYPES = {
    "track_id": StringType(),
    "track_name": StringType(),
    "artist_name": StringType(),
    "album_name": StringType(),
    "release_date": StringType(),
    "genre": StringType(),
    "duration_ms": LongType(),
    "popularity": LongType(),
    "danceability": DoubleType(),
    "energy": DoubleType(),
    "key": LongType(),
    "loudness": DoubleType(),
    "mode": LongType(),
    "instrumentalness": DoubleType(),
    "tempo": DoubleType(),
    "stream_count": LongType(),
    "country": StringType(),
    "explicit": LongType(),
    "label": StringType(),
}

RAW_TRACKS = _build_schema(**_TRACK_TYPES)
PARTNER_TRACKS = _build_schema(load_id=LongType(), **_TRACK_TYPES)
CATALOGUE_TRACKS = _build_schema(
    **_TRACK_TYPES | {"release_date": DateType(), "explicit": BooleanType()}
)
TRACK_UPDATES = _build_schema(
    update_id=LongType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
    **_TRACK_TYPES,
)
TRACK_FILES = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampType(),
    csv_text=StringType(),
)
ARTIST_REQUESTS = _build_schema(
    request_id=LongType(), first_artist=StringType(), second_artist=StringType()
)
ARTIST_SEARCHES = _build_schema(search_id=LongType(), search_text=StringType())
EXPLORER_SETTINGS = _build_schema(
    setting_id=LongType(),
    genres=ArrayType(StringType()),
    year_from=IntegerType(),
    year_to=IntegerType(),
    popularity_from=IntegerType(),
    popularity_to=IntegerType(),
)

# Schema after cleaning. Long columns become doubles because an imputed median can be fractional.
CLEANED_TRACKS = _build_schema(
    **{
        field.name: DoubleType() if field.dataType == LongType() else field.dataType
        for field in CATALOGUE_TRACKS
    },
    release_year=IntegerType(),
    release_month=IntegerType(),
    duration_min=DoubleType(),
    popularity_tier=StringType(),
    energy_level=StringType(),
    is_danceable=BooleanType(),
    stream_millions=DoubleType(),
)

TRACK_COLUMNS = tuple(_TRACK_TYPES)

# Column order of the published tracks table: each derived column follows its source column.
PUBLISHED_TRACK_COLUMNS = (
    "track_id",
    "track_name",
    "artist_name",
    "album_name",
    "release_date",
    "release_year",
    "release_month",
    "genre",
    "duration_ms",
    "duration_min",
    "popularity",
    "popularity_tier",
    "danceability",
    "is_danceable",
    "energy",
    "energy_level",
    "key",
    "loudness",
    "mode",
    "instrumentalness",
    "tempo",
    "stream_count",
    "stream_millions",
    "country",
    "explicit",
    "label",
)

# Audio features, the subset in the range [0, 1], and the candidate predictors of popularity.
AUDIO_FEATURES = ("danceability", "energy", "loudness", "instrumentalness", "tempo")
UNIT_INTERVAL_FEATURES = ("danceability", "energy", "instrumentalness")
PREDICTORS = (*AUDIO_FEATURES, "duration_min")

# Placeholder for missing text values.
UNKNOWN = "Unknown"
