"""Small synthetic tables of edge cases: ties, rounding boundaries, missing values and unusual text.

The data is skewed: a third of the tracks belong to one artist, and one row is heavily duplicated.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from tests.building import NAN, NEW_YEAR, append_rows, make_file_row
from trackmill.schema import TRACK_COLUMNS

ARTISTS = [
    "Velmora",
    "velmora",
    " Vel",
    "Éa",
    "E\u0301a",
    "🌙 Nox",
    "\ufffd",
    "a_c",
    "ABC",
    "50% \\ off",
    "Unknown",
    "",
]
GENRES = [
    "Pop",
    "Pop",
    "pop",
    "Pop ",
    "Rock",
    "Jazz",
    "Metal",
    "Hip-Hop",
    "Unknown",
    "O'Folk \\",
    "Électro",
]
TITLES = [
    "Plain",
    'Say "hi", twice',
    "Two\nlines",
    "CR\r\nLF",
    " padded ",
    "back\\slash\\",
    "NA",
    "",
    "#1",
    '"',
]
DATES = [
    "2020-02-30",
    "2020-2-3",
    "0000-01-01",
    "2021",
    "03/04/2021",
    " 2020-01-01",
    "2020-01-01\n",
    "2020-01-01T10",
]

NUMBERS = {
    "duration_ms": [
        -1,
        0,
        300,
        900,
        119_000,
        119_700,
        119_800,
        180_300,
        200_001,
        240_000,
        359_700,
        4_000_000,
    ],
    "popularity": [-1, 0, 10, 33, 34, 50, 50, 51, 66, 67, 90, 100, 104],
    "danceability": [0.0, 0.5, 0.501, 0.5005, 0.6, 0.601, 0.1 + 0.2, 0.9995, 1.0, 1.02],
    "energy": [-0.01, -0.005, -0.0, 0.0, 0.33, 0.331, 0.4, 0.66, 0.7775, 1.0, 1.01],
    "key": [-1, 0, 5, 11],
    "loudness": [-60.0, -10.005, -9.995, -8.125, -7.0, -0.004, 1.8],
    "mode": [0, 1],
    "instrumentalness": [0.0, 0.0, 1e-7, 0.000101, 0.0005, 0.123456789012, 0.99],
    "tempo": [0.0, 50.0, 99.95, 100.05, 120.0, 120.25, 200.0, 243.5],
    "stream_count": [0, 125_000, 375_000, 1_005_000, 2_000_001, 5_000_000_000],
}

SETTINGS = [
    (["Pop", "Rock", "Pop"], 2015, 2025, 0, 100),
    ([], -(2**31), 2**31 - 1, -5, 200),
    (None, 2020, 2020, 50, 50),
    (["Sea Shanty"], 2015, 2025, 0, 100),
    (["Jazz", None], 1000, 1850, 0, 100),
    ([], 2025, 2015, 0, 100),
]
SEARCHES = [
    "vel",
    "VELMORA",
    "é",
    "É",
    "a_c",
    "%",
    "",
    None,
    "\\",
    "_ nox",
    "🌙_n",
    "50%off",
    "(",
    "nobody",
    "vel",
]


def make_raw_rows(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)

    def make_row(index: int) -> dict:
        year = rng.choice(
            [1800, 2014, 2015, 2016, 2018, 2020, 2020, 2023, 2024, 2025, 2026]
        )
        row = {name: rng.choice(values) for name, values in NUMBERS.items()} | {
            "track_id": rng.choice([f"t{index}"] * 6 + ["t0", "T0", "Unknown"]),
            "track_name": rng.choice(TITLES),
            "artist_name": rng.choice(
                [
                    "Many Hands",
                    rng.choice(ARTISTS),
                    rng.choice([f"Solo {index}", "Duo"]),
                ]
            ),
            "album_name": rng.choice(TITLES),
            "release_date": rng.choice(
                [f"{year}-01-01", f"{year}-12-31", f"{year}-06-15"] * 3
                + [rng.choice(DATES)]
            ),
            "genre": rng.choice(GENRES),
            "country": rng.choice(["Norvale", "norvale", "Isles, The"]),
            "explicit": rng.choice([0, 0, 1, 2]),
            "label": rng.choice(["Tern Records", ""]),
        }
        null_columns = rng.sample(
            TRACK_COLUMNS, rng.choice([0] * 8 + [1, 1, 2, 3, 10, 11, 19])
        )
        return row | {
            name: rng.choice([None, NAN]) if isinstance(row[name], float) else None
            for name in null_columns
        }

    rows = [make_row(index) for index in range(count)]
    rows += rng.sample(rows, count // 10) + rows[:1] * (count // 5)
    return rng.sample(rows, len(rows))


def make_stored_rows(count: int, seed: int) -> list[dict]:
    def to_stored_row(row: dict) -> dict:
        fill_columns = ("track_id", "track_name", "artist_name", "album_name", "genre")
        has_valid_date = row["release_date"] not in [None, *DATES]
        return (
            row
            | {name: "Unknown" for name in fill_columns if row[name] is None}
            | {
                "release_date": (
                    date.fromisoformat(row["release_date"]) if has_valid_date else None
                ),
                "explicit": bool(row["explicit"]),
            }
        )

    return [to_stored_row(row) for row in make_raw_rows(count, seed)]


def make_update_rows(count: int, seed: int) -> list[dict]:
    """Generate update messages with tied or null timestamps, late arrivals and duplicate deliveries."""
    rng = random.Random(seed)
    messages = []
    for update_id, row in enumerate(
        make_raw_rows(count, seed) + make_raw_rows(count, seed + 1)
    ):
        changed_at = NEW_YEAR + timedelta(hours=rng.choice([0, 12, 23, 24, 100, 1000]))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(days=-2),
            ]
        )
        timestamps = {
            "changed_at": rng.choice([changed_at] * 5 + [None]),
            "received_at": changed_at + delay,
        }
        messages.append({"update_id": update_id} | timestamps | row)
    messages += rng.sample(messages, count // 5) + messages[:1] * (count // 2)
    return rng.sample(messages, len(messages))


def make_file_rows(seed: int) -> list[dict]:
    rng = random.Random(seed)
    layouts = [
        {name: name for name in TRACK_COLUMNS},
        {
            f" {name.replace('_', '  ').upper()}? ": name
            for name in reversed(TRACK_COLUMNS)
        },
        {"": "key", "Genre ": "label", "Tempo (BPM)": "tempo"}
        | {name: name for name in TRACK_COLUMNS[:14]},
    ]
    files = []
    for file_id in range(9):
        layout, buffer = layouts[file_id % 3], io.StringIO()
        quoting = csv.QUOTE_ALL if file_id % 4 == 0 else csv.QUOTE_MINIMAL
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(layout)
        for row in make_raw_rows(20, seed + file_id):
            fields = [
                rng.choice([row[name]] * 20 + ["N/A", "3:41", "TRUE", " 7.0 "])
                for name in layout.values()
            ]
            writer.writerow(
                rng.choice([fields] * 8 + [fields[:12], [*fields, "extra"], []])
            )
        files.append(
            make_file_row(file_id, "\ufeff" * (file_id % 2) + buffer.getvalue())
        )
    return [
        *files,
        make_file_row(20, files[0]["csv_text"].rstrip()),
        make_file_row(21, "track_id\n"),
        make_file_row(22, ""),
    ]


def write_edge_case_tables(data_dir: Path) -> None:
    artist_names = [*ARTISTS, "Many Hands", "Many Hands", "Nobody"]
    setting_fields = (
        "genres",
        "year_from",
        "year_to",
        "popularity_from",
        "popularity_to",
    )
    tables = {
        "catalogue_tracks": make_stored_rows(400, seed=1),
        "raw_tracks": make_raw_rows(400, seed=2),
        "partner_tracks": [
            row | {"load_id": i % 3} for i, row in enumerate(make_raw_rows(200, seed=4))
        ],
        "track_updates": make_update_rows(100, seed=3),
        "track_files": make_file_rows(seed=5),
        "artist_requests": (
            {
                "request_id": i,
                "first_artist": name,
                "second_artist": [None, name, artist_names[-i]][i % 3],
            }
            for i, name in enumerate(artist_names)
        ),
        "artist_searches": (
            {"search_id": i, "search_text": text} for i, text in enumerate(SEARCHES)
        ),
        "explorer_settings": (
            dict(zip(setting_fields, setting, strict=True), setting_id=i)
            for i, setting in enumerate(SETTINGS)
        ),
    }
    for name, rows in tables.items():
        append_rows(data_dir, name, rows)
