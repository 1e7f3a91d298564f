import json

import pytest

from tests.awkward import make_file_rows
from tests.building import make_raw_track
from trackmill.cli import main
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.warehouse import Snapshot


def test_csv_refresh_sql_and_explore_end_to_end(spark, tmp_path, location, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file in make_file_rows(seed=5):
        (input_dir / file["file_name"]).write_bytes(file["csv_text"].encode())
    main(["refresh", str(input_dir), location, "--format", "deliveries"])
    report = json.loads(capsys.readouterr().out)
    assert sorted(report["outputs"]) == [
        "artists",
        "cleaned_csv",
        "genres",
        "rejected_records",
        "tracks",
    ]

    result_path = str(tmp_path / "answer")
    main(
        [
            "sql",
            location,
            "SELECT sum(track_count) AS tracks FROM genres",
            "--save",
            result_path,
        ]
    )
    assert (
        spark.read.parquet(result_path).first().tracks == report["rows_processed"] > 0
    )

    main(["explore", location, str(tmp_path / "charts")])
    assert "genre_violins" in capsys.readouterr().out


def test_default_refresh_rejects_records_with_extra_fields_and_is_queryable(
    spark, tmp_path, location, capsys
):
    def run_ask_command(*args: str):
        main(["ask", location, *args, "--save", str(tmp_path / args[0])])
        return spark.read.parquet(str(tmp_path / args[0]))

    tracks = [
        make_raw_track(
            track_id=i,
            artist_name=f"Artist {i % 30}",
            genre=["Jazz", "Pop"][i % 2],
            release_date="2021/3/9",
        )
        for i in range(150)
    ]
    lines = [
        TRACK_COLUMNS,
        *(track.values() for track in tracks),
        make_raw_track(track_name="Hello, World").values(),
    ]
    (tmp_path / "load.csv").write_text(
        "\n".join(",".join(map(str, line)) for line in lines)
    )
    main(["refresh", str(tmp_path / "load.csv"), location, "--date-format", "guess"])
    assert json.loads(capsys.readouterr().out)["rows_processed"] == 150
    assert Snapshot(spark, location).read("rejected_records").first().fields[1:3] == [
        "Hello",
        " World",
    ]

    assert run_ask_command("genre_profile", "--genre", "Jazz").first()[:2] == (
        "Jazz",
        75,
    )
    assert run_ask_command("top_artists", "--n", "25").count() == 25
    assert run_ask_command("artist_search", "--text", "TIST 2_").count() == 50
    assert run_ask_command("yearly_trends", "--years", "2021", "2021").first()[:2] == (
        2021,
        150,
    )


@pytest.mark.usefixtures("spark")
def test_profile_supports_non_track_tables(tmp_path, location, capsys):
    (tmp_path / "venues.csv").write_text("Venue Name,City\nOld Mill,NA\nOld Mill,NA\n")
    main(["profile", str(tmp_path / "venues.csv"), location])
    assert "venue_name" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_lists_and_runs_query(small_data, capsys):
    main(["list"])
    assert "tier_distribution" in capsys.readouterr().out
    main(["query", "tier_distribution", small_data])
    assert "Medium" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("query no_such_query .", "there is no query 'no_such_query'"),
        ("query top_genres . --output x", "top_genres writes no tables"),
        ("ask . genre_profile", "missing a required argument: 'genre'"),
        ("ask . tier_distribution --n 3", "unexpected keyword argument 'n'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
