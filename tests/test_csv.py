"""Tests for reading and writing CSV. All malformed input is synthetic."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import (
    catalogue,
    make_file_row,
    make_partitioned_df,
    make_stored_track,
    make_input_df,
)
from tests.comparing import assert_same_rows
from trackmill.functions import csv_text
from trackmill.jobs.loads import load_files
from trackmill.plans.deliveries import infer_column_types, preview_records
from trackmill.sources import csv_files, deliveries

tricky_text = st.text(st.sampled_from(list('a,"\\\r\n #\té🌙\ufeff \x00')), max_size=6)


def files(spark, *contents: str):
    return make_input_df(
        spark,
        "track_files",
        [make_file_row(file_id, text) for file_id, text in enumerate(contents)],
    )


@given(
    st.lists(st.lists(tricky_text, min_size=1, max_size=4), min_size=100, max_size=150)
)
def test_record_splitting_round_trips_csv_writer_output(spark, records):
    contents = []
    for line_end, quoting in [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
            [["a", "b", "c"], *records]
        )
        contents.append(buffer.getvalue())
    assert_same_rows(
        deliveries.split_files_into_records(files(spark, *contents)).drop("positions"),
        [
            (file_id, i, fields, len(fields) <= 3)
            for file_id in (0, 1)
            for i, fields in enumerate(records, 1)
        ],
    )
    assert_same_rows(
        deliveries.find_overlong_records(files(spark, *contents, "", "a,b")),
        [
            (file_id, i, fields)
            for file_id in (0, 1)
            for i, fields in enumerate(records, 1)
            if len(fields) > 3
        ],
    )


def test_each_file_is_parsed_with_its_own_header(spark, location):
    snapshot = load_files(
        files(
            spark,
            '\ufeff\n"Track\nID",Genre ,genre,Tempo (BPM)\r\n\r\na,Pop,Rock,120\r\nb,NA\r\nc,x,y,z,more\r\n7" disc,""',
            '\ufeff"explicit,",track_id\n TRUE ,d\nfalse,e\n1.0, f \nyes,g\n',
        ),
        location,
    )
    assert_same_rows(
        snapshot.read("raw_tracks").select(
            "file_id", "record_no", "track_id", "genre", "tempo", "explicit"
        ),
        [
            (0, 1, "a", "Pop", None, None),
            (0, 2, "b", None, None, None),
            (0, 4, '7" disc', None, None, None),
            (1, 1, "d", None, None, 1),
            (1, 2, "e", None, None, 0),
            (1, 3, " f ", None, None, 1),
            (1, 4, "g", None, None, None),
        ],
    )
    assert snapshot.read("rejected_records").collect() == [
        (0, 3, ["c", "x", "y", "z", "more"])
    ]


def test_record_numbers_are_consecutive_across_slices(spark):
    record_count = 3 * deliveries.RECORDS_PER_SLICE + 1
    long_title = 'a ""b"",\n' * 50_000
    text = (
        "popularity,track_name\n"
        + "\n".join(map(str, range(1, record_count + 1)))
        + f',"{long_title}"'
    )
    accepted_df = deliveries.select_accepted_records(
        deliveries.parse_files(files(spark, text))
    )
    assert_same_rows(
        accepted_df.select("record_no", "popularity"),
        [(i, i) for i in range(1, record_count + 1)],
    )
    assert accepted_df.dropna(
        subset="track_name"
    ).first().track_name == long_title.replace('""', '"')


def test_parses_bigint_and_double_values(spark):
    cases = {
        "57": (57, 57.0),
        " +57.0 ": (57, 57.0),
        "57.": (57, 57.0),
        "5.7e1": (57, 57.0),
        "-.0": (0, 0.0),
        "0e99": (0, 0.0),
        "57.5": (None, 57.5),
        "1e-30": (None, 1e-30),
        "57.0000000000000000000001": (None, 57.0),
        "9007199254740993.0": (2**53 + 1, 2.0**53),
        "-9223372036854775808": (-(2**63), -(2.0**63)),
        "9223372036854775808": (None, 2.0**63),
        **dict.fromkeys(
            [
                "3:41",
                "1,5",
                "True",
                "1d",
                "0x10",
                "Infinity",
                "1 2",
                "٣",
                "5\n",
                ".",
                "e5",
            ],
            (None, None),
        ),
    }
    text = F.col("text")
    parsed_df = make_partitioned_df(spark, text=list(cases)).select(
        text, csv_text.parse_bigint(text), csv_text.parse_double(text)
    )
    assert {
        text: (as_bigint, as_double)
        for text, as_bigint, as_double in parsed_df.collect()
    } == cases


def test_types_are_inferred_from_all_accepted_values(spark):
    text = "a,b,c,d,e,f\n1,1,true,1,NA,9223372036854775808\n -2 ,57.0,FALSE,true\nx,x,x,x,x,x,x\n"
    assert_same_rows(
        infer_column_types(files(spark, text)).select(
            "column_name", "value_count", "inferred_type"
        ),
        [
            ("a", 2, "bigint"),
            ("b", 2, "double"),
            ("c", 2, "boolean"),
            ("d", 2, "string"),
            ("e", 0, "empty"),
            ("f", 1, "double"),
        ],
    )


def test_preview_shows_small_input_in_both_head_and_tail(spark):
    preview_df = preview_records(
        files(spark, "track_id\n", "track_id\na\nb,rejected\n", "track_id\nc")
    )
    expected = [("head", 0, "a"), ("head", 1, "c"), ("tail", 0, "a"), ("tail", 1, "c")]
    assert_same_rows(preview_df.select("side", "row_no", "track_id"), expected)


@given(st.lists(tricky_text, min_size=150, max_size=200))
def test_export_round_trip_preserves_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("export"))
    tracks_df = catalogue(
        spark, [make_stored_track(track_id=text, label=text) for text in texts]
    )
    csv_files.write_cleaned_csv(tracks_df, path)
    reloaded_df = csv_files.read_cleaned_csv(spark, path, tracks_df.schema)
    assert_same_rows(
        reloaded_df.select("track_id", "label"),
        [(text or None, text or None) for text in texts],
    )


def test_export_overwrites_previous_output_and_unknown_tiers_read_as_null(
    spark, location
):
    tracks_df = catalogue(spark, [make_stored_track()]).withColumn(
        "popularity_tier", F.lit("Huge")
    )
    for _ in range(2):
        csv_files.write_cleaned_csv(tracks_df, location)
    reloaded_df = csv_files.read_cleaned_csv(spark, location)
    assert reloaded_df.select("popularity_tier", "energy_level").collect() == [
        (None, "Medium")
    ]


@pytest.fixture
def plain_csv(tmp_path) -> str:
    path = tmp_path / "load.csv"
    path.write_text(
        'Track Name,Popularity,Tempo,Live?,Notes\n"x ""q"", y",57,1.5,True,\n"two\nlines",NA,2,false,\nNone,3,,,\n'
    )
    return str(path)


def test_raw_csv_is_mapped_to_track_schema(spark, plain_csv):
    assert_same_rows(
        csv_files.read_raw_csv(spark, plain_csv).select(
            "track_name", "popularity", "tempo", "genre"
        ),
        [
            ('x "q", y', 57, 1.5, None),
            ("two\nlines", None, 2.0, None),
            (None, 3, None, None),
        ],
    )
    assert (
        csv_files.read_raw_csv(spark, plain_csv, missing_tokens=[])
        .filter("track_name = 'None'")
        .count()
        == 1
    )


@pytest.mark.parametrize("index", ["", ","])
def test_columns_are_matched_by_name_across_files(spark, tmp_path, index):
    (tmp_path / "a b.csv").write_text(
        f"{index}track_id,artist_name,genre\n{index}t1,Ann,Pop\n"
    )
    (tmp_path / "c.csv").write_text(
        f"{index}track_id,genre,artist_name\n{index}t2,Rock,Bob\n"
    )
    tracks_df = csv_files.read_raw_csv(spark, str(tmp_path))
    assert_same_rows(
        tracks_df.select("artist_name", "genre"), [("Ann", "Pop"), ("Bob", "Rock")]
    )


@pytest.mark.parametrize("cell", ["t1", '"t\n1"'])
@pytest.mark.parametrize(
    "text", [",Track ID\n0,{}\n", "\ufeffTrack ID,Genre\r\n{},Pop\r\n"]
)
def test_index_column_and_byte_order_mark_are_ignored(spark, tmp_path, text, cell):
    (tmp_path / "load.csv").write_bytes(text.format(cell).encode())
    assert csv_files.read_raw_csv(spark, str(tmp_path)).first().track_id == cell.strip(
        '"'
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("title", ['one "line"', "two\nlines"])
def test_records_with_extra_fields_are_rejected_or_raise(
    spark, tmp_path, title, line_end
):
    templates = [
        [title, "Ann"],
        [title],
        ["Hello", " World", "Ann"],
        [title, "x" * 2000, "", ""],
    ]
    records = [[f"t{i}", *templates[i % 4]] for i in range(4000)]
    with open(tmp_path / "load.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["track_id", "track_name", "artist_name"], *records]
        )
    parsed_df = csv_files.parse_raw_csv(spark, str(tmp_path))
    assert_same_rows(
        deliveries.rejected_records(parsed_df),
        [("load.csv", row) for row in records if len(row) > 3],
    )
    accepted_df = deliveries.select_accepted_records(parsed_df).select("track_id")
    assert_same_rows(accepted_df, [row[:1] for row in records if len(row) <= 3])
    with pytest.raises(Exception, match="load.csv has more fields than its header"):
        csv_files.read_raw_csv(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    ("title", "is_split"),
    [('"a ""b"", c"', True), ('7" disc', True), ('"a\nb"', False)],
)
def test_file_is_split_into_partitions_unless_it_has_multiline_fields(
    spark, tmp_path, title, is_split
):
    lines = [
        "",
        "popularity,track_name",
        *(f"{i},x" for i in range(3000)),
        f"3000,{title}",
    ]
    (tmp_path / "load.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    rows = (
        csv_files.read_raw_csv(session, str(tmp_path))
        .selectExpr("popularity", "spark_partition_id()")
        .collect()
    )
    assert sorted(popularity for popularity, _ in rows) == list(range(3001))
    assert (len({partition_id for _, partition_id in rows}) > 1) == is_split


def test_reads_csv_with_inferred_schema(spark, plain_csv):
    df = csv_files.read_csv_with_inferred_schema(spark, plain_csv)
    assert df.columns == ["track_name", "popularity", "tempo", "live", "notes"]
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "double",
    ]
    assert_same_rows(
        df.select("popularity", "live"), [(57, True), (None, False), (3, None)]
    )
