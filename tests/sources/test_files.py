import gzip
import itertools
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.stored_table import VersionedTable
from tallyhouse.sources.tables import Files, load
from tests.helpers import make_df, rows, settings
from tests.made_up_tables import NAMES


@pytest.fixture
def csv_folder(tmp_path):
    def write_files(*contents):
        for i, content in enumerate(contents):
            (tmp_path / f"{i}.csv").write_bytes(content.encode())
        return str(tmp_path)

    return write_files


@pytest.mark.parametrize("multiline", [True, False, None])
def test_read_csv_handles_bom_line_endings_and_null_tokens(
    spark, csv_folder, multiline
):
    csv_dir = csv_folder(
        "\ufeffid,a b\r\n1,NULL\r\nNULL,\r\n3,null", '\ufeffid,a b\n4,""\n', "id,a b\n"
    )
    df = read_csv(spark, csv_dir, null_token="NULL", multiline=multiline)
    assert df.dtypes == [("id", "bigint"), ("a b", "string")]
    assert rows(df) == [(None, None), (1, None), (3, "null"), (4, None)]


def test_read_csv_infers_schema(spark, csv_folder):
    df = read_csv(
        spark, csv_folder("n,x,day,text,time\n1,2.0,2025-03-07,3/7/25,11:38:36\n,,,,\n")
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]


@pytest.mark.parametrize("multiline", [True, False, None])
def test_columns_are_renamed_by_position_and_selected_by_name(
    spark, csv_folder, multiline
):
    csv_dir = csv_folder("id,skipped,DAY\n7,x,2025-03-07\n")
    df = read_csv(
        spark,
        csv_dir,
        "day date, user_id int",
        renames={0: "user_id"},
        multiline=multiline,
    )
    assert df.first().asDict() == {"day": date(2025, 3, 7), "user_id": 7}


@pytest.mark.parametrize(
    ("last", "is_split"), [('"a, ""b"""', True), ('"two\nlines"', False)]
)
def test_large_file_is_split_into_partitions_unless_multiline(
    spark, csv_folder, last, is_split
):
    csv_dir = csv_folder("id,note\n" + "1,plain\n" * 5000 + f"2,{last}\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        df = load(spark, csv_dir, "id int, note string")
        assert (df.rdd.getNumPartitions() > 1) == is_split
        assert rows(df) == [(1, "plain")] * 5000 + [(2, last[1:-1].replace('""', '"'))]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        *NAMES,
        "ends in \\",
        '\\"',
        '"',
        "a\r\nb",
        "a\rb",
        "\ttab",
        " x ",
        '""',
        "long" * 50_000,
    ]
    texts += map("".join, itertools.product('",\\\n\r\0 a', repeat=3))
    write_csv(
        make_df(
            spark, "text string, id int", [(text, i) for i, text in enumerate(texts)]
        ),
        f"{tmp_path}/out",
    )
    assert rows(read_csv(spark, f"{tmp_path}/out").select("id", "text")) == [
        (i, text or None) for i, text in enumerate(texts)
    ]


# Synthetic malformed files: a value of the wrong type, and inconsistent headers.
@pytest.mark.parametrize(
    "texts", [["a,b\nx,1\n"], ["a,b\n1,2\n", "b,a\n1,2\n"]], ids=["value", "header"]
)
def test_read_csv_raises_on_schema_mismatch(spark, csv_folder, texts):
    with pytest.raises(Py4JJavaError):
        read_csv(spark, csv_folder(*texts), "a int, b int").collect()


def test_load_is_consistent_across_source_types(spark, tmp_path):
    df = make_df(spark, "extra string, n int", [("x", 1)])
    df.write.parquet(f"{tmp_path}/parquet")
    write_csv(df, f"{tmp_path}/export")
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(b"extra,n\nx,1\n"))
    VersionedTable(spark, f"{tmp_path}/stored").replace(df)
    paths = [
        f"{tmp_path}/{name}" for name in ("parquet", "export", "one.csv.gz", "stored")
    ]

    for path in paths:
        loaded_df = load(
            spark, Files(path, {"n": "amount"}), "amount double", keep_others=True
        )
        assert loaded_df.dtypes == [("extra", "string"), ("amount", "double")]
        with pytest.raises(ValueError, match="cannot rename"):
            load(spark, Files(path, {2: "third"}))

    for source in [df, *paths]:
        loaded_df = load(spark, source, "n bigint")
        assert (loaded_df.dtypes, rows(loaded_df)) == ([("n", "bigint")], [(1,)])
        with pytest.raises(ValueError, match="absent"):
            load(spark, source, "absent int")
