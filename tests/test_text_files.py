"""Tests for reading rating and catalog files. The malformed lines are synthetic test data."""

from datetime import datetime

import pytest

from reelkin.sources.text_files import (
    COLON,
    TAB,
    FileFormat,
    MalformedInputError,
    parse_rating_lines,
    read_catalog,
    read_ratings,
)
from tests.made_up import INF, NAN, make_df, rows_of

ACCEPTED = {
    "1::2::4::9": (1, 2, 4.0, datetime(1970, 1, 1, 0, 0, 9)),
    "1::2::4": (1, 2, 4.0, None),
    "1::2::3.5::1647138600::x": (1, 2, 3.5, datetime(2022, 3, 13, 2, 30)),
    "+1::007:: 4\t::yesterday": (1, 7, 4.0, None),
    "-9223372036854775808::2::-.5e1::12345678901": (-(2**63), 2, -5.0, None),
    "1::2::-Infinity::-1": (1, 2, -INF, None),
    "1::2::NaN::": (1, 2, NAN, None),
}
REJECTED = {
    "short": ["", "1::2", "1::2::", "1::2::::", "1\t2\t4\t9", "x::y"],
    "bad_id": [
        "user::movie::stars",
        " 1::2::4",
        "1::2.0::4",
        "::2::4",
        "9223372036854775808::2::4",
        "1 ::2::4",
    ],
    "bad_rating": [
        "1::2::abc::9",
        "1::2::::9",
        "1::2:::",
        "1::2::nan",
        "1::2::inf",
        "1::2::3,5",
        "1::2::4d",
    ],
}


def test_rating_lines_are_parsed_or_rejected_with_reason(spark):
    lines = [*ACCEPTED, *(line for group in REJECTED.values() for line in group)]
    parsed = {
        row.line: row
        for row in parse_rating_lines(
            make_df(spark, zip(lines), "line string"), "::"
        ).collect()
    }
    for line, (user, movie, rating, rated_at) in ACCEPTED.items():
        row = parsed[line]
        assert (row.reason, row.user_id, row.movie_id, row.rated_at) == (
            None,
            user,
            movie,
            rated_at,
        ), line
        assert row.rating == pytest.approx(rating, nan_ok=True)
    for reason, group in REJECTED.items():
        assert [parsed[line].reason for line in group] == [reason] * len(group)


def test_reads_tsv_directory_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "one.tsv").write_bytes(b"1\t2\t4\t0\r\n1::3::5\r\n")
    (tmp_path / "two.tsv").write_bytes(b'"2\t2\t1\n2\t3\t2')
    assert rows_of(read_ratings(spark, str(tmp_path), TAB)) == [
        (1, 2, 4.0, datetime(1970, 1, 1)),
        (2, 3, 2.0, None),
    ]


@pytest.mark.parametrize("read", [read_ratings, read_catalog])
def test_strict_mode_raises_only_on_invalid_id(spark, tmp_path, read):
    path = tmp_path / "input.dat"
    path.write_text("1::2::3\nshort\n1::2::n/a\n")
    assert read(spark, str(path), strict=True).count() == 1
    path.write_text("1::2::3\nuser::movie::stars\n")
    with pytest.raises(MalformedInputError, match="input.dat.*user::movie"):
        read(spark, str(path), strict=True)


@pytest.mark.parametrize(
    "file_format",
    [COLON, TAB, FileFormat("own", ",", "$.", "UTF-8")],
    ids=lambda f: f.name,
)
def test_read_catalog_keeps_last_valid_title_per_movie_verbatim(
    spark, tmp_path, file_format
):
    text = '1;First;A\n2;Café "x" ;A\n3;\n4;;Drama\n+05;Part II: Return, The\n1;Later;C\n1;\n 2;Padded\n'
    path = tmp_path / "catalog"
    path.write_bytes(
        text.replace(";", file_format.catalog_delimiter).encode(
            file_format.catalog_encoding
        )
    )
    expected = [(1, "Later"), (2, 'Café "x" '), (4, ""), (5, "Part II: Return, The")]
    assert rows_of(read_catalog(spark, str(path), file_format)) == expected


def test_read_catalog_preserves_line_order_across_input_splits(
    spark, tmp_path, settings
):
    for name, versions in (("a", range(60)), ("b", range(60, 100))):
        (tmp_path / name).write_text(
            "".join(
                f"{movie}::v{version}\n" for version in versions for movie in range(7)
            )
        )
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    assert rows_of(read_catalog(spark, str(tmp_path))) == [
        (movie, "v99") for movie in range(7)
    ]
