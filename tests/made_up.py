"""Builders for small test datasets. All users, titles and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelkin.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
RATING_TRIPLES_SCHEMA = "user_id bigint, movie_id bigint, rating double"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns)
        }
    )


def make_df(
    spark: SparkSession, rows, schema: str = RATING_TRIPLES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def rated(
    user, movie, rating, rated_at: str | None = "2022-01-01", loaded: str | None = None
) -> tuple:
    """Build a ratings row. The load date ``loaded`` defaults to the rating date."""
    timestamp = datetime.fromisoformat(rated_at) if rated_at else None
    return (
        user,
        movie,
        rating,
        timestamp,
        date.fromisoformat(loaded or (rated_at or "2022-01-01")[:10]),
    )


def make_ratings_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, SCHEMAS["ratings"])


def co_ratings(*groups: tuple[int, int, int, float, float]) -> list[tuple]:
    """Build rating triples from (movie_a, movie_b, num_users, rating_a, rating_b) groups.

    Each group adds ``num_users`` new users who rate only those two movies.
    """
    user_ids = count(1)
    return [
        row
        for movie_a, movie_b, num_users, rating_a, rating_b in groups
        for user in [next(user_ids) for _ in range(num_users)]
        for row in ((user, movie_a, float(rating_a)), (user, movie_b, float(rating_b)))
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write a small Parquet dataset covering edge-case rows, hot keys and extreme IDs."""
    rng = random.Random(7)
    movie_ids = [2**62, -(2**40), 0, *range(1, 558)]
    ratings = _make_edge_case_ratings(rng, movie_ids)
    movies = _make_edge_case_movies(rng, movie_ids)
    tables = {
        "ratings": ratings,
        "movies": movies,
        "rating_removals": _make_removals(rng, ratings),
        "rating_lines": _make_rating_lines(ratings, "::"),
        "rating_tab_lines": _make_rating_lines(ratings[::-1][:3000], "\t"),
        "movie_lines": _make_catalog_lines(movies[:90], "::", str),
        "movie_pipe_lines": _make_catalog_lines(
            movies[5:120], "|", lambda title: _misspell(rng, title)
        ),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]),
            output_dir / f"{name}.parquet",
            row_group_size=1000,
        )

    orders = [(key, rng.choice([None, *range(30)])) for key in range(100)]
    quantities = [None, NAN, INF, 0.0, -3.0, *map(float, range(1, 30))]
    line_items = [
        (rng.randrange(110), rng.choice([None, *range(14)]), rng.choice(quantities))
        for _ in range(1500)
    ]
    pq.write_table(
        make_arrow_table(orders, "o_orderkey bigint, o_custkey bigint"),
        output_dir / "orders.parquet",
    )
    line_item_schema = "l_orderkey bigint, l_suppkey bigint, l_quantity double"
    pq.write_table(
        make_arrow_table(line_items, line_item_schema), output_dir / "lineitem.parquet"
    )


def _make_edge_case_ratings(rng: random.Random, movie_ids: list[int]) -> list[tuple]:
    # Include sessions that start near both DST transitions, at a year boundary and before the Unix epoch.
    edge_times = [
        "2022-03-13 01:20",
        "2022-11-06 00:50",
        "2022-12-31 23:30",
        "1969-12-31 23:40",
        "2023-11-30 23:00",
    ]
    session_starts = [datetime.fromisoformat(start) for start in edge_times]
    session_starts += [
        datetime(2023, 1, 1) + timedelta(days=rng.randrange(360)) for _ in range(8)
    ]

    def generate_history(user, movies, gap_seconds=(0, 1, 600, 1800, 1801, 3600, 3601)):
        ts = rng.choice(session_starts)
        for movie in movies:
            ts += timedelta(seconds=rng.choice(gap_seconds))
            load_date = max(ts.date(), date(2021, 1, 1)) + timedelta(
                rng.choice([0] * 12 + [-3, 1, 2, 7, 8, 200])
            )
            yield user, movie, rng.choice(
                [2.5, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0]
            ), ts, load_date

    rows = list(generate_history(2**33, movie_ids, gap_seconds=(1200, 90_000)))
    for user in [-5, 2**63 - 1, *range(230)]:
        niche_movies = movie_ids[4 + user % 3 * 12 :][:14]
        rows += generate_history(
            user,
            rng.sample(movie_ids[:4], 3) + rng.sample(niche_movies, rng.randrange(13)),
        )
    for user in range(500, 506):
        rows += generate_history(user, movie_ids[:4] + movie_ids[40 : 62 + user % 3])

    def replace_field(row, index, value):
        return (*row[:index], value, *row[index + 1 :])

    regular_rows = rows[len(movie_ids) :]
    rows += [
        replace_field(row, 2, rng.choice([1.0, 3.0, 5.0]))
        for row in rng.sample(rows, 150)
    ]
    rows += [replace_field(row, 4, date(2023, 12, 20)) for row in rng.sample(rows, 60)]
    rows += [
        replace_field(row, index, None)
        for index in range(4)
        for row in rng.sample(regular_rows, 25)
    ]
    rows += [
        (user, 12 + user % 5, value, None, date(2023, 8, 1))
        for user, value in enumerate([NAN, INF, -INF])
    ]
    rows += [
        replace_field(row, 2, rng.choice([0.0, -1.0, 10.0]))
        for row in rng.sample(regular_rows, 12)
    ]
    rows += [rated(900, 3, 4.0, None), rated(900, 4, 4.0, None), rated(901, 999, 0.0)]
    rows += [rated(902, 1, 4.0, "2023-09-09 09:09")] * (len(rows) // 2) + [
        rated(902, 2, 5.0, "2023-09-09 09:10")
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_movies(rng: random.Random, movie_ids: list[int]) -> list[tuple]:
    edge_titles = [
        None,
        "",
        "Unknown",
        "Twin",
        "Twin",
        "twin ",
        'Tab\there "x"',
        "Two\rlines",
    ]
    edge_titles += ["Café", "The", "é" * 900]
    genre_names = ["Drama", "Comedy", "Horror", "drama", "Ünique"]

    def make_entry(movie):
        title = (
            rng.choice(edge_titles)
            if rng.random() < 0.3
            else f"Film {movie}, The ({rng.randrange(1990, 2020)})"
        )
        genres = rng.choice(
            [
                None,
                "",
                "Drama|Drama|",
                *("|".join(rng.sample(genre_names, k)) for k in (1, 1, 1, 2, 2, 3)),
            ]
        )
        return movie, title, genres, date(2021, 1, 1) + timedelta(rng.randrange(900))

    catalog_ids = [
        None,
        *movie_ids[1:30],
        *movie_ids[1:12],
        *movie_ids[33:300],
        None,
        7777,
    ]
    return [
        (entry_no, *make_entry(movie)) for entry_no, movie in enumerate(catalog_ids)
    ]


def _make_removals(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    targets = [
        row for row in rng.sample(ratings, 150) if row[0] not in (None, 902) and row[3]
    ]
    requests = [
        (
            user,
            rng.choice([movie] * 7 + [None]),
            rated_at + timedelta(seconds=rng.choice([-1, 0, 1, 9000])),
        )
        for user, movie, _, rated_at, _ in targets
    ]
    requests += [
        *requests[:5],
        (0, 12, datetime(2020, 1, 1)),
        (123456, None, datetime(2024, 1, 1)),
    ]
    return [(removal_id, *request) for removal_id, request in enumerate(requests)]


def _make_rating_lines(ratings: list[tuple], delimiter: str) -> list[tuple]:
    special_values = {"nan": "NaN", "inf": "Infinity", "None": ""}
    lines = [
        ";".join(
            special_values.get(str(value), str(value))
            for value in (*row[:3], 1_647_130_000 + line_no % 50 * 600)
        )
        for line_no, row in enumerate(ratings)
    ]
    lines += [
        "",
        "7",
        "7;8;",
        "7;8;;",
        "7;8;;9",
        "user;movie;stars",
        " 7;8;3",
        "+07;008; 3e0 ;x",
        "7;8.0;3",
    ]
    lines += [
        "7;8;3,5",
        "7;80;nan",
        "7;80;-NaN;1",
        "7;81;.5;12345678901",
        "7;82;5.;0",
        "9223372036854775808;1;3",
    ]
    lines += ["8;83;0;5", "8;83;-0.0;5", "8;83;4d", "٧;8;3", "8;84;1e999"]
    return [
        (line_no, f"part-{line_no % 3}", line.replace(";", delimiter))
        for line_no, line in enumerate(lines)
    ]


def _make_catalog_lines(
    movies: list[tuple], delimiter: str, transform_title
) -> list[tuple]:
    lines = [
        f"{movie};{transform_title(title or '')};{genres or ''}"
        for _, movie, title, genres, _ in movies
    ]
    lines += [
        "",
        "3;",
        "4;;Drama",
        "+05;Signed",
        " 6;Padded",
        "x;Lettered",
        "7;Has;a delimiter;Drama",
        "8",
    ]
    return [
        (-line_no, line.replace(";", delimiter).encode("latin-1"))
        for line_no, line in enumerate(lines[::-1])
    ]


def _misspell(rng: random.Random, title: str) -> str:
    return rng.choice(
        [
            title,
            title,
            title.upper(),
            title[1:],
            f"x{title}",
            f"ñ{title[1:]}",
            f"Other {title}",
        ]
    )
