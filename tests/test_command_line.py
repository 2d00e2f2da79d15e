"""End-to-end CLI tests, from input files to output files. The malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from reelkin.cli import main
from reelkin.maintenance.releases import ReleaseManager
from reelkin.sources.store import Store
from reelkin.sources.tables import SCHEMAS
from tests.made_up import make_arrow_table, co_ratings, rated, rows_of

RATINGS = co_ratings(
    (1, 2, 50, 5, 5),
    (1, 3, 30, 5, 4),
    (1, 3, 30, 4, 5),
    (2, 9, 50, 3, 3),
    (3, 4, 11, 5, 5),
)
CATALOG = ["1;zebra;A", '2;"Été"\tà deux ;B', "3;Alpha", "4;Delta", "id;title", ""]
EXPECTED_LINES = [
    '"Été" à deux \tUnknown\t1.0000\t50',
    'zebra\t"Été" à deux \t1.0000\t50',
    "zebra\tAlpha\t0.9756\t60",
]


@pytest.fixture
def run(spark, tmp_path):
    """Write the default inputs and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    write_inputs(tmp_path, "::", "::")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def write_inputs(input_dir, rating_delimiter, catalog_delimiter):
    lines = [f"{user};{movie};{rating};0" for user, movie, rating in RATINGS] + [
        "guest;1;5",
        "1;2",
        "1;2;n/a",
    ]
    (input_dir / "ratings").write_text("\n".join(lines).replace(";", rating_delimiter))
    (input_dir / "catalog").write_text(
        "\n".join(CATALOG).replace(";", catalog_delimiter), encoding="latin-1"
    )


def read_part_files(output_dir):
    return [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(output_dir.glob("part-*"))
    ]


def read_sorted_lines(output_dir):
    return sorted(line for lines in read_part_files(output_dir) for line in lines)


def test_pipeline_writes_unquoted_output_and_quarantines_malformed_lines(run, tmp_path):
    assert run("similar-titles @ratings @catalog @out") == 0
    assert read_sorted_lines(tmp_path / "out") == EXPECTED_LINES
    quarantined = pq.read_table(tmp_path / "out_quarantine" / "ratings").to_pylist()
    assert {row["line"]: row["reason"] for row in quarantined} == {
        "guest::1::5": "bad_id",
        "1::2": "short",
        "1::2::n/a": "bad_rating",
    }
    assert (
        "id::title"
        in pq.read_table(tmp_path / "out_quarantine" / "catalog")["line"].to_pylist()
    )


def test_format_thresholds_and_file_count_are_configurable(run, tmp_path):
    write_inputs(tmp_path, "\t", "|")
    assert (
        run(
            "similar-titles @ratings @catalog @out --format tab --min-support 11 --list-length 1 --files 1"
        )
        == 0
    )
    assert read_part_files(tmp_path / "out") == [
        [EXPECTED_LINES[0], "Alpha\tDelta\t1.0000\t11", EXPECTED_LINES[1]]
    ]


def test_fails_without_overwriting_existing_output(run, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-0").write_text("earlier")
    assert run("similar-titles @ratings @catalog @out") == 1
    assert read_part_files(tmp_path / "out") == [["earlier"]]


@pytest.mark.parametrize(
    "line",
    [
        "similar-titles @ratings @catalog @out --strict",
        "load-ratings @ratings @out --strict",
        "load-catalog @catalog @out --strict",
        "similar-titles @nowhere @catalog @out",
        "similarities @nowhere @out",
    ],
)
def test_failed_job_exits_with_code_one_and_writes_no_output(run, tmp_path, line):
    assert run(line) == 1
    assert not (tmp_path / "out").exists()


def test_running_stages_separately_matches_full_pipeline(run, tmp_path, caplog):
    assert run("histories @ratings @histories") == 0
    assert pq.read_table(tmp_path / "histories" / "users").num_rows == len(
        {row[0] for row in RATINGS}
    )
    assert run("similarities @histories @pairs") == 0
    assert run("rank @pairs @catalog @out") == 0
    assert read_sorted_lines(tmp_path / "out") == EXPECTED_LINES
    assert "the catalog holds 4 movies" in caplog.text


def test_export_prints_preview(run, capsys):
    assert run("export @ratings @catalog @store --run-id first") == 0
    assert capsys.readouterr().out.splitlines() == EXPECTED_LINES
    assert run("unused @store") == 0
    assert capsys.readouterr().out == ""


def test_batch_and_streaming_file_ingestion(run, spark, tmp_path):
    assert run("load-catalog @catalog @titles") == 0
    assert pq.read_table(tmp_path / "titles").num_rows == 4
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first").write_bytes((tmp_path / "ratings").read_bytes())
    assert run("load-ratings @inbox @loaded") == 0
    assert run("stream-files @inbox @streamed") == 0
    for df in (
        spark.read.parquet(str(tmp_path / "loaded")),
        Store(spark, f"{tmp_path}/streamed").read("ratings"),
    ):
        assert rows_of(df.drop("rated_at")) == sorted(RATINGS)


def test_query_writes_parquet(run, tmp_path, small_dir):
    assert run(f"query pair_fanout_profile {small_dir} @out") == 0
    assert sum(
        pq.read_table(tmp_path / "out")["work_share"].to_pylist()
    ) == pytest.approx(1)


def test_apply_and_stream_are_idempotent(run, spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table([rated(1, 2, 4.0)] * 2, SCHEMAS["ratings"]),
        tmp_path / "inbox" / "first.parquet",
    )
    for _ in range(2):
        assert run("apply add-ratings @inbox @kept") == 0
        assert run("stream daily-ratings @inbox @daily") == 0
    assert Store(spark, str(tmp_path / "kept")).read("ratings").count() == 2
    assert rows_of(
        Store(spark, str(tmp_path / "daily"))
        .read("daily_ratings")
        .select("rating_count")
    ) == [(2,)]


def test_releases_are_published_blocked_and_rolled_back(spark, run, tmp_path):
    releases = ReleaseManager(Store(spark, str(tmp_path / "lists")))
    assert run("release @ratings @catalog @lists --run-no 1") == 0
    assert run("release @ratings @catalog @lists --run-no 2 --min-support 60") == 3
    assert releases.live().count() == 3
    assert (
        run(
            "release @ratings @catalog @lists --run-no 3 --min-support 60 --max-lost-share 0.5"
        )
        == 0
    )
    assert releases.live().count() == 1
    assert [run("roll-back @lists"), run("roll-back @lists")] == [0, 1]
    assert releases.live().count() == 3
