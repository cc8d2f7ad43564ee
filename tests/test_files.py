import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_vectors_df, rows, read_valid_vectors
from vicinal import Grid, programs
from vicinal.cli import main
from vicinal.jobs import curve_joins
from vicinal.sources.tables import POINT_GRID
from vicinal.sources.text import read_lines

GRID = Grid(3, 524_287)

VALID_LINES = {
    "Vector(12, 0, 7)": [12, 0, 7],
    "  Vector( 1 ,2,   524287 ) ": [1, 2, 524_287],
    f"Vector({'0' * 40}5, 00, 010)": [5, 0, 10],
}
# These malformed lines are synthetic test data.
INVALID_LINES = [
    "",
    "# Vector(1, 2, 3)",
    "vector(1, 2, 3)",
    "Vector (1, 2, 3)",
    "Vector(1,\t2, 3)",
    "Vector(1, 2,\N{NO-BREAK SPACE}3)",
    "Vector(1, 2, \N{ARABIC-INDIC DIGIT THREE})",
    "Vector(1, 2, 3)\N{LINE SEPARATOR}",
    "Vector(1, 2 3, 4)",
    "Vector(1, 2, 3.0)",
    "Vector(+1, 2, 3)",
    "Vector(1, 2, 524288)",
    f"Vector(1, 2, {'9' * 30})",
    "Vector(1, 2)",
    "Vector(1, 2, 3",
]


def read_saved_column(output_dir, column):
    files = sorted(output_dir.glob("*.parquet"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def read_saved_lines(output_dir):
    files = sorted(output_dir.glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_invalid_lines_are_quarantined_unchanged(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/b.txt").write_text(
        "\n".join([*INVALID_LINES, *VALID_LINES]), "utf-8"
    )
    (tmp_path / "in/a_.txt").write_text("Vector(12, 0, 7)\n")
    paths = f"{tmp_path}/in", f"{tmp_path}/out"
    points_df, quarantine_df = programs.import_vector_files(spark, *paths, grid=GRID)
    assert rows(points_df, "id", "vec") == list(
        enumerate([[12, 0, 7], *VALID_LINES.values()])
    )
    assert rows(quarantine_df) == [
        ("b.txt", line_no, line) for line_no, line in enumerate(INVALID_LINES)
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for name in "a.txt", "b.txt":
        (tmp_path / name).write_text("".join(f"{line_no}\n" for line_no in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = rows(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [
        (name, n, str(n)) for name in ("a.txt", "b.txt") for n in range(3000)
    ]


def test_does_not_overwrite_existing_output_dir(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        programs.search_to_text(
            make_vectors_df(spark, {}), (1, 1, 1), 1, 2, str(tmp_path), grid=GRID
        )
    assert [file.name for file in tmp_path.iterdir()] == ["precious.txt"]


def test_random_shifts_are_saved_and_reproducible(spark, data_dir, tmp_path):
    points = read_valid_vectors(f"{data_dir}/points.parquet", "point_id", POINT_GRID)
    queries = read_valid_vectors(
        f"{data_dir}/query_points.parquet", "query_id", POINT_GRID
    )
    actual = rows(
        curve_joins.knn_join_fresh_shifts(spark, data_dir, f"{tmp_path}/join")
    )
    shifts = programs.read_shifts(spark, f"{tmp_path}/join")
    expected = brute_force.curve_knn(queries, points, 4, shifts, include_equal=False)
    assert actual == [
        (*row, ",".join(map(str, sum(shifts[1:], [])))) for row in expected
    ]

    vectors_only_df = make_vectors_df(spark, {1: (1, 2), 2: (7, 7)}).select(
        F.col("vec").alias("place")
    )
    vectors_only_df.write.parquet(f"{tmp_path}/bare")
    options = [
        "",
        "",
        "--seed 1",
        "--seed 1",
        f"--repeat {tmp_path}/0",
        "--shift-range 1",
    ]
    for run_no, option in enumerate(options):
        command = f"search {tmp_path}/bare --vec-column place --query 6,6 -k 1 {option}"
        main(f"{command} --output {tmp_path}/{run_no}".split())
        assert read_saved_lines(tmp_path / str(run_no)) == ["Vector(7, 7)"]
    saved_shifts = [
        programs.read_shifts(spark, f"{tmp_path}/{n}") for n in range(len(options))
    ]
    assert (
        saved_shifts[4] == saved_shifts[0] != saved_shifts[1]
        and saved_shifts[2] == saved_shifts[3]
        and saved_shifts[5] == [[0, 0]] * 4
    )


def test_cli_end_to_end_from_text_files(spark, tmp_path, capsys):
    def run_cli(command):
        main(command.replace("~", str(tmp_path)).split())

    (tmp_path / "text").mkdir()
    lines = [
        "Vector(9, 9)",
        "Vector(1, 5)",
        INVALID_LINES[-1],
        "Vector(2, 3)",
        "Vector(1, 4)",
    ]
    (tmp_path / "text/a.txt").write_text("\n".join(lines))
    run_cli("search-files ~/text --query 1,5 -k 2 --output ~/from-text")
    run_cli("import-files ~/text --dims 2 --output ~/loaded")
    run_cli("validate ~/loaded/points --dims 2 --max-coord 5 --output ~/checked")
    run_cli("search ~/checked/points --query 1,5 -k 2 --output ~/from-table")
    expected = ["Vector(1, 4)", "Vector(2, 3)"]
    assert (
        read_saved_lines(tmp_path / "from-text")
        == read_saved_lines(tmp_path / "from-table")
        == expected
    )
    assert read_saved_column(tmp_path / "checked/quarantine", "status") == ["too_large"]

    make_vectors_df(spark, {7: (8, 8), 8: None}, "query_id").write.parquet(
        f"{tmp_path}/queries"
    )
    run_cli("join ~/queries ~/loaded/points --dims 2 -k 1 --output ~/joined")
    run_cli("build-index ~/loaded/points --dims 2 --output ~/index")
    run_cli("search-index ~/queries ~/index -k 1 --output ~/answers")
    for output_dir in "joined", "answers":
        assert read_saved_column(tmp_path / output_dir, "id") == [0]

    run_cli("jobs")
    assert "knn_join_exact" in capsys.readouterr().out


def test_cli_runs_job_by_name(spark, data_dir, tmp_path):
    main(["run", "profile_points", data_dir, "--result", f"{tmp_path}/profile"])
    assert read_saved_column(tmp_path / "profile", "axis_no") == [0, 1, 2]
