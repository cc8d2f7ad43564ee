"""Command-line interface. Run ``python -m vicinal --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from vicinal import programs
from vicinal.functions.vectors import Grid
from vicinal.jobs import (
    curve_joins,
    exact_joins,
    graphs,
    indexes,
    learning,
    outliers,
    preparation,
    ranges,
    search,
)
from vicinal.kernels.measures import MEASURES
from vicinal.operators.coded_join import knn_join_coded
from vicinal.operators.coded_ranges import radius_counts_coded
from vicinal.operators.compressed_index import (
    INITIAL_PROBE_CELLS,
    INITIAL_SHORTLIST_SIZE,
    CompressedIndex,
)
from vicinal.operators.curve_index import CurveIndex
from vicinal.operators.curves import DEFAULT_SHIFT_RANGE, Curves, random_shifts
from vicinal.operators.exact_join import knn_join_by
from vicinal.operators.sparse_join import sparse_cosine_join
from vicinal.session import get_session
from vicinal.sources.tables import POINT_GRID, first_shifts

_JOB_MODULES = (
    search,
    preparation,
    curve_joins,
    indexes,
    exact_joins,
    ranges,
    outliers,
    graphs,
    learning,
)


def _vector(text: str) -> list[int]:
    return [int(coord) for coord in text.split(",")]


_ARGUMENTS = {
    "points": {
        "help": "Parquet table with vectors and, except for a single search, ids"
    },
    "queries": {"help": "Parquet table with query_id and vec"},
    "query_entries": {"help": "Parquet table with query_id, term and weight"},
    "entries": {"help": "Parquet table with id, term and weight"},
    "folder": {"help": "folder of text files with lines like Vector(12, 0, 7)"},
    "index": {"help": "folder that build-index wrote"},
    "codes": {"help": "folder that compress wrote"},
    "job": {"help": "a name that the jobs command lists"},
    "data": {"help": "folder with the standard Parquet tables"},
    "--output": {"required": True, "help": "folder to create"},
    "--keep": {"help": "folder to create for what the job itself saves"},
    "--result": {
        "help": "folder to create for the result; without it, some rows are shown"
    },
    "--query": {
        "required": True,
        "type": _vector,
        "help": "coordinates, such as 1,5,3",
    },
    "-k": {"type": int, "default": 4, "help": "number of neighbours"},
    "--id-column": {"default": "id", "help": "name of the points' id column"},
    "--vec-column": {"default": "vec", "help": "name of the points' vector column"},
    "--include-equal": {
        "action": "store_true",
        "help": "let points equal to a query qualify",
    },
    "--dims": {"type": int, "default": POINT_GRID.dims, "help": "number of axes"},
    "--max-coord": {
        "type": int,
        "default": POINT_GRID.max_coord,
        "help": "largest coordinate",
    },
    "--rounds": {
        "type": int,
        "default": 4,
        "help": "number of curves, the first unshifted",
    },
    "--seed": {
        "type": int,
        "help": "seed of the random shifts; without it they are drawn afresh",
    },
    "--shift-range": {
        "type": int,
        "default": DEFAULT_SHIFT_RANGE,
        "help": "shifts lie below this",
    },
    "--shifts": {
        "help": "Parquet table with round_no and shift_vec, instead of random shifts"
    },
    "--hilbert": {
        "action": "store_true",
        "help": "follow Hilbert curves instead of Z-order",
    },
    "--measure": {
        "choices": MEASURES,
        "default": "squared_euclidean",
        "help": "what best means",
    },
    "--bits": {
        "type": int,
        "default": 8,
        "choices": (1, 2, 4, 8),
        "help": "code bits per axis",
    },
    "--radius": {
        "required": True,
        "type": float,
        "help": "greatest distance that counts",
    },
    "--bytes": {"type": int, "default": 8, "help": "size of each vector's code"},
    "--cells": {
        "type": int,
        "default": INITIAL_PROBE_CELLS,
        "help": "cells that a query visits",
    },
    "--shortlist": {
        "type": int,
        "default": INITIAL_SHORTLIST_SIZE,
        "help": "spare vectors to measure",
    },
    "--repeat": {
        "help": "output folder of an earlier search or join, whose shifts to use"
    },
}
_POINTS_OPTIONS = "points --id-column --vec-column"
_CURVE_OPTIONS = "--max-coord --rounds --seed --shift-range --shifts --repeat"
_SEARCH_OPTIONS = f"-k --output --include-equal {_CURVE_OPTIONS}"


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "vicinal", description="Nearest neighbours on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, handler, arg_names in (
        ("search", _search, f"{_POINTS_OPTIONS} --query {_SEARCH_OPTIONS}"),
        ("search-files", _search_files, f"folder --query {_SEARCH_OPTIONS}"),
        ("join", _join, f"queries {_POINTS_OPTIONS} --dims {_SEARCH_OPTIONS}"),
        ("join-exact", _join_exact, f"queries {_POINTS_OPTIONS} -k --measure --output"),
        ("join-wide", _join_wide, f"queries {_POINTS_OPTIONS} -k --bits --output"),
        (
            "count-wide",
            _count_wide,
            f"queries {_POINTS_OPTIONS} --radius --bits --output",
        ),
        ("join-sparse", _join_sparse, "query_entries entries -k --output"),
        (
            "build-index",
            _build_index,
            f"{_POINTS_OPTIONS} --output --dims --hilbert {_CURVE_OPTIONS}",
        ),
        ("search-index", _search_index, "queries index -k --output --include-equal"),
        ("compress", _compress, f"{_POINTS_OPTIONS} --bytes --output"),
        (
            "search-codes",
            _search_codes,
            "queries codes -k --cells --shortlist --output",
        ),
        ("import-files", _import_files, "folder --output --dims --max-coord"),
        ("validate", _validate, "points --output --dims --max-coord"),
        ("jobs", _list_jobs, ""),
        ("run", _run_job, "job data --keep --result"),
    ):
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    args.action(args)


def _build_curves(args: argparse.Namespace) -> Curves:
    grid = Grid(len(args.query) if "query" in args else args.dims, args.max_coord)
    if args.repeat:
        return Curves(grid, programs.read_shifts(get_session(), args.repeat))
    if args.shifts:
        return Curves(
            grid, first_shifts(_read_parquet(args.shifts), max(args.rounds, 1))
        )
    return Curves(
        grid, random_shifts(grid.dims, args.rounds, args.seed, args.shift_range)
    )


def _get_search_settings(args: argparse.Namespace) -> dict:
    curves = _build_curves(args)
    return {
        "k": args.k,
        "rounds": curves.n_rounds,
        "output": args.output,
        "grid": curves.grid,
        "shifts": curves.shifts,
        "include_equal": args.include_equal,
    }


def _read_parquet(path: str) -> DataFrame:
    return get_session().read.parquet(path)


def _read_points(args: argparse.Namespace) -> DataFrame:
    df = _read_parquet(args.points)
    if args.id_column == "id" and "id" not in df.columns:
        return df.select(args.vec_column).toDF("vec")
    return df.select(args.id_column, args.vec_column).toDF("id", "vec")


def _search(args: argparse.Namespace) -> None:
    """Search a table for one vector's approximate nearest neighbours and write them as text."""
    programs.search_to_text(
        _read_points(args), args.query, **_get_search_settings(args)
    )


def _search_files(args: argparse.Namespace) -> None:
    """Search text files for one vector's approximate nearest neighbours and write them as text."""
    programs.search_files_to_text(
        get_session(), args.folder, args.query, **_get_search_settings(args)
    )


def _join(args: argparse.Namespace) -> None:
    """Run an approximate kNN join and write the result."""
    programs.join_to_table(
        _read_parquet(args.queries), _read_points(args), **_get_search_settings(args)
    )


def _join_exact(args: argparse.Namespace) -> None:
    """Run an exact kNN join with the given distance or similarity measure and write the result."""
    knn_join_by(
        _read_parquet(args.queries), _read_points(args), args.k, args.measure
    ).write.parquet(args.output)


def _join_wide(args: argparse.Namespace) -> None:
    """Run an exact kNN join on high-dimensional vectors and write the result."""
    neighbours = knn_join_coded(
        _read_parquet(args.queries), _read_points(args), args.k, bits=args.bits
    )
    neighbours.write.parquet(args.output)


def _count_wide(args: argparse.Namespace) -> None:
    """Count the points within a radius of each high-dimensional query and write the result."""
    counts = radius_counts_coded(
        _read_parquet(args.queries), _read_points(args), args.radius, bits=args.bits
    )
    counts.write.parquet(args.output)


def _join_sparse(args: argparse.Namespace) -> None:
    """Run a top-k cosine similarity join on sparse vectors and write the result."""
    neighbours = sparse_cosine_join(
        _read_parquet(args.query_entries), _read_parquet(args.entries), args.k
    )
    neighbours.write.parquet(args.output)


def _build_index(args: argparse.Namespace) -> None:
    """Build and save a space-filling curve index for a table."""
    curves = replace(_build_curves(args), hilbert=args.hilbert)
    points = _read_points(args).where(curves.grid.contains())
    CurveIndex.build(points, curves, args.output)


def _search_index(args: argparse.Namespace) -> None:
    """Run a table of kNN queries against a saved index and write the result."""
    queries = _read_parquet(args.queries)
    neighbours = programs.search_index(
        queries, args.index, args.k, include_equal=args.include_equal
    )
    neighbours.write.parquet(args.output)


def _compress(args: argparse.Namespace) -> None:
    """Build and save a compressed index for a table of high-dimensional vectors."""
    CompressedIndex.build(_read_points(args), args.output, n_pieces=args.bytes)


def _search_codes(args: argparse.Namespace) -> None:
    """Run a table of kNN queries against a compressed index and write the result."""
    index = CompressedIndex(get_session(), args.codes)
    queries = _read_parquet(args.queries)
    neighbours = index.knn_join(
        queries, args.k, n_cells=args.cells, shortlist=args.shortlist
    )
    neighbours.write.parquet(args.output)


def _import_files(args: argparse.Namespace) -> None:
    """Load text files into a points table, quarantining invalid records."""
    grid = Grid(args.dims, args.max_coord)
    programs.import_vector_files(get_session(), args.folder, args.output, grid=grid)


def _validate(args: argparse.Namespace) -> None:
    """Split a table into valid points and quarantined records."""
    programs.validate_table(
        _read_parquet(args.points), args.output, grid=Grid(args.dims, args.max_coord)
    )


def _discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in _discover_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of tables."""
    job = _discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"There is no job called {args.job}; see: vicinal jobs")
    if args.keep and "output" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} saves nothing by itself; use --result")
    result = job(get_session(), args.data, *([args.keep] if args.keep else []))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()
