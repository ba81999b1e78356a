"""Command-line interface. Each subcommand calls one job, passing its options as keyword arguments."""

import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.jobs import (
    catalogs,
    features,
    logs,
    matrices,
    queries,
    streams,
    word_pairs,
)
from lodeworks.operators.clustering.kmeans import DEFAULT_CLUSTERS, MAX_ITERATIONS
from lodeworks.operators.logs.index import INDEX_FIELDS

AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the data mining commands."""
    parser, add_command = create_parser("lodeworks", "Data mining jobs for Spark.")
    _add_log_commands(add_command)
    _add_index_commands(add_command)
    _add_text_commands(add_command)
    _add_matrix_commands(add_command)
    _add_feature_commands(add_command)
    _add_table_commands(add_command)
    return run_command(parser, argv)


def create_parser(program: str, description: str) -> tuple[ArgumentParser, AddCommand]:
    """Return a parser and a function that registers a job as a subcommand with the given positional arguments."""
    parser = ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positional: str, show: Callable | None = None
    ) -> ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job, show=show)
        for argument in positional:
            command.add_argument(argument)
        return command

    return parser, add_command


def run_command(parser: ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run one command. The exit status is 0 on success, 1 if the job fails and 2 on a usage error."""
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    show = options.pop("show")
    spark = SparkSession.builder.appName(
        f"lodeworks {options.pop('command')}"
    ).getOrCreate()
    try:
        result = job(spark, **options)
        if show:
            show(result)
    except (
        OSError,
        ValueError,
        RuntimeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        print(f"lodeworks: {error}", file=sys.stderr)
        return 1
    return 0


def _print_rows(table: DataFrame) -> None:
    """Print all rows, fetching one partition at a time so the full result need not fit in driver memory."""
    print("", *table.columns, "", sep="|")
    for row in table.select(
        *[table[name].cast("string") for name in table.columns]
    ).toLocalIterator():
        print("", *row, "", sep="|")


def _print_sorted(table: DataFrame) -> None:
    _print_rows(table.sort(*table.columns))


def _add_log_commands(add_command: AddCommand) -> None:
    statistics = add_command(
        "log-statistics", logs.log_statistics, "log_path", show=_print_sorted
    )
    index = add_command(
        "log-index", logs.index_log, "log_path", "client", show=_print_sorted
    )
    index.add_argument("--index-path", help="keep the index in this new folder")
    join = add_command(
        "catalog-join",
        catalogs.count_catalog_matches,
        "log_path",
        "catalog_path",
        show=_print_sorted,
    )
    ingest = add_command(
        "catalog-ingest", catalogs.ingest_catalog, "catalog_path", "output"
    )
    export = add_command(
        "catalog-export",
        catalogs.export_catalog_matches,
        "log_path",
        "catalog_path",
        "output",
    )
    export.add_argument(
        "--match-null-keys",
        action="store_true",
        help="pair up the rows without a key too",
    )
    for command in (statistics, index, join, ingest, export):
        command.add_argument(
            "--host",
            default=DEFAULT_HOST,
            help="the site whose repositories are crawled",
        )


def _add_index_commands(add_command: AddCommand) -> None:
    build = add_command("index-build", logs.build_field_index, "log_path", "index_path")
    build.add_argument("fields", nargs="+", choices=INDEX_FIELDS)
    build.add_argument(
        "--distinct", action="store_true", help="keep repeated records once"
    )
    add_command(
        "index-lookup",
        logs.look_up_records,
        "index_path",
        "field",
        "key",
        show=_print_rows,
    )
    preview = add_command(
        "index-preview", logs.preview_log, "log_path", "field", show=_print_rows
    )
    preview.add_argument("--count", type=int, default=10)


def _add_text_commands(add_command: AddCommand) -> None:
    pairs = add_command(
        "word-pairs", word_pairs.count_word_pairs, "input_path", "output"
    )
    pairs.add_argument(
        "--adjacent", action="store_true", help="pair each word with the next one"
    )


def _add_matrix_commands(add_command: AddCommand) -> None:
    check = add_command(
        "matrix-check", matrices.check_matrix, "input_path", show=_print_sorted
    )
    check.add_argument("size", type=int)
    square = add_command(
        "matrix-square", matrices.square_matrix, "input_path", "output"
    )
    product = add_command(
        "matrix-product",
        matrices.multiply_matrices,
        "left_path",
        "right_path",
        "output",
    )
    cosine = add_command("matrix-cosine", matrices.compare_rows, "input_path", "output")
    cosine.add_argument(
        "--with-columns", action="store_true", help="compare rows with columns"
    )
    for command in (square, product, cosine):
        command.add_argument(
            "--size", type=int, help="fail on an index at or above this"
        )


def _add_feature_commands(add_command: AddCommand) -> None:
    ingest = add_command(
        "feature-ingest", features.ingest_features, "input_path", "output"
    )
    cluster = add_command("cluster", features.cluster_features, "input_path", "output")
    cluster.add_argument("--clusters", type=int, default=DEFAULT_CLUSTERS)
    cluster.add_argument("--max-iterations", type=int, default=MAX_ITERATIONS)
    cluster.add_argument("--seed", type=int, default=0)
    score = add_command(
        "score", features.score_features, "model_path", "input_path", "output"
    )
    for command in (ingest, cluster, score):
        command.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks in quoted fields",
        )


def _add_table_commands(add_command: AddCommand) -> None:
    query = add_command("query", queries.store_query)
    query.add_argument(
        "name", choices=queries.discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument("output")

    follow = add_command("follow", streams.follow_files)
    follow.add_argument("table", choices=streams.STREAMING_TABLES)
    follow.add_argument("inbox", help="where the text files arrive")
    follow.add_argument(
        "folder", help="where the table and the stream's checkpoint are kept"
    )
    follow.add_argument(
        "--every", help="keep running, with a batch at an interval such as '1 minute'"
    )
