"""Command-line interface for corpus preparation. Each command calls one job with its options as keyword arguments."""

from collections.abc import Sequence

from lodeworks.cli import AddCommand, create_parser, run_command
from lodeworks.llm import decontamination, jobs, language_id, mixing, repeated_passages
from lodeworks.llm.near_duplicates import SimilarityConfig
from lodeworks.llm.warc import ArchiveLayout


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected corpus command."""
    parser, add_command = create_parser(
        "lodeworks.llm", "Jobs that prepare a training corpus. All tables are Parquet."
    )
    _add_language_commands(add_command)
    _add_cleaning_commands(add_command)
    _add_selection_commands(add_command)
    _add_page_commands(add_command)
    return run_command(parser, argv)


def _add_language_commands(add_command: AddCommand) -> None:
    train_parser = add_command(
        "train-languages", jobs.train_languages, "labelled", "model"
    )
    train_parser.add_argument(
        "--units", type=int, default=language_id.TrainingConfig.units
    )
    train_parser.add_argument(
        "--steps", type=int, default=language_id.TrainingConfig.steps
    )
    filter_parser = add_command(
        "keep-languages", jobs.keep_languages, "documents", "model", "output"
    )
    filter_parser.add_argument("--min-score", type=float, default=language_id.MIN_SCORE)
    filter_parser.add_argument("--languages", nargs="+", help="keep only these")


def _add_cleaning_commands(add_command: AddCommand) -> None:
    dedup_parser = add_command(
        "drop-near-duplicates", jobs.drop_near_duplicates, "documents", "output"
    )
    dedup_parser.add_argument(
        "--shingle-words", type=int, default=SimilarityConfig.shingle_words
    )
    dedup_parser.add_argument(
        "--threshold", type=float, default=SimilarityConfig.threshold
    )
    repeats_parser = add_command("cut-repeats", jobs.cut_repeats, "documents", "output")
    repeats_parser.add_argument(
        "--min-bytes", type=int, default=repeated_passages.MIN_BYTES
    )
    decontaminate_parser = add_command(
        "decontaminate", jobs.decontaminate, "documents", "benchmark", "output"
    )
    decontaminate_parser.add_argument(
        "--window", type=int, default=decontamination.WINDOW_WORDS
    )
    decontaminate_parser.add_argument(
        "--min-percent", type=float, default=decontamination.MIN_PERCENT
    )
    add_command("redact-secrets", jobs.redact_secrets, "documents", "output")
    pii_parser = add_command(
        "redact-personal-data", jobs.redact_personal_data, "documents", "output"
    )
    pii_parser.add_argument(
        "--examples", help="a table of value and kind that teaches further kinds"
    )


def _add_selection_commands(add_command: AddCommand) -> None:
    mix_parser = add_command("mix", jobs.mix_sources, "documents", "weights", "output")
    mix_parser.add_argument(
        "--scale",
        type=float,
        default=1.0,
        help="the size of the mix relative to the corpus",
    )
    mix_parser.add_argument("--max-epochs", type=float, default=mixing.MAX_EPOCHS)
    mix_parser.add_argument("--seed", type=int, default=0)
    search_parser = add_command(
        "search", jobs.search, "queries", "embeddings", "output"
    )
    search_parser.add_argument("-k", type=int, default=20)
    search_parser.add_argument(
        "--scale",
        type=float,
        default=64,
        help="the number of steps per unit of a component",
    )


def _add_page_commands(add_command: AddCommand) -> None:
    url_parser = add_command("judge-urls", jobs.judge_urls, "pages", "rules", "output")
    url_parser.add_argument(
        "--labelled", help="a table of url and verdict to learn from"
    )
    archive_parser = add_command("archive", jobs.archive, "pages", "folder")
    archive_parser.add_argument(
        "--date", default=ArchiveLayout.date, help="the time that all records carry"
    )
    add_command("unpack", jobs.unpack, "folder", "output")
