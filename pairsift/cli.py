"""Select the sentence pairs that best cover a seed text or a phrase table.

Any arguments may be kept in a file, one per line, and given as @FILE.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from pairsift.jobs.preparation import prepare_corpus
from pairsift.jobs.selection import (
    SelectionSettings,
    extract_ngrams,
    select_by_feature_file,
    select_by_seed_file,
)
from pairsift.jobs.tracing import trace_training_file
from pairsift.jobs.tuning import Tuning
from pairsift.jobs.updates import update_corpus
from pairsift.operators.selection import TIE_BREAKS
from pairsift.queries import (
    corpora,
    estimates,
    evaluation,
    features,
    scores,
    selections,
    steps,
    streams,
    updates,
)
from pairsift.session import get_session
from pairsift.sources.corpus_store import CorpusStore
from pairsift.sources.tables import write_table

_MODULES = (
    corpora,
    features,
    scores,
    selections,
    evaluation,
    updates,
    streams,
    estimates,
    steps,
)


def collect_queries(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Callable]:
    """The ready-made queries by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(get_session(), arguments)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"pairsift: {error}\n")


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """store two aligned text files as a corpus"""
    prepare_corpus(
        spark,
        args.src,
        args.trg,
        args.out,
        languages=args.languages,
        strict=args.strict,
        resume=args.resume,
    )


def _ngrams(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the n-grams of a seed text to OUT/ngrams"""
    extract_ngrams(spark, args.seed, args.out, args.max_order)


def _select(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the best pairs of a stored corpus to OUT/training"""
    tuning = (
        Tuning.load(spark, args.tuned)
        if args.tuned
        else Tuning(args.max_order, args.decay)
    )
    settings = SelectionSettings(
        args.corpus,
        args.lang_from,
        args.lang_to,
        args.pairs,
        decay=tuning.decay,
        tie_break=args.tie_break,
        use_postings=args.postings,
        lines_per_file=args.lines_per_file,
    )
    if args.features:
        select_by_feature_file(spark, settings, args.features, args.out)
    else:
        select_by_seed_file(spark, settings, args.seed, args.out, tuning.max_order)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge a Parquet table of updates into a stored corpus"""
    update_corpus(args.corpus, spark.read.parquet(args.updates))


def _trace(spark: SparkSession, args: argparse.Namespace) -> None:
    """find the stored pair of each line of a training file, and write OUT/traced.parquet"""
    store = CorpusStore(spark, args.corpus)
    corpus = store.read_direction(args.lang_from, args.lang_to)
    write_table(
        trace_training_file(args.training_file, corpus, store.key), args.out, "traced"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a ready-made query on a folder of tables and write OUT/result.parquet"""
    query = collect_queries()[args.name]
    options = {"out": args.out} if "out" in inspect.signature(query).parameters else {}
    write_table(query(spark, args.data_dir, **options), args.out, "result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pairsift", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        sub.set_defaults(run=run)
        for name in positional:
            sub.add_argument(name)
        return sub

    prepare = command(_prepare, "src", "trg", "out")
    prepare.add_argument(
        "--languages", nargs=2, default=(), help="default: the file extensions"
    )
    prepare.add_argument(
        "--strict", action="store_true", help="refuse files of unequal length"
    )
    prepare.add_argument(
        "--resume", action="store_true", help="keep an earlier run's work"
    )

    ngrams = command(_ngrams, "seed", "out")
    ngrams.add_argument("--max-order", type=int, default=Tuning.max_order)

    select = command(_select, "out")
    select.add_argument("--corpus", required=True, help="the folder of a stored corpus")
    select.add_argument("--lang-from", required=True)
    select.add_argument("--lang-to", required=True)
    select.add_argument(
        "--pairs", required=True, type=int, help="how many pairs to select"
    )
    wanted = select.add_mutually_exclusive_group(required=True)
    wanted.add_argument("--features", help="a file of n-grams, or a phrase table")
    wanted.add_argument("--seed", help="a text whose n-grams are the features")
    select.add_argument("--max-order", type=int, default=Tuning.max_order)
    select.add_argument("--decay", type=float, default=Tuning.decay)
    select.add_argument(
        "--tuned", help="a tuning run's folder, to take order and decay from"
    )
    select.add_argument("--tie-break", choices=TIE_BREAKS, default="id")
    select.add_argument(
        "--postings", action="store_true", help="search the stored token positions"
    )
    select.add_argument(
        "--lines-per-file", type=int, help="write parts of this size in parallel"
    )

    command(_update, "corpus", "updates")

    trace = command(_trace, "training_file", "out")
    for name in ("--corpus", "--lang-from", "--lang-to"):
        trace.add_argument(name, required=True)

    queries = collect_queries()
    query = command(_query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("out")
    return parser
