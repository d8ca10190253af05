"""Search product reviews and recommend products on Apache Spark.

Each command writes to its own directory and never overwrites existing output. Errors propagate, so
a failed run exits with a non-zero status.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions.text import PRODUCT_URL_PREFIX
from reviewlens.jobs import ingest, search, training
from reviewlens.operators.corpus import prepare_corpus, extract_ratings
from reviewlens.operators.encoders import (
    SentenceEncoder,
    TokenTableEncoder,
    onnx_encoder,
)
from reviewlens.operators.ranking import CompatRanking, RelevanceRanking
from reviewlens.operators.recommender import AlsSettings, Recommender, top_products
from reviewlens.operators.tfidf import VOCABULARY_SIZE
from reviewlens.plans.catalogue import named_queries, describe_query
from reviewlens.session import build_session
from reviewlens.sources import files
from reviewlens.sources.exports import write_lists
from reviewlens.workspace import materialize

_RATING_FILES = "ratings"
_MAX_DISPLAY_ROWS = 20
_HIT_DISPLAY_SCHEMA = (
    "rank int, score double, overall double, product_url string, text string"
)
_COMPAT_DISPLAY_SCHEMA = (
    "cosine_similarity double, overall double, asin string, reviewText string"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    options.command(options)


def _convert(options: Namespace) -> None:
    """Convert plain or gzipped JSON Lines review dumps to Parquet."""
    job = ingest.load_dumps if options.skip_bad_lines else ingest.convert_dumps
    rejected_df = job(build_session(), options.source, options.output).refused
    if count := rejected_df.count():
        print(f"{count} {'line' if options.skip_bad_lines else 'file'}(s) refused:")
        rejected_df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _search(options: Namespace) -> None:
    """Save the top ten reviews for a question and recommend products to the top hit's author."""
    if options.method == search.BERT and not (
        options.encoder_tokens or options.network
    ):
        raise SystemExit(f"{search.BERT} needs --encoder-tokens or --network")
    spark = build_session()
    files.require_new_path(spark, options.output)
    questions = spark.createDataFrame(
        [(1, options.question, options.method)],
        "question_id bigint, question string, search_method string",
    )
    ranking = CompatRanking() if options.compat else RelevanceRanking()
    stop_words = _stop_words(spark, options)
    encoder = _encoder(spark, options)
    recommendations = search.search_then_recommend(
        ingest.load_reviews(spark, options.reviews, options.layout),
        questions,
        options.output,
        search.Searcher(
            stop_words, encoder, ranking, options.product_page, options.vocabulary_size
        ),
        options.fraction,
        _build_als_settings(options),
    )
    display_schema = _COMPAT_DISPLAY_SCHEMA if options.compat else _HIT_DISPLAY_SCHEMA
    spark.read.json(f"{options.output}/hits", display_schema).show(truncate=60)
    recommendations.orderBy("rank").select(
        "reviewer_id", "rank", "asin", "score"
    ).show()


def _train(options: Namespace) -> None:
    """Evaluate holdout error by iteration count, save the models, and export recommendations."""
    spark = build_session()
    first, last = options.sweep
    iteration_counts = range(first, last + 1)
    ratings = _load_ratings(spark, options)
    training.tune_and_export(
        ratings, options.output, iteration_counts, _build_als_settings(options)
    )
    spark.read.parquet(f"{options.output}/curve").orderBy("max_iter").show(
        len(iteration_counts)
    )


def _resume_training(options: Namespace) -> None:
    """Resume training from saved product factors and show the convergence history."""
    ratings = _load_ratings(build_session(), options)
    settings = _build_als_settings(options)
    history = training.continue_training(
        ratings, options.start, options.output, settings
    )
    history.orderBy("iteration").show(settings.iterations)


def _recommend(options: Namespace) -> None:
    """Export product recommendations as CSV from a saved model, without training."""
    spark = build_session()
    files.require_new_path(spark, options.output)
    model = Recommender.load(spark, options.model)
    reviewers = model.reviewers
    if options.newcomers:
        ratings = training.ratings_from_files(spark, options.newcomers)
        reviewers = materialize(model.place_newcomers(ratings))
    if options.reviewer:
        reviewers = reviewers.where(reviewers.reviewer_id.isin(options.reviewer))
    recommendations = top_products(
        reviewers, model.products, options.top, recall=options.recall
    )
    write_lists(recommendations, options.output)


def _run_query(options: Namespace) -> None:
    """Run a named query over a directory of Parquet tables."""
    spark = build_session()
    query = named_queries()[options.query]
    optional_args = {"output": options.output, "encoder": _encoder(spark, options)}
    kwargs = {name: value for name, value in optional_args.items() if value is not None}
    if unsupported := kwargs.keys() - inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.query} takes no {' and no '.join(sorted(unsupported))}"
        )
    if options.save is None:
        query(spark, options.tables, **kwargs).show(_MAX_DISPLAY_ROWS)
    else:
        files.require_new_path(spark, options.save)
        files.publish_table(query(spark, options.tables, **kwargs), options.save)


def _list_queries(options: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {describe_query(query)}")


def _load_ratings(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.layout == _RATING_FILES:
        return training.ratings_from_files(spark, options.source)
    return extract_ratings(
        prepare_corpus(ingest.load_reviews(spark, options.source, options.layout))
    )


def _stop_words(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.stop_words:
        return spark.read.parquet(options.stop_words)
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame(zip(default_stop_words), "word string")


def _encoder(spark: SparkSession, options: Namespace) -> SentenceEncoder | None:
    if options.network:
        return onnx_encoder(spark, *options.network)
    if options.encoder_tokens:
        return TokenTableEncoder(spark.read.parquet(options.encoder_tokens))
    return None


def _build_als_settings(options: Namespace) -> AlsSettings:
    return AlsSettings(
        *(getattr(options, setting.name) for setting in fields(AlsSettings))
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reviewlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    command = add_command("convert", _convert)
    command.add_argument("source", help="a dump, a folder of dumps or a glob")
    command.add_argument(
        "output", help="the folder for the reviews and for what was refused"
    )
    command.add_argument(
        "--skip-bad-lines",
        action="store_true",
        help="set bad lines aside instead of refusing the files that hold them",
    )

    command = add_command("search", _search)
    command.add_argument("reviews", help="the reviews to search")
    command.add_argument("question", help="free text")
    command.add_argument(
        "output", help="a new folder for the hits and the recommendations"
    )
    command.add_argument("method", choices=search.METHODS)
    command.add_argument("--layout", choices=ingest.LAYOUTS, default="parquet")
    command.add_argument(
        "--fraction", type=float, default=1.0, help="use a sample of the reviews"
    )
    command.add_argument(
        "--compat", action="store_true", help="rank as older saved results were"
    )
    command.add_argument(
        "--stop-words", metavar="PARQUET", help="default: Spark's English list"
    )
    command.add_argument(
        "--vocabulary-size", type=int, default=VOCABULARY_SIZE, help="for TFIDF"
    )
    command.add_argument(
        "--product-page", default=PRODUCT_URL_PREFIX, help="what precedes a product id"
    )
    _add_encoder_options(command)
    _add_als_options(command)

    command = add_command("train", _train)
    _add_rating_source(command)
    command.add_argument(
        "output", help="the folder for the curve, the models and the lists"
    )
    command.add_argument(
        "--sweep",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        default=(training.SWEPT_ITERATIONS[0], training.SWEPT_ITERATIONS[-1]),
        help="the iteration counts to measure (default: %(default)s)",
    )
    _add_als_options(command)

    command = add_command("continue", _resume_training)
    _add_rating_source(command)
    command.add_argument(
        "start", help="a model folder, or a Parquet table of asin and factors"
    )
    command.add_argument(
        "output", help="the folder for the progress and the final factors"
    )
    _add_als_options(command)

    command = add_command("recommend", _recommend)
    command.add_argument(
        "model", help="a model folder, such as <output>/model of `train`"
    )
    command.add_argument(
        "output", help="a new folder for lines of score, reviewer and product"
    )
    command.add_argument(
        "--reviewer", action="append", help="may be repeated; default: everyone"
    )
    command.add_argument(
        "--newcomers",
        metavar="RATING_FILES",
        help="serve the reviewers in these files that the model has not seen",
    )
    command.add_argument("--top", type=int, default=10, help="products per reviewer")
    command.add_argument(
        "--recall",
        type=float,
        default=1.0,
        help="below 1, settle for this share of the true best",
    )

    command = add_command("run", _run_query)
    command.add_argument(
        "query", choices=named_queries(), metavar="query", help="see `list`"
    )
    command.add_argument(
        "tables", help="the folder with reviews.parquet and the other tables"
    )
    command.add_argument(
        "--output", help="where the query keeps its model, index or export"
    )
    command.add_argument(
        "--save", help="write the rows here as Parquet instead of showing a few"
    )
    _add_encoder_options(command)

    add_command("list", _list_queries)
    return parser


def _add_rating_source(command: ArgumentParser) -> None:
    command.add_argument("source", help="the reviews or rating files to learn from")
    command.add_argument(
        "--layout", choices=(*ingest.LAYOUTS, _RATING_FILES), default="parquet"
    )


def _add_encoder_options(command: ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group()
    group.add_argument(
        "--encoder-tokens", metavar="PARQUET", help="a table of token and vector"
    )
    group.add_argument(
        "--network",
        nargs=2,
        metavar=("ONNX", "TOKENIZER_JSON"),
        help="a pretrained sentence network and its tokenizer",
    )


def _add_als_options(command: ArgumentParser) -> None:
    group = command.add_argument_group("recommender")
    for setting in fields(AlsSettings):
        group.add_argument(
            f"--{setting.name}",
            type=setting.type,
            default=setting.default,
            help="default: %(default)s",
        )
