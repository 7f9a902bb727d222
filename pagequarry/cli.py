"""Command-line interface. Each job, stream and named query is a subcommand with its parameters as options."""

import argparse
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagequarry import model_choices
from pagequarry.errors import InputError, OutputError
from pagequarry.plans import (
    browsing,
    collection,
    embedding,
    full_run,
    indexing,
    layout,
    learning,
    ocr,
    reports,
    retrieval,
    storage,
)
from pagequarry.queries import get_named_queries
from pagequarry.session import build_session
from pagequarry.sources.datasets import write_parquet
from pagequarry.streaming import layout as layout_streams
from pagequarry.streaming import search as search_streams
from pagequarry.streaming.arrivals import Arrivals

JOBS = (
    layout.inspect_pages,
    layout.flatten_pages,
    layout.summarize_categories,
    layout.share_categories,
    layout.embed_page_images,
    layout.embed_regions,
    layout.detect_regions,
    layout.mask_pages,
    layout.validate_annotations,
    layout.upsert_regions,
    layout.export_regions,
    layout.run_layout_flow,
    ocr.audit_intake,
    ocr.recognise_scans,
    ocr.extract_words,
    ocr.retry_failed_pages,
    ocr.catalogue_scans,
    embedding.embed_pages,
    embedding.embed_queries,
    embedding.embed_texts,
    embedding.refresh_embeddings,
    embedding.normalize_vectors,
    retrieval.search_pages,
    retrieval.score_results,
    retrieval.evaluate_retrieval,
    retrieval.search_images,
    retrieval.clean_judgments,
    retrieval.run_search_flow,
    indexing.index_pages,
    indexing.search_indexed_pages,
    indexing.compress_pages,
    indexing.search_compressed_pages,
    indexing.index_page_tokens,
    indexing.search_page_tokens,
    learning.learn_projection,
    learning.apply_projection,
    learning.learn_region_categories,
    learning.label_regions,
    learning.learn_calibration,
    learning.learn_reranker,
    learning.rerank_results,
    reports.export_report,
    reports.publish_run,
    reports.export_texts,
    reports.summarize_report,
    reports.search_report_ids,
    reports.search_report_pages,
    reports.show_report_hits,
    browsing.store_pages,
    browsing.find_page_ids,
    browsing.show_pages,
    browsing.enrich_results,
    browsing.highlight_results,
    collection.build_collection,
    collection.update_collection,
    collection.show_update,
    storage.import_pages,
    storage.export_table,
    storage.list_superseded,
    storage.pack_images,
    storage.archive_reports,
    storage.compact_dataset,
    full_run.run_all_stages,
    layout_streams.start_category_stats,
    layout_streams.start_daily_intake,
    search_streams.start_page_indexing,
    search_streams.start_query_search,
    search_streams.start_standing_search,
    search_streams.start_precision_updates,
)

_MODEL_CHOICES = {
    model_choices.OcrEngine: model_choices.ocr_engine,
    model_choices.TextEmbedder: model_choices.text_embedder,
    model_choices.ImageEmbedder: model_choices.image_embedder,
    model_choices.RegionDetector: model_choices.region_detector,
}
_IMAGE_MODEL_TYPES = (
    model_choices.OcrEngine,
    model_choices.ImageEmbedder,
    model_choices.RegionDetector,
    model_choices.ImageDecoder,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> int:
    """Run one command and return its exit status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pagequarry").setLevel(logging.INFO)
    spark = build_session(f"pagequarry {args.function.__name__}", args.master)
    try:
        _output_result(args.function(spark, **_resolve_arguments(spark, args)), args)
    except (InputError, OutputError) as error:
        print(f"pagequarry: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job and, under `query`, for each named query."""
    parser = argparse.ArgumentParser(prog="pagequarry", description=__doc__)
    parser.add_argument("--master", help="a Spark master, if not the configured one")
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in jobs:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Answer a named question about a collection folder."
    )
    query_subparsers = query_parser.add_subparsers(metavar="NAME", required=True)
    for name, query in get_named_queries().items():
        _add_command(query_subparsers, name, query)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(function=function)
    if any(
        param_type in _IMAGE_MODEL_TYPES for _, param_type in _get_parameters(function)
    ):
        parser.add_argument(
            "--decoder",
            type=model_choices.image_decoder,
            help=model_choices.image_decoder.__doc__,
        )
    for parameter, param_type in _get_parameters(function):
        if param_type == model_choices.ImageDecoder:
            parser.set_defaults(decoder=parameter.default)
            continue
        required = parameter.default is parameter.empty
        kwargs = (
            {"required": True}
            if required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        if param_type is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        elif param_type in (int, float):
            kwargs["type"] = param_type
        elif typing.get_origin(param_type) is Sequence:
            kwargs["nargs"] = "+"
        elif param_type in _MODEL_CHOICES:
            kwargs["help"] = _MODEL_CHOICES[param_type].__doc__
        elif param_type is Arrivals:
            parser.add_argument(
                "--interval",
                help="keep running, and look for files this often, such as '1 minute'",
            )
            parser.add_argument(
                "--max-bytes-per-batch", type=int, default=Arrivals.max_bytes_per_batch
            )
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    if inspect.signature(function).return_annotation is DataFrame:
        parser.add_argument(
            "--save", metavar="PATH", help="write all resulting rows as Parquet"
        )
        parser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many",
        )


def _get_parameters(function: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return each parameter after the SparkSession with its type, unwrapping `T | None` to `T`."""
    parameters = list(inspect.signature(function).parameters.values())[1:]
    hints = [parameter.annotation for parameter in parameters]
    param_types = [
        typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint
        for hint in hints
    ]
    return list(zip(parameters, param_types))


def _resolve_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    kwargs = {}
    for parameter, param_type in _get_parameters(args.function):
        value = getattr(args, parameter.name)
        if param_type is Arrivals:
            value = Arrivals(value, args.interval, args.max_bytes_per_batch)
        elif param_type in _MODEL_CHOICES and value is not None:
            value = _MODEL_CHOICES[param_type](spark, value)
            if param_type in _IMAGE_MODEL_TYPES and args.decoder:
                value = replace(value, decode=args.decoder)
        kwargs[parameter.name] = value
    return kwargs


def _output_result(result: object, args: argparse.Namespace) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif args.save:
        print(json.dumps({"rows": write_parquet(result, args.save)}))
    else:
        result.show(args.show, truncate=False)
