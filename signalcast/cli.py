"""Command-line interface: ``python -m signalcast <job> --option value ...``.

A job's options are generated from its function signature, so the two stay in sync. The fields of a config
dataclass become dotted options, as in ``--setup.params.max-depth``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from functools import partial
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalcast.plans import (
    experiments,
    file_chain,
    interest,
    loading,
    news,
    orders,
    prices,
    refinement,
    regression,
    stacked,
    training,
    updates,
)
from signalcast.queries.catalog import all_queries
from signalcast.session import build_session
from signalcast.sources import inputs
from signalcast.sources.tables import stream_table
from signalcast.storage import sinks
from signalcast.streaming import landing, live, market
from signalcast.streaming import news as news_streams


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of raw tables, and save its result if an output is given."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"no query is named {name}; choose from {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    return sinks.save(result, output, name) if output else result


JOBS: dict[str, Callable] = {
    "label-prices": prices.label_prices,
    "trade-volume": orders.save_volume,
    "closed-orders": orders.save_closed_orders,
    "normalize-interest": interest.save_scores,
    "rescale-interest": interest.rescale_downloads,
    "export-interest": interest.export_categories,
    "count-keywords": news.count_keywords,
    "prune-keywords": news.prune_keywords,
    "search-news": news.search_archive,
    "collect-news": news.collect,
    "count-collected": news.count_collected,
    "news-chain": news.collect_and_count,
    "backfill-news": news.backfill,
    "load-feed": loading.load_feed,
    "merge-batches": loading.merge_batches,
    "audit-files": loading.audit,
    "check-inputs": loading.check_inputs,
    "file-chain": file_chain.features_from_files,
    "upsert-bars": updates.upsert_bars,
    "upsert-interest": updates.upsert_interest,
    "upsert-orders": updates.upsert_order_states,
    "refresh-volume": updates.refresh_volume,
    "refresh-labels": updates.refresh_labels,
    "refresh-counts": updates.refresh_counts,
    "train-event": training.train_event_model,
    "train-movement": training.train_movement_model,
    "train-returns": regression.train_return_model,
    "train-pairs": training.train_pair_models,
    "run-stack": stacked.run_stack,
    "forecast": stacked.forecast,
    "validate-pairs": experiments.validate_across_pairs,
    "ablate-signals": experiments.ablate_signals,
    "audit-lookahead": experiments.audit_lookahead,
    "compare-settings": experiments.compare_settings,
    "walk-forward": experiments.walk_forward,
    "refine-dictionary": refinement.refine_dictionary,
    "stream-articles": news_streams.ingest_articles,
    "stream-counts": news_streams.count_keywords,
    "stream-lags": news_streams.publish_lags,
    "stream-event-scores": news_streams.score_events,
    "stream-volume": market.sum_volume,
    "stream-closes": market.fill_closes,
    "stream-price-volume": market.join_price_volume,
    "stream-interest": market.score_interest,
    "stream-accuracy": market.track_accuracy,
    "stream-signals": landing.follow_landed_files,
    "stream-forecasts": live.forecast_live,
    "query": run_query,
}

# Readers that load a streaming job's DataFrame arguments from a path, keyed by parameter name.
DATAFRAME_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "price_bars": partial(stream_table, name="price_bars"),
    "trade_orders": partial(stream_table, name="trade_orders"),
    "articles": inputs.stream_articles,
    "landed_files": inputs.stream_landed_files,
    "interest_hourly": partial(stream_table, name="interest_hourly"),
    "forecast_log": partial(stream_table, name="forecast_log"),
    "terms": inputs.read_terms,
    "daily": inputs.read_daily_interest,
    "labels": lambda spark, path: spark.read.parquet(path),
}

VALUE_PARSERS = {
    int: int,
    float: float,
    experiments.Candidate: experiments.Candidate.parse,
}

# Dataclass parameters whose fields become options without a prefix.
UNPREFIXED_PARAMS = ("inputs", "feeds")

REQUIRED = inspect.Parameter.empty


def _iter_parameters(
    target: Callable, prefix: str, preset: Any = REQUIRED
) -> Iterator[tuple[str, str, Any, Any]]:
    """Yield (name, option, type, default) for each parameter. The fields of ``preset`` override the defaults."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        option = f"{prefix}{name}"
        if is_dataclass(hints[name]):
            option = prefix if name in UNPREFIXED_PARAMS else f"{option}."
        yield name, option, hints[name], (
            parameter.default if preset is REQUIRED else getattr(preset, name)
        )


def _add_options(
    parser: argparse.ArgumentParser,
    target: Callable,
    prefix: str = "",
    preset: Any = REQUIRED,
) -> None:
    for _, option, hint, default in _iter_parameters(target, prefix, preset):
        if is_dataclass(hint):
            _add_options(parser, hint, option, default)
        elif hint is bool:
            parser.add_argument(
                f"--{option.replace('_', '-')}", dest=option, action="store_true"
            )
        elif hint is not SparkSession:
            is_list = get_origin(hint) in (tuple, Sequence)
            parser.add_argument(
                f"--{option.replace('_', '-')}",
                dest=option,
                metavar="VALUE",
                type=VALUE_PARSERS.get(get_args(hint)[0] if is_list else hint, str),
                nargs="+" if is_list else None,
                required=default is REQUIRED,
                default=default,
                help=None if default is REQUIRED else "default: %(default)s",
            )


def _call_with_options(
    target: Callable, spark: SparkSession, options: dict[str, Any], prefix: str = ""
) -> Any:
    def resolve(name: str, option: str, hint: Any) -> Any:
        if hint is SparkSession:
            return spark
        if hint is DataFrame:
            return DATAFRAME_READERS[name](spark, options[option])
        return (
            _call_with_options(hint, spark, options, option)
            if is_dataclass(hint)
            else options[option]
        )

    return target(
        **{
            name: resolve(name, option, hint)
            for name, option, hint, _ in _iter_parameters(target, prefix)
        }
    )


def _get_description(func: Callable) -> str:
    return inspect.getdoc(func).replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "signalcast", description="Hourly market signals and price-movement forecasts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = _get_description(job)
        job_parser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(job_parser, job)
    query_lines = (
        f"  {name}: {_get_description(query)}" for name, query in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_lines])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result, or wait for its streaming query to terminate."""
    options = vars(build_parser().parse_args(argv))
    result = _call_with_options(JOBS[options["job"]], build_session(), options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        (
            result.forecasts if isinstance(result, training.TrainingResult) else result
        ).show()
