"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from spendscape.errors import InputError
from spendscape.models import ModelPair
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.solvers import METHODS
from spendscape.plans import (
    from_ledger,
    full_run,
    ingest,
    questions,
    rules,
    scoring,
    segmentation,
    upkeep,
    validation,
)
from spendscape.queries.listing import all_queries
from spendscape.session import start_session
from spendscape.settings import DEFAULTS, SOLVERS, Settings
from spendscape.sources.exports import read_numbered_lines
from spendscape.sources.workspace import Workspace
from spendscape.streaming.runtime import watch_export_lines, watch_exports
from spendscape.streaming.scoring import (
    ingest_exports,
    ingest_exports_by_name,
    totals_by_export,
)

Command = Callable[[Namespace, Workspace], DataFrame]

_INPUTS = {
    "csv": "a CSV export, or a folder of them",
    "customers": "the customer table",
    "feed": "a delivery of monthly summaries, as Parquet",
    "ledger": "card entries, as Parquet",
    "accounts": "card accounts, as Parquet",
    "model": "the folder of a saved model, such as WORKSPACE/models/kmeans",
    "data_dir": "the folder of the card issuer's tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendscape").setLevel(logging.INFO)
    try:
        options.command(options, Workspace(start_session(), options.workspace)).show(
            truncate=40
        )
    except (InputError, FileNotFoundError) as error:
        print(f"spendscape: {error}", file=sys.stderr)
        return 1
    return 0


def _run_pipeline(options: Namespace, workspace: Workspace) -> DataFrame:
    """Clean, project, sweep k, segment by both methods and score them on held-out rows."""
    settings = _build_settings(options)
    scores = full_run.run_segmentation(
        options.csv, workspace, settings, *_get_csv_options(options)
    )
    return workspace.publish("holdout_scores", scores)


def _describe_segments(options: Namespace, workspace: Workspace) -> DataFrame:
    """After `run`: rank, bin and band both models' segments and list the underspenders."""
    models = [
        scoring.load_model(workspace.spark, workspace.models(m).folder) for m in METHODS
    ]
    holders = workspace.table("complete_holders").read()
    tables = questions.describe_segments(
        holders, ModelPair.of(*models), workspace, options.key
    )
    return tables["segment_spend"]


def _validate_export(options: Namespace, workspace: Workspace) -> DataFrame:
    """Check an export line by line and quarantine the bad lines."""
    lines = read_numbered_lines(workspace.spark, options.csv)
    return ingest.quarantine_export(lines, workspace, options.by_name).rejected


def _load_export(options: Namespace, workspace: Workspace) -> DataFrame:
    """Store every data line of an export as a typed row, damaged or not."""
    return ingest.load_export(options.csv, workspace, options.by_name)


def _prepare_features(options: Namespace, workspace: Workspace) -> DataFrame:
    """Store each customer's raw, scaled and projected feature vectors."""
    customers = _load_training_customers(options, workspace)
    return segmentation.prepare_features(customers, workspace, _build_settings(options))


def _choose_k(options: Namespace, workspace: Workspace) -> DataFrame:
    """Fit each number of segments and mark the best."""
    sweep = (
        segmentation.choose_k
        if options.method == "kmeans"
        else segmentation.choose_mixture_k
    )
    curves = sweep(
        _load_training_customers(options, workspace), _build_settings(options)
    )
    return workspace.publish(f"{options.method}_curves", curves)


def _segment_customers(options: Namespace, workspace: Workspace) -> DataFrame:
    """Fit and save one model, and store the labelled customers."""
    customers = _load_training_customers(options, workspace)
    return segmentation.segment_table(
        customers, options.method, workspace, _build_settings(options)
    )


def _compare_models(options: Namespace, workspace: Workspace) -> DataFrame:
    """Rank k-means against the Gaussian mixture on held-out rows."""
    customers = _load_training_customers(options, workspace)
    ranks = validation.compare_models(customers, workspace, _build_settings(options))
    return workspace.publish("model_comparison", ranks)


def _analyze_spending(options: Namespace, workspace: Workspace) -> DataFrame:
    """Find the segment that spends most, and where the holders with room to spend are."""
    customers = _load_training_customers(options, workspace)
    answers = questions.answer_spending_questions(customers, _build_settings(options))
    return workspace.publish("spending_answers", answers)


def _score_customers(options: Namespace, workspace: Workspace) -> DataFrame:
    """Label customers by a saved model, without refitting."""
    return scoring.score_from_saved(
        _read_customers(options, workspace), options.model, workspace, options.key
    )


def _extract_rules(options: Namespace, workspace: Workspace) -> DataFrame:
    """Explain a saved model's segments by threshold rules on the raw features."""
    model = scoring.load_model(workspace.spark, options.model)
    features = model.projection.features
    valid_df = filter_usable_rows(
        _load_training_customers(options, workspace), options.key, features
    )
    return rules.explain_segments(model.score(valid_df), workspace, features)


def _watch_exports(options: Namespace, workspace: Workspace) -> DataFrame:
    """Score each new CSV export in a folder exactly once, by a saved model."""
    model = scoring.load_model(workspace.spark, options.model)
    read_stream = watch_export_lines if options.by_name else watch_exports
    ingest_stream = ingest_exports_by_name if options.by_name else ingest_exports
    job = ingest_stream(
        read_stream(workspace.spark, options.csv), model, workspace, options.every
    )
    return totals_by_export(job.result())


def _merge(options: Namespace, workspace: Workspace) -> DataFrame:
    """Merge a delivery of the feed into the current holders and their segment history."""
    model = scoring.load_model(workspace.spark, options.model)
    feed = workspace.spark.read.parquet(options.feed)
    upkeep.init_current_holders(_read_customers(options, workspace), workspace)
    upkeep.merge_history(feed, model, workspace)
    return upkeep.upsert_current_holders(feed, workspace).groupBy("outcome").count()


def _segment_ledger(options: Namespace, workspace: Workspace) -> DataFrame:
    """Summarise raw card entries per half-year and segment the summaries."""
    ledger, accounts = map(
        workspace.spark.read.parquet, (options.ledger, options.accounts)
    )
    settings = _build_settings(options)
    return from_ledger.segment_ledger(
        ledger, accounts, workspace, options.method, settings
    )


def _run_query(options: Namespace, workspace: Workspace) -> DataFrame:
    """Run a ready-made query and store its result under its name."""
    result = all_queries()[options.name](workspace.spark, options.data_dir)
    return workspace.publish(options.name, result)


def _read_customers(options: Namespace, workspace: Workspace) -> DataFrame:
    if options.format == "csv":
        return ingest.read_holders(
            options.customers, workspace, *_get_csv_options(options)
        )
    return workspace.spark.read.format(options.format).load(options.customers)


def _load_training_customers(options: Namespace, workspace: Workspace) -> DataFrame:
    """Load training data. CSV is cleaned and staged as Parquet because fitting rescans it."""
    if options.format == "csv":
        return ingest.load_complete_rows(
            options.customers, workspace, *_get_csv_options(options)
        )
    return _read_customers(options, workspace)


def _get_csv_options(options: Namespace) -> tuple[bool, bool]:
    return options.infer_schema, options.by_name


def _build_settings(options: Namespace) -> Settings:
    values = {field.name: getattr(options, field.name) for field in fields(Settings)}
    return Settings(
        **{n: tuple(v) if isinstance(v, list) else v for n, v in values.items()}
    )


def _build_fit_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)

    def add_option(name: str, help_text: str, **kwargs) -> None:
        default = getattr(DEFAULTS, name.replace("-", "_"))
        parser.add_argument(f"--{name}", default=default, help=help_text, **kwargs)

    add_option(
        "features", "the numeric columns to segment on", nargs="+", metavar="COLUMN"
    )
    add_option("axes", "principal axes to keep", type=int)
    add_option("k", "the number of segments", type=int)
    add_option(
        "k-values", "the numbers of segments to try", type=int, nargs="+", metavar="K"
    )
    add_option("seed", "seed of the models' starts", type=int)
    add_option(
        "train-share", "the share of rows that train in a hold-out test", type=float
    )
    add_option("split-seed", "seed of the hold-out split", type=int)
    add_option(
        "solver",
        "fit in shared passes, or with Spark's stock estimators",
        choices=SOLVERS,
    )
    return parser


def _build_parser() -> ArgumentParser:
    fit = _build_fit_parser()
    key, method, by_name, table = (ArgumentParser(add_help=False) for _ in range(4))
    by_name.add_argument(
        "--by-name", action="store_true", help="find CSV columns by their header"
    )
    schema = ArgumentParser(add_help=False, parents=[by_name])
    key.add_argument(
        "--key", default=DEFAULTS.key, help="the column that identifies a customer"
    )
    method.add_argument(
        "--method", choices=METHODS, default="kmeans", help="the kind of model"
    )
    schema.add_argument(
        "--infer-schema", action="store_true", help="read CSV of any columns"
    )
    table.add_argument(
        "--format", default="csv", help="the customer table's Spark data source"
    )

    parser = ArgumentParser("spendscape", description="Customer segmentation on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, inputs: list[str], *parents
    ) -> ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            parents=parents,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for source in inputs:
            subparser.add_argument(source, help=_INPUTS[source])
        subparser.add_argument(
            "workspace", help="the folder for tables, models and reports"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run_pipeline, ["csv"], schema, key, fit)
    add_command("describe", _describe_segments, [], key)
    add_command("validate", _validate_export, ["csv"], by_name)
    add_command("load", _load_export, ["csv"], by_name)
    add_command("prepare", _prepare_features, ["customers"], table, schema, key, fit)
    add_command("choose-k", _choose_k, ["customers"], table, schema, method, key, fit)
    add_command(
        "segment", _segment_customers, ["customers"], table, schema, method, key, fit
    )
    add_command("compare", _compare_models, ["customers"], table, schema, key, fit)
    add_command("questions", _analyze_spending, ["customers"], table, schema, key, fit)
    add_command("score", _score_customers, ["customers", "model"], table, schema, key)
    add_command("rules", _extract_rules, ["customers", "model"], table, schema, key)
    add_command("merge", _merge, ["customers", "feed", "model"], table, schema)
    add_command(
        "segment-ledger", _segment_ledger, ["ledger", "accounts"], method, key, fit
    )
    add_command("watch", _watch_exports, ["csv", "model"], by_name).add_argument(
        "--every",
        help="keep running and look again at this interval, such as '1 minute'",
    )
    add_command("query", _run_query, ["data_dir"]).add_argument(
        "--name",
        required=True,
        choices=sorted(all_queries()),
        metavar="QUERY",
        help="%(choices)s",
    )
    return parser
