"""Command-line interface for the Spark jobs. Run ``python -m ledgerscore --help`` to list the commands."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.errors import LedgerscoreError
from ledgerscore.models.clustering import N_SEGMENTS
from ledgerscore.models.encoder import ENCODINGS, WOE, FeatureConfig
from ledgerscore.models.risk_model import RiskModel
from ledgerscore.models.segments import Segments
from ledgerscore.models.selection import FOREST_GRID, LOGISTIC_GRID
from ledgerscore.models.storage import FAMILIES, load_model
from ledgerscore.models.training_set import MAX_FIT_ROWS
from ledgerscore.plans import features, ingest, profile, scoring, segmentation, training
from ledgerscore.plans.registry import (
    ModelRegistry,
    register_logged_runs,
    review_versions,
)
from ledgerscore.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    Field,
    fields_with_string_types,
)
from ledgerscore.session import build_session
from ledgerscore.sources.ledger import LEDGER_FORMATS, read_ledger
from ledgerscore.sources.tables import MAX_PARAMETER_ROWS, read_with_schema
from ledgerscore.sources.versions import Version
from ledgerscore.streaming.batches import TriggerConfig
from ledgerscore.streaming.customer_table import CustomerTable
from ledgerscore.streaming.exports import ExportLoader
from ledgerscore.streaming.payments import LiveDailyVolume, LiveScores
from ledgerscore.streaming.requests import RequestHealth, RequestScorer

CommandResult = Version | StreamingQuery | DataFrame | None
Command = Callable[[SparkSession, Namespace], CommandResult]

# Shared argument groups, keyed by the names passed to ``_register_command``.
_ARGUMENTS = {
    "exports": {"exports": {"help": "CSV file or folder of CSV files"}},
    "payments": {
        "payments": {"help": "the ledger"},
        "--format": {
            "choices": LEDGER_FORMATS,
            "default": "parquet",
            "help": "how the ledger is stored",
        },
    },
    "labels": {"labels": {"help": "Parquet table of customer_id and is_high_risk"}},
    "requests": {
        "requests": {"help": "Parquet table of request_id, received_at and payload"}
    },
    "runs": {"runs": {"help": "Parquet table of training runs"}},
    "predictions": {
        "predictions": {"help": "Parquet table of run_id, customer_id and probability"}
    },
    "landing": {"landing": {"help": "folder into which whole files are moved"}},
    "model": {
        "model": {"help": "model folder, or a registry together with --model-version"},
        "--model-version": {
            "metavar": "NUMBER|best",
            "help": "which registered model to use",
        },
        "--family": {
            "choices": FAMILIES,
            "help": "needed for a folder without model_settings",
        },
    },
    "output": {"output": {"help": "folder for the results"}},
    "fields": {
        "--text-fields": {
            "nargs": "+",
            "default": [],
            "choices": CATEGORICAL_FEATURES,
            "help": "codes that arrive as text",
        }
    },
    "recipe": {
        "--encoding": {
            "choices": ENCODINGS,
            "default": WOE,
            "help": "how categories become numbers",
        },
        "--exclude": {
            "nargs": "+",
            "default": [],
            "choices": FEATURES,
            "help": "features to leave out",
        },
    },
    "holdout": {
        "--strict-holdout": {
            "action": "store_true",
            "help": "fit the encoding on training customers only",
        }
    },
    "segments": {"--segments": {"help": "folder with earlier model_segments"}},
    "saved_segments": {"segments": {"help": "folder with model_segments"}},
    "fit": {
        "--max-fit-rows": {
            "type": int,
            "default": MAX_FIT_ROWS,
            "help": "customers per classifier fit",
        }
    },
    "pin": {
        "registry": {"help": "folder of registered models"},
        "--model-version": {
            "type": int,
            "required": True,
            "help": "the version that is in use",
        },
    },
    "count": {
        "--count": {
            "type": int,
            "default": N_SEGMENTS,
            "help": "number of segments for a fresh fit",
        }
    },
    "pace": {
        "--interval": {
            "help": "keep running, with a batch every so often, such as '30 seconds'"
        }
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arg_groups: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arg_groups
        return handler

    return register


@_register_command("ingest", "exports", "output", "fields")
def _ingest(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load CSV exports into a cleaned table and quarantine invalid rows."""
    return ingest.ingest_exports(spark, args.exports, args.output, _get_fields(args))


@_register_command("ingest-by-header", "exports", "output", "fields")
def _ingest_by_header(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load CSV exports with different layouts, resolving columns from each file's header."""
    return ingest.ingest_by_header(spark, args.exports, args.output, _get_fields(args))


@_register_command("audit", "exports", "output", "fields")
def _audit(spark: SparkSession, args: Namespace) -> CommandResult:
    """Report unexpected headers, column type drift and rejected lines in CSV exports."""
    return ingest.audit_exports(spark, args.exports, args.output, _get_fields(args))


@_register_command("profile", "payments", "output", "fields")
def _profile(spark: SparkSession, args: Namespace) -> CommandResult:
    """Profile a raw ledger and write one table per report section."""
    if args.format == "csv":
        return profile.profile_exports(
            spark, args.payments, args.output, _get_fields(args)
        )
    return profile.profile_payments(_read_payments(spark, args), args.output)


@_register_command("segment", "payments", "output", "fields", "segments", "count")
def _segment(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fit customer segments from scratch or warm-start from saved segments."""
    if args.segments:
        return segmentation.refit_segments(
            _read_payments(spark, args),
            Segments.load(spark, args.segments),
            args.output,
        )
    return segmentation.fit_segments(
        _read_payments(spark, args), args.output, args.count
    )


@_register_command("label", "exports", "saved_segments", "output", "fields")
def _label(spark: SparkSession, args: Namespace) -> CommandResult:
    """Label the customers in CSV exports using saved segments."""
    return segmentation.label_exports(
        spark, args.exports, args.segments, args.output, _get_fields(args)
    )


@_register_command("customers", "payments", "output", "fields", "segments")
def _build_customer_table(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write one labelled row per customer."""
    segments = Segments.load(spark, args.segments) if args.segments else None
    return features.build_customer_table(
        _read_payments(spark, args), args.output, segments
    )


@_register_command("matrix", "exports", "output", "fields", "recipe")
def _build_feature_matrix(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write the labelled, encoded and scaled feature matrix with its fitted parameters."""
    return features.build_model_matrix(
        spark, args.exports, args.output, _build_feature_config(args), _get_fields(args)
    )


@_register_command("train", "exports", "output", "fields", "recipe", "holdout", "fit")
def _train(spark: SparkSession, args: Namespace) -> CommandResult:
    """Label customers, tune both model families and register the models that pass evaluation."""
    return training.train_risk_models(
        spark,
        args.exports,
        args.output,
        _build_feature_config(args),
        _get_fields(args),
        encode_before_split=not args.strict_holdout,
        max_fit_rows=args.max_fit_rows,
    )


@_register_command("tune", "payments", "labels", "output", "fields", "recipe", "fit")
def _tune(spark: SparkSession, args: Namespace) -> CommandResult:
    """Cross-validate all candidates on the given labels and save the best model."""
    labels = read_with_schema(spark, args.labels, "risk_labels")
    grid = LOGISTIC_GRID + FOREST_GRID
    return training.tune_model(
        _read_payments(spark, args),
        labels,
        grid,
        args.output,
        _build_feature_config(args),
        args.max_fit_rows,
    )


@_register_command("register", "runs", "predictions", "labels", "output")
def _register(spark: SparkSession, args: Namespace) -> CommandResult:
    """Evaluate logged training runs and register those that pass."""
    runs = read_with_schema(spark, args.runs, "training_runs")
    labels = read_with_schema(spark, args.labels, "risk_labels")
    return register_logged_runs(
        runs,
        read_with_schema(spark, args.predictions, "run_predictions"),
        labels,
        args.output,
    )


@_register_command("review", "payments", "labels", "pin", "fields")
def _compare_versions(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compare every registered model version with the deployed version on the current ledger and labels."""
    registry = ModelRegistry(spark, args.registry)
    labels = read_with_schema(spark, args.labels, "risk_labels")
    return review_versions(
        registry, _read_payments(spark, args), labels, args.model_version
    ).orderBy("model_version")


@_register_command("score", "payments", "model", "output", "fields")
def _score(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score every customer in a ledger."""
    return scoring.score_payments(
        _read_payments(spark, args), _load_registered_model(spark, args), args.output
    )


@_register_command("answer", "requests", "model", "output", "fields")
def _score_requests(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write a response for every logged scoring request."""
    requests = read_with_schema(spark, args.requests, "score_requests")
    return scoring.answer_requests(
        requests, _load_registered_model(spark, args), args.output, _get_fields(args)
    )


@_register_command("upsert-scores", "runs", "predictions", "output")
def _upsert_scores(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert run predictions into the current scores table."""
    predictions = read_with_schema(spark, args.predictions, "run_predictions")
    scoring.upsert_current_scores(
        predictions, read_with_schema(spark, args.runs, "training_runs"), args.output
    )


@_register_command("merge-exports", "payments", "landing", "output", "fields", "pace")
def _merge_exports(spark: SparkSession, args: Namespace) -> CommandResult:
    """Incrementally merge CSV exports into a customer table; the ledger is only used for the initial load."""
    table = CustomerTable(spark, args.output, _get_fields(args))
    table.create(_read_payments(spark, args))
    return table.merge_exports(args.landing, TriggerConfig(args.interval))


@_register_command("stream-exports", "landing", "output", "fields", "pace")
def _stream_exports(spark: SparkSession, args: Namespace) -> CommandResult:
    """Ingest CSV exports as they arrive, processing each file once."""
    return ExportLoader(spark, args.output, _get_fields(args)).start(
        args.landing, TriggerConfig(args.interval)
    )


@_register_command("stream-requests", "landing", "model", "output", "fields", "pace")
def _stream_requests(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score requests as they arrive."""
    scorer = RequestScorer(spark, args.output, _get_fields(args))
    return scorer.start(
        args.landing, _load_registered_model(spark, args), TriggerConfig(args.interval)
    )


@_register_command("stream-health", "landing", "output", "fields", "pace")
def _stream_health(spark: SparkSession, args: Namespace) -> CommandResult:
    """Count accepted and rejected requests per hour as they arrive."""
    return RequestHealth(spark, args.output, _get_fields(args)).start(
        args.landing, TriggerConfig(args.interval)
    )


@_register_command("stream-scores", "landing", "model", "output", "pace")
def _stream_scores(spark: SparkSession, args: Namespace) -> CommandResult:
    """Update customer scores as payments arrive."""
    return LiveScores(spark, args.output).start(
        args.landing, _load_registered_model(spark, args), TriggerConfig(args.interval)
    )


@_register_command("stream-volume", "landing", "output", "pace")
def _stream_volume(spark: SparkSession, args: Namespace) -> CommandResult:
    """Update daily payment counts as payments arrive."""
    return LiveDailyVolume(spark, args.output).start(
        args.landing, TriggerConfig(args.interval)
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        _handle_result(
            args.run(SparkSession.getActiveSession() or _create_session(args), args)
        )
    except LedgerscoreError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerscore", description="Payment analytics and risk scoring on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_group in arg_groups:
            for flag, options in _ARGUMENTS[arg_group].items():
                subparser.add_argument(flag, **options)
    return parser


def _create_session(args: Namespace) -> SparkSession:
    overrides = {
        name: value for name, _, value in (pair.partition("=") for pair in args.conf)
    }
    return build_session(args.master, overrides)


def _handle_result(result: CommandResult) -> None:
    if isinstance(result, Version):
        print(result.folder)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(MAX_PARAMETER_ROWS, truncate=False, vertical=True)


def _get_fields(args: Namespace) -> Sequence[Field]:
    return fields_with_string_types(args.text_fields)


def _read_payments(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_ledger(spark, args.payments, args.format, _get_fields(args))


def _build_feature_config(args: Namespace) -> FeatureConfig:
    return FeatureConfig(encoding=args.encoding, exclude=args.exclude)


def _load_registered_model(spark: SparkSession, args: Namespace) -> RiskModel:
    if args.model_version is None:
        return load_model(spark, args.model, args.family)
    return ModelRegistry(spark, args.model).load(
        None if args.model_version == "best" else int(args.model_version)
    )
