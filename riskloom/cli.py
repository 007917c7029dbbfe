"""Command-line interface with one subcommand per job. Master and cluster settings come from ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, fields

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.risk import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    SCORE_SCALE,
    PointScale,
)
from riskloom.jobs import (
    evaluation,
    exploration,
    ingest,
    mart,
    monitoring,
    pipelines,
    retraining,
    scoring,
    training,
)
from riskloom.jobs.client_buckets import ClientBuckets
from riskloom.jobs.mart_versions import MartStore, read_delivery
from riskloom.jobs.search import GUIDED_WAVES, search_adaptively
from riskloom.models import Model
from riskloom.operators.applications import filter_labelled
from riskloom.operators.catalog import build_feature_catalog
from riskloom.operators.drift import ALERT_ABOVE, DOWNTURN, Shift
from riskloom.operators.explain import REASONS_PER_SIDE
from riskloom.operators.rollups import RollupSpec, roll_up
from riskloom.operators.sampling import SEED, TEST_SHARE
from riskloom.operators.scoring import ScoringPolicy
from riskloom.operators.tuning import TRIALS, TUNING_ROWS
from riskloom.plans.directory import named_queries
from riskloom.session import build_session
from riskloom.sources.registry import CHAMPION, ModelNotFoundError, ModelRegistry
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.storage import read_json
from riskloom.sources.tables import read_raw_tables, read_table, write_table
from riskloom.streaming.feeds import read_parquet_stream
from riskloom.streaming.requests import start_scoring

Args = argparse.Namespace

OPTIONS = {
    "raw": {"required": True, "help": "folder of delivered CSV files"},
    "staging": {"required": True, "help": "folder for the staged Parquet tables"},
    "data": {"required": True, "help": "folder of source tables"},
    "delivery": {
        "required": True,
        "help": "folder with new rows for some or all source tables",
    },
    "delivery-name": {
        "help": "what tells this delivery from others (default: a digest of its rows)"
    },
    "added-in": {
        "required": True,
        "type": int,
        "help": "the mart version that the faulty delivery went into",
    },
    "store": {"required": True, "help": "folder of the deliveries and mart versions"},
    "buckets": {
        "type": int,
        "help": "buckets per table (default: by the size of the largest)",
    },
    "bucketed": {
        "action": "store_true",
        "help": "--data was staged by the bucket command",
    },
    "pipeline": {"required": True, "help": "folder of a saved Spark ML PipelineModel"},
    "mart": {
        "required": True,
        "help": "folder that the mart was published to, or a store of its versions",
    },
    "out": {"required": True, "help": "folder for the results"},
    "input": {"required": True, "help": "Parquet file or folder of scoring requests"},
    "model": {
        "required": True,
        "help": "folder of a model registry or of an exported model",
    },
    "spec": {"required": True, "help": "JSON file with a roll-up specification"},
    "version": {"required": True, "help": "a stored model version"},
    "alias": {"default": CHAMPION, "help": "model alias (default: %(default)s)"},
    "registry": {"help": "folder of the registry to store models in (default: --out)"},
    "seed": {
        "type": int,
        "default": SEED,
        "help": "seed of splits and fits (default: %(default)s)",
    },
    "test-share": {
        "type": float,
        "default": TEST_SHARE,
        "help": "size of the holdout (default: %(default)s)",
    },
    "jdbc-url": {"help": "also replace the mart's table in this database"},
    "tune": {"action": "store_true", "help": "search the trees' parameters first"},
    "adaptive": {
        "action": "store_true",
        "help": "search them by successive halving, which resumes after a stop",
    },
    "guided": {
        "action": "store_true",
        "help": "propose later settings from the results of earlier ones",
    },
    "trials": {
        "type": int,
        "default": TRIALS,
        "help": "settings to try per tree model (default: %(default)s)",
    },
    "tuning-rows": {
        "type": int,
        "default": TUNING_ROWS,
        "help": "rows to tune on (default: %(default)s)",
    },
    "sample": {"type": int, "help": "train on this many rows only, as a trial run"},
    "patience": {
        "type": int,
        "help": "stop boosting after this many trees without a better ranking (slower)",
    },
    "vet-text": {
        "action": "store_true",
        "help": "keep text features that only overfit out of the scorecard",
    },
    "params": {"help": "JSON file of tree parameters, as tuning writes it"},
    "calibrated": {
        "action": "store_true",
        "help": "pass the PD through the model's calibrator",
    },
    "scale": {
        "nargs": 3,
        "type": float,
        "default": astuple(SCORE_SCALE),
        "metavar": ("POINTS", "ODDS", "DOUBLING"),
        "help": "the score at given good-to-bad odds, and the points that double the odds (default: %(default)s)",
    },
    "segments": {
        "nargs": 2,
        "type": float,
        "default": (MEDIUM_RISK_THRESHOLD, HIGH_RISK_THRESHOLD),
        "metavar": ("MEDIUM", "HIGH"),
        "help": "the PDs at which these segments start (default: %(default)s)",
    },
    "reasons": {
        "type": int,
        "default": REASONS_PER_SIDE,
        "help": "reasons each way (default: %(default)s)",
    },
    "interval": {"help": "keep running, with a batch this often, such as '30 seconds'"},
    "batch": {
        "help": "Parquet table of current mart features (default: the mart's unlabelled rows)"
    },
    "threshold": {
        "type": float,
        "default": ALERT_ABOVE,
        "help": "alert above this PSI (default: %(default)s)",
    },
    "shifts": {
        "help": 'JSON file such as {"amt_credit": {"times": 1.4}, "ext_source_2": {"plus": -0.1}}'
    },
}


def _load_model(spark: SparkSession, args: Args) -> Model:
    return ModelRegistry(spark, args.model).load(args.alias)


def _build_scoring_policy(args: Args) -> ScoringPolicy:
    return ScoringPolicy(
        args.calibrated, PointScale(*args.scale), *args.segments, args.reasons
    )


def _build_training_options(args: Args) -> training.TrainingOptions:
    return training.TrainingOptions(
        **{f.name: getattr(args, f.name) for f in fields(training.TrainingOptions)}
    )


def _ingest(spark: SparkSession, args: Args) -> DataFrame:
    """Stage the eight raw CSV files as Parquet."""
    return ingest.control_totals(ingest.stage_raw_tables(spark, args.raw, args.staging))


def _audit(spark: SparkSession, args: Args) -> DataFrame:
    """Check the source tables for orphan records, duplicate rows and future dates."""
    return ingest.audit_sources(spark, args.data, args.out).filter("n_found > 0")


def _mart(spark: SparkSession, args: Args) -> DataFrame:
    """Build and publish the feature mart, its catalog and the train/test split."""
    options = {
        "test_share": args.test_share,
        "seed": args.seed,
        "jdbc_url": args.jdbc_url,
    }
    if args.bucketed:
        return build_feature_catalog(
            mart.publish_table(
                ClientBuckets.open(spark, args.data).mart(), args.out, **options
            )
        )
    return build_feature_catalog(
        mart.publish_mart(spark, args.data, args.out, **options)
    )


def _publish(spark: SparkSession, args: Args) -> DataFrame:
    """Add a delivery to a store, and publish a complete new version of the mart."""
    store = MartStore(spark, args.store)
    options = {"test_share": args.test_share, "seed": args.seed}
    version = store.publish(
        read_delivery(spark, args.delivery), args.delivery_name, **options
    )
    return store.feature_changes([version.number]).orderBy("n_changed", ascending=False)


def _withdraw(spark: SparkSession, args: Args) -> DataFrame:
    """Roll back a faulty delivery by publishing a new mart version without it."""
    store = MartStore(spark, args.store)
    version = store.withdraw(args.added_in, test_share=args.test_share, seed=args.seed)
    return store.feature_changes([version.number]).orderBy("n_changed", ascending=False)


def _bucket(spark: SparkSession, args: Args) -> None:
    """Bucket the source tables by client so the mart can be built without a shuffle."""
    ClientBuckets.stage(read_raw_tables(spark, args.data), args.staging, args.buckets)


def _rollup(spark: SparkSession, args: Args) -> DataFrame:
    """Aggregate a history table using a custom roll-up specification."""
    spec = RollupSpec.from_dict(read_json(spark, args.spec))
    features = roll_up(read_table(spark, args.data, spec.source), spec)
    return build_feature_catalog(
        write_table(features, args.out, "rollup").drop(spec.key)
    )


def _explore(spark: SparkSession, args: Args) -> DataFrame:
    """Profile the stored mart."""
    return exploration.explore_mart(spark, args.mart, args.data, args.out)


def _train(spark: SparkSession, args: Args) -> DataFrame:
    """Train, compare and save the three candidate models."""
    return training.train_models(
        spark, args.mart, args.out, _build_training_options(args), args.registry
    )


def _search(spark: SparkSession, args: Args) -> DataFrame:
    """Tune tree hyperparameters with successive halving; rerun to resume."""
    waves = GUIDED_WAVES if args.guided else ()
    search = search_adaptively(
        mart.read_modelling_table(spark, args.mart),
        args.out,
        waves=waves,
        seed=args.seed,
    )
    return search.store(spark, args.out).orderBy("round_no", "cv_auc", ascending=False)


def _validate_pipeline(spark: SparkSession, args: Args) -> DataFrame:
    """Score the stored mart with any saved Spark ML pipeline, and measure its discrimination and drift."""
    mart_dir = mart.current_folder(spark, args.mart)
    pipeline_model = pipelines.load_pipeline(spark, args.pipeline)
    tables = (
        read_table(spark, mart_dir, name)
        for name in (mart.MART_TABLE, mart.SPLIT_TABLE)
    )
    scores = write_table(
        pipelines.score_populations(pipeline_model, *tables), args.out, scoring.SCORES
    )
    return write_table(
        pipelines.validate_populations(scores, args.threshold),
        args.out,
        "pipeline_validation",
    )


def _evaluate(spark: SparkSession, args: Args) -> DataFrame:
    """Fit, calibrate, explain and audit a tree model."""
    options = {
        "params_file": args.params,
        "registry_dir": args.registry,
        "seed": args.seed,
    }
    return evaluation.validate_trees(spark, args.mart, args.out, **options).filter(
        "section <> 'importance'"
    )


def _promote(spark: SparkSession, args: Args) -> None:
    """Point an alias at a registered model version."""
    ModelRegistry(spark, args.model).set_alias(args.version, args.alias)


def _export(spark: SparkSession, args: Args) -> None:
    """Export a model from its registry for standalone scoring."""
    ModelRegistry(spark, args.model).export(args.out, args.alias)


def _score_requests(spark: SparkSession, args: Args) -> DataFrame:
    """Validate and score a batch of requests."""
    requests = spark.read.schema(SCHEMAS["score_requests"]).parquet(args.input)
    return scoring.answer_requests(
        requests, _load_model(spark, args), args.out, _build_scoring_policy(args)
    )


def _score_portfolio(spark: SparkSession, args: Args) -> DataFrame:
    """Score every application in the stored mart."""
    portfolio = mart.read_mart(spark, args.mart)
    return scoring.score_applications(
        portfolio, _load_model(spark, args), args.out, _build_scoring_policy(args)
    )


def _stream_requests(spark: SparkSession, args: Args) -> None:
    """Validate and score requests as their files arrive."""
    request_stream = read_parquet_stream(spark, args.input, SCHEMAS["score_requests"])
    model = _load_model(spark, args)
    start_scoring(
        request_stream,
        model,
        args.out,
        _build_scoring_policy(args),
        interval=args.interval,
    ).awaitTermination()


def _drift(spark: SparkSession, args: Args) -> DataFrame:
    """Check a batch for feature drift and PD drift."""
    options = {
        "batch_path": args.batch,
        "threshold": args.threshold,
        "alias": args.alias,
    }
    return monitoring.check_drift(
        spark, args.mart, args.model, args.out, **options
    ).orderBy("drift_rank")


def _stress(spark: SparkSession, args: Args) -> DataFrame:
    """Stress-test the labelled portfolio by shifting its inputs and rescoring it."""
    shifts = (
        {name: Shift(**s) for name, s in read_json(spark, args.shifts).items()}
        if args.shifts
        else DOWNTURN
    )
    portfolio = filter_labelled(mart.read_mart(spark, args.mart))
    return monitoring.stress_portfolio(
        portfolio, _load_model(spark, args), args.out, shifts, args.threshold
    ).drift


def _retrain(spark: SparkSession, args: Args) -> DataFrame:
    """Run the full pipeline from source tables to scored applications; rerun to resume."""
    return retraining.retrain(
        spark, args.data, args.out, _build_training_options(args), args.registry
    )


def _query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query and write its output to the ``result`` table."""
    cli_values = vars(args) | {"out_dir": args.out}
    options = {
        name: cli_values[name]
        for name in inspect.signature(args.query).parameters
        if name in cli_values
    }
    return write_table(args.query(spark, args.data, **options), args.out, "result")


_SCORING_OPTIONS = ("alias", "calibrated", "scale", "segments", "reasons")
_TRAINING_OPTIONS = (
    "registry",
    "tune",
    "adaptive",
    "trials",
    "tuning-rows",
    "sample",
    "patience",
    "vet-text",
    "seed",
)

COMMANDS = {
    "ingest": (_ingest, ("raw", "staging")),
    "audit": (_audit, ("data", "out")),
    "mart": (_mart, ("data", "out", "test-share", "seed", "jdbc-url", "bucketed")),
    "publish": (_publish, ("delivery", "store", "delivery-name", "test-share", "seed")),
    "withdraw": (_withdraw, ("store", "added-in", "test-share", "seed")),
    "bucket": (_bucket, ("data", "staging", "buckets")),
    "rollup": (_rollup, ("data", "spec", "out")),
    "explore": (_explore, ("mart", "data", "out")),
    "train": (_train, ("mart", "out", *_TRAINING_OPTIONS)),
    "search": (_search, ("mart", "out", "guided", "seed")),
    "validate-pipeline": (_validate_pipeline, ("mart", "pipeline", "out", "threshold")),
    "evaluate": (_evaluate, ("mart", "out", "params", "registry", "seed")),
    "promote": (_promote, ("model", "version", "alias")),
    "export": (_export, ("model", "out", "alias")),
    "score-requests": (_score_requests, ("input", "model", "out", *_SCORING_OPTIONS)),
    "score-portfolio": (_score_portfolio, ("mart", "model", "out", *_SCORING_OPTIONS)),
    "stream-requests": (
        _stream_requests,
        ("input", "model", "out", *_SCORING_OPTIONS, "interval"),
    ),
    "drift": (_drift, ("mart", "model", "out", "alias", "batch", "threshold")),
    "stress": (_stress, ("mart", "model", "out", "alias", "shifts", "threshold")),
    "retrain": (_retrain, ("data", "out", *_TRAINING_OPTIONS)),
}


def _add_command(
    subparsers, name: str, handler: Callable, options: Sequence[str] = ()
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(handler).splitlines()[0]
    command = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    for option in options:
        command.add_argument(f"--{option}", **OPTIONS[option])
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        _add_command(subparsers, name, handler, options).set_defaults(run=handler)
    query_subparsers = _add_command(subparsers, "query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in named_queries().items():
        query_options = [
            param
            for param in inspect.signature(query).parameters
            if param in ("interval", "seed", "trials")
        ]
        _add_command(
            query_subparsers, name, query, ("data", "out", *query_options)
        ).set_defaults(run=_query, query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ModelNotFoundError) as exc:
        raise SystemExit(f"riskloom: {exc}") from exc
    if result is not None:
        result.show(25, truncate=40)
