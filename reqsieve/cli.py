"""Command-line interface: ``python -m reqsieve {land,run,job} ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reqsieve import plans
from reqsieve.errors import MissingInputError, StageError
from reqsieve.model.forest import ForestSettings
from reqsieve.session import build_session
from reqsieve.sources.raw_folder import land_download_folder
from reqsieve.stages.collect import CollectSettings
from reqsieve.stages.curate import CurateSettings
from reqsieve.stages.run import STAGE_NAMES, RunSettings, run_stage, run_stages
from reqsieve.storage.releases import Releases
from reqsieve.streaming.runner import TriggerSettings

log = logging.getLogger(__name__)

# Maps each job parameter to the command-line flag that sets it.
JOB_OPTIONS = {
    "out_dir": "--out",
    "model_dir": "--model",
    "raw_dir": "--raw",
    "threshold": "--threshold",
    "pace": "--every",
}


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    with Releases(spark, args.data).publish() as release:
        land_download_folder(release, args.raw)
    print(release.path(""))


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = RunSettings(
        CollectSettings(benign_rows=args.benign_rows, xss_rows=args.xss_rows),
        CurateSettings(variant_share=args.variant_share),
        ForestSettings(
            trees=args.trees,
            max_depth=args.max_depth,
            max_rows_per_label=args.rows_per_label or None,
            shard_rows=args.shard_rows,
            concurrent_fits=args.concurrent_fits,
        ),
    )
    if args.stage:
        run_stage(spark, args.stage, args.data, args.out, settings)
    else:
        run_stages(spark, args.data, args.out, settings, reuse=not args.fresh)


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in JOB_OPTIONS
        if getattr(args, name, None) is not None
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = getattr(plans, args.name)(spark, args.data, **_get_job_options(args))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reqsieve")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, summary: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(action=action)
        return subparser

    land = add_command(
        "land",
        _run_ingest,
        "turn a folder of raw files into a new release of input tables, and print its path",
    )
    land.add_argument(
        "--raw",
        required=True,
        help="folder of the raw files and their list, source_files.csv",
    )

    run = add_command(
        "run", _run_pipeline, "run the six stages, resuming an unfinished run"
    )
    run.add_argument("--out", required=True, help="folder for the stages' outputs")
    run.add_argument(
        "--stage",
        choices=STAGE_NAMES,
        help="run only this stage, on the earlier stages' outputs",
    )
    run.add_argument(
        "--fresh",
        action="store_true",
        help="redo finished stages, for instance after new deliveries",
    )
    run.add_argument("--benign-rows", type=int, default=CollectSettings.benign_rows)
    run.add_argument("--xss-rows", type=int, default=CollectSettings.xss_rows)
    run.add_argument(
        "--variant-share", type=float, default=CurateSettings.variant_share
    )
    run.add_argument("--trees", type=int, default=ForestSettings.trees)
    run.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    run.add_argument(
        "--rows-per-label",
        type=int,
        default=ForestSettings.max_rows_per_label,
        help="0 fits on all",
    )
    run.add_argument(
        "--shard-rows",
        type=int,
        default=ForestSettings.shard_rows,
        help="the most rows in one fit",
    )
    run.add_argument(
        "--concurrent-fits",
        type=int,
        help="how many shards are fitted at once, by default one per core",
    )

    summaries = (
        f"  {name}\n      {inspect.getdoc(getattr(plans, name)).splitlines()[0]}"
        for name in plans.__all__
    )
    help_kwargs = {
        "epilog": "jobs:\n" + "\n".join(summaries),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    job = add_command("job", _run_job, "run a single job", **help_kwargs)
    job.add_argument("name", choices=plans.__all__, metavar="name")
    job.add_argument("--out", dest="out_dir", help="folder for what the job stores")
    job.add_argument(
        "--model",
        dest="model_dir",
        help="output folder of the job that trained the detector",
    )
    job.add_argument("--raw", dest="raw_dir", help="folder of the raw files to land")
    job.add_argument(
        "--threshold", type=float, help="confidence above which an attack is blocked"
    )
    job.add_argument(
        "--every",
        dest="pace",
        type=lambda text: TriggerSettings(interval=text),
        help="keep a stream running, e.g. '1 minute'",
    )
    job.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    for option in _get_job_options(args):
        if option not in inspect.signature(getattr(plans, args.name)).parameters:
            parser.error(f"{args.name} takes no {JOB_OPTIONS[option]}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reqsieve").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (MissingInputError, StageError) as error:
        log.error("%s", error)
        return 1
    return 0
