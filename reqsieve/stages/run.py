"""Run the pipeline stages in order, each reading the published outputs of its upstream stages."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from reqsieve.errors import StageError
from reqsieve.model.forest import ForestSettings
from reqsieve.sources.tables import read_table
from reqsieve.stages.analyse import analyse
from reqsieve.stages.collect import CollectSettings, collect
from reqsieve.stages.curate import CurateSettings, curate, read_curated_corpus
from reqsieve.stages.export import export
from reqsieve.stages.train import train
from reqsieve.stages.vectorize import vectorize
from reqsieve.storage.buckets import Buckets
from reqsieve.storage.releases import Release, Releases

log = logging.getLogger(__name__)

COLLECT, CURATE, VECTORIZE, TRAIN, ANALYSE, EXPORT = STAGE_NAMES = (
    "collect_corpus",
    "curate_corpus",
    "build_feature_matrix",
    "train_and_validate",
    "analyse_false_positives",
    "export_dataset",
)
# Target bucket size. The curated corpus and split share a bucket spec, so the last two stages join them without a shuffle.
ROWS_PER_BUCKET = 2_000_000


@dataclass(frozen=True)
class RunSettings:
    """Settings for the configurable stages."""

    collect: CollectSettings = CollectSettings()
    curate: CurateSettings = CurateSettings()
    forest: ForestSettings = ForestSettings()


class Stage(NamedTuple):
    """A pipeline stage. ``work`` takes the output release, followed by the release of each stage in ``needs``."""

    needs: tuple[str, ...]
    settings: object
    work: Callable[..., object]


def _build_stages(data_dir: str, settings: RunSettings) -> dict[str, Stage]:
    def curate_into_buckets(out: Release, collected: Release) -> None:
        n_buckets = max(
            collected.report["rows_out"] // ROWS_PER_BUCKET,
            out.spark.sparkContext.defaultParallelism,
        )
        curate(
            out, collected.read("corpus"), settings.curate, Buckets("row_id", n_buckets)
        )

    def train_with_same_buckets(
        out: Release, features: Release, curated: Release
    ) -> None:
        train(out, features, settings.forest, curated.buckets("corpus"))

    def analyse_with_advice(out: Release, curated: Release, model: Release) -> None:
        analyse(
            out,
            read_curated_corpus(curated),
            model,
            read_table(out.spark, data_dir, "fp_advice"),
        )

    return {
        COLLECT: Stage(
            (),
            (data_dir, settings.collect),
            lambda out: collect(out, data_dir, settings.collect),
        ),
        CURATE: Stage((COLLECT,), settings.curate, curate_into_buckets),
        VECTORIZE: Stage(
            (CURATE,),
            None,
            lambda out, curated: vectorize(out, read_curated_corpus(curated)),
        ),
        TRAIN: Stage((VECTORIZE, CURATE), settings.forest, train_with_same_buckets),
        ANALYSE: Stage((CURATE, TRAIN), None, analyse_with_advice),
        EXPORT: Stage(
            (CURATE, TRAIN),
            None,
            lambda out, curated, model: export(
                out, read_curated_corpus(curated), model.read("split")
            ),
        ),
    }


def _resolve_lineage(inputs: dict[str, Release]) -> dict[str, str]:
    """Map each upstream stage to its release name, raising if the inputs have inconsistent lineage."""
    lineage = {stage: release.name for stage, release in inputs.items()}
    for stage, release in inputs.items():
        for upstream, release_name in release.report["built_from"]["releases"].items():
            if lineage.setdefault(upstream, release_name) != release_name:
                raise ValueError(
                    f"{stage} was built from an older output of {upstream}; run the stages between again"
                )
    return lineage


def run_stage(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str,
    settings: RunSettings,
    reuse: bool = False,
) -> Release:
    """Run one stage under ``out_dir/<name>``; any failure is raised as a ``StageError``.

    With ``reuse``, skip the stage if its latest release was built from the same inputs and settings.
    """
    stage = _build_stages(data_dir, settings)[name]
    releases = Releases(spark, out_dir)
    start_time = time.monotonic()
    log.info("stage %s started", name)
    try:
        inputs = {
            upstream: releases.nested(upstream).require(f"the output of {upstream}")
            for upstream in stage.needs
        }
        built_from = {
            "releases": _resolve_lineage(inputs),
            "settings": repr(stage.settings),
        }
        release = releases.nested(name).latest()
        if reuse and release and release.report.get("built_from") == built_from:
            log.info("stage %s done: reusing %s", name, release.name)
            return release
        with releases.nested(name).publish() as release:
            stage.work(release, *inputs.values())
            release.report["built_from"] = built_from
    except Exception as error:
        log.error("stage %s failed after %.1f s", name, time.monotonic() - start_time)
        raise StageError(name, error) from error
    log.info("stage %s done in %.1f s", name, time.monotonic() - start_time)
    return release


def run_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: RunSettings = RunSettings(),
    reuse: bool = True,
) -> dict[str, Release]:
    """Run all stages, stopping at the first failure. With ``reuse``, a rerun resumes from the failed stage."""
    return {
        name: run_stage(spark, name, data_dir, out_dir, settings, reuse)
        for name in STAGE_NAMES
    }
