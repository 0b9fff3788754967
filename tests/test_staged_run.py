import math
from pathlib import Path

import pytest

from reqsieve import cli, plans
from reqsieve.errors import MissingInputError, StageError
from reqsieve.model.forest import ForestSettings
from reqsieve.plans.curation_sql import LABEL_BALANCE
from reqsieve.stages.collect import CollectSettings
from reqsieve.stages.curate import read_curated_corpus
from reqsieve.stages.export import join_with_split
from reqsieve.stages.run import STAGE_NAMES, RunSettings, run_stage
from reqsieve.stages.train import train
from reqsieve.storage.releases import Releases
from tests.support.tables import (
    assert_joins_without_shuffle,
    assert_rows_equal,
    collect_records,
    without_broadcasts,
)

RAW_TABLES = (
    "source_files",
    "csv_files",
    "http_log_lines",
    "wordlist_lines",
    "payload_templates",
    "slot_words",
)
SETTINGS = RunSettings(
    CollectSettings(benign_rows=700, xss_rows=500),
    forest=ForestSettings(trees=5, max_depth=5),
)
CLI_ARGS = [
    "--benign-rows",
    "700",
    "--xss-rows",
    "500",
    "--trees",
    "5",
    "--max-depth",
    "5",
]


def test_failed_run_reports_stage_and_resumes_from_it(
    spark, sample, folder, out_dir, reports
):
    def get_latest_release_names():
        return [
            release and release.name
            for release in (releases.nested(stage).latest() for stage in STAGE_NAMES)
        ]

    releases = Releases(spark, out_dir)
    command = ["run", "--data", folder.dir, "--out", out_dir, *CLI_ARGS]
    folder.add(**{name: sample.arrow(name) for name in RAW_TABLES})
    assert cli.main(command) == 1
    assert (
        "stage analyse_false_positives failed: table fp_advice not found"
        in reports.text
    )
    names_before_resume = get_latest_release_names()
    assert list(map(bool, names_before_resume)) == [True] * 4 + [False] * 2

    folder.add(fp_advice=sample.arrow("fp_advice"))
    rows = collect_records(plans.run_all_stages(spark, folder.dir, out_dir, SETTINGS))
    assert get_latest_release_names()[:4] == names_before_resume[:4]
    assert [(row.stage_no, row.stage, row.status) for row in rows] == [
        (*s, "done") for s in enumerate(STAGE_NAMES, 1)
    ]
    collect, curate, vectorize, train, analyse, export = rows
    file_counts_df = plans.collect_corpus(
        spark, folder.dir, settings=CollectSettings(benign_rows=0, xss_rows=0)
    )
    assert collect.rows_out - collect.rows_in == sum(
        row.n_rows for row in collect_records(file_counts_df)
    )
    assert curate.rows_in == collect.rows_out
    assert {
        n
        for stage in (vectorize, train, export)
        for n in (stage.rows_in, stage.rows_out)
    } == {curate.rows_out}
    assert (
        analyse.rows_out <= analyse.rows_in == math.ceil(3 * curate.rows_out / 10) // 2
    )
    no_broadcast_releases = Releases(without_broadcasts(spark), out_dir)
    curated, model = (
        no_broadcast_releases.nested(row.stage).latest() for row in (curate, train)
    )
    assert_joins_without_shuffle(
        join_with_split(read_curated_corpus(curated), model.read("split"))
    )

    assert (
        cli.main([*command, "--stage", "curate_corpus", "--variant-share", "0.1"]) == 0
    )
    with pytest.raises(
        StageError,
        match="train_and_validate was built from an older output of curate_corpus",
    ):
        run_stage(spark, "export_dataset", folder.dir, out_dir, SETTINGS)


def test_stage_fails_when_upstream_output_is_missing(spark, folder, out_dir):
    with pytest.raises(
        StageError,
        match="train_and_validate failed: the output of build_feature_matrix not found",
    ):
        run_stage(spark, "train_and_validate", folder.dir, out_dir, SETTINGS)


def test_training_rejects_matrix_with_missing_columns(spark, out_dir):
    with Releases(spark, out_dir).publish() as features:
        features.write("matrix", spark.range(3).toDF("row_id"))
    with pytest.raises(
        MissingInputError, match="lacks the columns .'label', 'features'."
    ):
        train(features, features)


def test_cli_runs_single_job(spark, hostile, out_dir):
    assert (
        cli.main(
            ["job", "label_distribution", "--data", hostile.dir, "--result", out_dir]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(out_dir), hostile.query(LABEL_BALANCE))


def test_cli_rejects_unsupported_job_option(hostile, out_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "label_distribution", "--data", hostile.dir, "--out", out_dir])
    assert (
        "label_distribution takes no --out" in capsys.readouterr().err
        and not Path(out_dir).exists()
    )
