from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from milepost.errors import MissingInputError
from milepost.session import default_settings, run_concurrently
from milepost.sources.scratch import (
    materialize,
    materialize_job,
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert {
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    } == {True}


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None

    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_folder = create_scratch_folder(spark, "outside")
    with scratch_scope(spark):
        (scoped_folder,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inside")
        )
        assert Path(scoped_folder.path).exists()

    assert Path(unscoped_folder.path).exists()
    assert not Path(scoped_folder.path).exists()


def test_materialize_job_keeps_result_and_deletes_intermediate_folders(spark):
    scratch_folders = []

    def job():
        scratch_folders.append(create_scratch_folder(spark, "step"))
        return materialize(spark.range(3)).filter("id > 0")

    assert materialize_job(spark, job).count() == 2
    assert not scratch_folders[0].exists()


@pytest.mark.parametrize(("n_rows", "figures"), [(4, [4, 3]), (0, [0, None])])
def test_materialize_with_metrics_returns_rows_and_metrics(spark, n_rows, figures):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(n_rows).distinct(), count("*"), F.max("id")
    )
    assert (materialized_df.count(), metrics) == (n_rows, figures)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.openCostInBytes": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "5"
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
