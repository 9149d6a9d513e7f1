import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfspan.errors import MissingOutputError
from shelfspan.session import run_concurrently
from shelfspan.sources.builds import MANIFEST_FILE, Build, list_unfinished_builds
from shelfspan.sources.scratch import discarding_stages, get_scratch_root, stage
from shelfspan.sources.small import collect_bounded
from tests.comparing import collect_sorted_rows, settings

SCHEMA = "shelf string, item int, amount int"


def publish_table(spark, location, n_rows):
    build = Build.start(spark, str(location))
    build.write("numbers", spark.range(n_rows, numPartitions=2))
    return build.publish()


class TestBuilds:
    def test_unpublished_build_is_ignored_and_superseded_by_rerun(
        self, spark, tmp_path
    ):
        publish_table(spark, tmp_path, 2)
        Build.start(spark, str(tmp_path)).write("numbers", spark.range(3))
        assert Build.latest(spark, str(tmp_path)).read("numbers").count() == 2
        publish_table(spark, tmp_path, 4)
        assert Build.latest(spark, str(tmp_path)).read("numbers").count() == 4
        assert len(list_unfinished_builds(spark, str(tmp_path))) == 1

    def test_latest_build_is_found_regardless_of_build_count(self, spark, tmp_path):
        for number in range(20):
            Build.start(spark, str(tmp_path)).publish(number=number)
            assert Build.latest(spark, str(tmp_path)).notes == {"number": number}

    @pytest.mark.parametrize(
        "damage", [Path.unlink, lambda file: file.write_bytes(b"")]
    )
    def test_missing_or_truncated_file_raises(self, spark, tmp_path, damage):
        build = publish_table(spark, tmp_path, 4)
        damage(next(Path(build.path("numbers")).glob("part-*")))
        with pytest.raises(MissingOutputError, match="unfinished or damaged"):
            Build.latest(spark, str(tmp_path)).read("numbers")

    def test_corrupt_manifest_raises(self, spark, tmp_path):
        Path(publish_table(spark, tmp_path, 1).folder.uri, MANIFEST_FILE).write_text(
            "{"
        )
        with pytest.raises(MissingOutputError, match="manifest"):
            Build.latest(spark, str(tmp_path))

    def test_writes_valid_and_rejected_tables_even_if_one_is_empty(
        self, spark, tmp_path
    ):
        build = Build.start(spark, str(tmp_path))
        df = spark.range(3).selectExpr("id", "string(NULL) AS rejection")
        build.write_screened(df, "good", "bad")
        assert collect_sorted_rows(build.read("good")) == [(0,), (1,), (2,)]
        assert spark.read.parquet(build.path("bad")).count() == 0


class TestScratch:
    def test_tables_are_staged_in_session_checkpoint_dir(self, spark):
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert all(
            checkpoint_dir in file
            for file in stage(spark.range(3), "numbers").inputFiles()
        )

    def test_only_tables_staged_inside_context_are_deleted_on_exit(self, spark):
        def stage_file():
            return Path(urlparse(stage(spark.range(1), "numbers").inputFiles()[0]).path)

        outer_file = stage_file()
        with discarding_stages():
            inner_files = [stage_file(), *run_concurrently(spark, [stage_file])]
            assert all(file.exists() for file in inner_files)
        assert not any(file.parent.exists() for file in inner_files)
        assert outer_file.exists()

    def test_cluster_without_checkpoint_dir_raises(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))

    def test_local_session_creates_checkpoint_dir_if_unset(self):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master="local[8]",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        scratch_root = get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
        assert checkpoint_dirs == [scratch_root]
        assert Path(scratch_root).is_dir()

    def test_collect_over_limit_raises_instead_of_truncating(self, spark):
        with pytest.raises(ValueError, match="more than 5 numbers"):
            collect_bounded(spark.range(6), "numbers", limit=5)
