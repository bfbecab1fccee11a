"""Dry-run helpers that publish to a scratch output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.sheets import Bundle
from daybook.sinks.files import publish_bundles
from daybook.sinks.folder import OutputFolder
from daybook.workspace import make_scratch_path


def create_scratch_output(spark: SparkSession) -> OutputFolder:
    return OutputFolder(spark, make_scratch_path(spark, "output"))


def publish(bundles: Sequence[Bundle], feed: DataFrame) -> DataFrame:
    """Write the bundles for every day in ``feed`` and return their manifest."""
    with create_scratch_output(feed.sparkSession).release() as release:
        return publish_bundles(release, bundles, feed)
