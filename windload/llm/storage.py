"""Landed tables, intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import windload
from windload.session import broadcast_if_small, stored

__all__ = ["broadcast_if_small", "ship_package", "stored", "table"]

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so they need no copy installed."""
    context, package = spark.sparkContext, os.path.dirname(windload.__file__)
    if context.applicationId not in _shipped and os.path.isdir(package):
        target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="windload-")), "windload")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table `name` of a folder."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
