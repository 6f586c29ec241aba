"""Stored results that are replaced as a whole, or not at all.

A store is a folder.  Each version of the result lies in a folder of its own
there, and the table ``versions`` names them in order.  A new version is written
first and named last, so readers see the old one until the new one is complete,
and a run that fails changes nothing for them.  Old versions stay until their
owner clears them.  Only one run may update a store at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_if_present

VERSIONS_SCHEMA = "version bigint, folder string"


def _latest(spark: SparkSession, store: str):
    versions = read_if_present(spark, f"{store}/versions", VERSIONS_SCHEMA)
    return versions.orderBy(F.desc("version")).first()


def current_folder(spark: SparkSession, store: str) -> str | None:
    """The folder of the newest complete version, or None in an empty store."""
    latest = _latest(spark, store)
    return latest and f"{store}/{latest['folder']}"


def new_folder(store: str) -> str:
    """A folder for a version to be written; nobody reads it before ``publish``."""
    return f"{store}/data-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, store: str, folder: str) -> None:
    """Make a completely written ``folder`` the newest version."""
    latest = _latest(spark, store)
    row = (latest["version"] + 1 if latest else 1, folder.rsplit("/", 1)[1])
    spark.createDataFrame([row], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/versions")
