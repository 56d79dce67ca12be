"""Result files released together, so that readers never see two runs mixed.

Each run writes its files to a folder of its own.  Once all are there, a small
manifest, replaced in one rename, points readers to that folder.  A run that dies
before then changes nothing for readers, and the next run needs no repair.
Folders of earlier runs stay, since a reader may still be on them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from roadwatch.sources.csv_sink import _hadoop_fs, _replace

MANIFEST = "CURRENT"


class Releases:
    """The releases below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def current(self) -> str | None:
        """The folder of the latest finished run, or None before the first."""
        fs, path, _ = _hadoop_fs(self.spark, os.path.join(self.folder, MANIFEST))
        if not fs.exists(path):
            return None
        return os.path.join(self.folder, self.spark.read.text(path.toString()).first()[0])

    def release(self, write: Callable[[str], object]) -> str:
        """Let ``write(folder)`` write all files to a new folder, then release it."""
        name = f"release-{uuid.uuid4().hex[:12]}"
        folder = os.path.join(self.folder, name)
        write(folder)
        fs, draft, jvm = _hadoop_fs(self.spark, os.path.join(self.folder, f"{MANIFEST}-{name}"))
        stream = fs.create(draft, False)
        stream.write(bytearray(name.encode()))
        stream.close()
        _replace(self.spark, draft, jvm.org.apache.hadoop.fs.Path(self.folder, MANIFEST))
        return folder
