"""A folder of delivered CSV files as a Spark data source, read at once or followed as a stream.

Spark's own file stream sees every path once and passes over names that start with
``_`` or ``.``.  This source compares listings instead: each look at the folder that finds a
change is stored as a numbered listing, and the stream's progress is such a number.  The
rows between two numbers are the files that were added, rewritten or removed.  A restart
finds the last listing in the ``listings`` folder and continues from there.

Options: ``path`` is the folder, ``listings`` a folder for the listings of one stream on
storage that the driver can reach.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import uuid
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from cpikit.sources import feed_codec

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(feed_codec)

SCHEMA = "file_name string, modified timestamp_ntz, content binary, removed boolean"
#: Size of the files that one task reads, and their number, if there are more.
BYTES_PER_TASK, FILES_PER_TASK = 64 << 20, 500


@dataclass
class Files(InputPartition):
    """Names of files to read, and of files that are gone."""

    present: list[str]
    gone: list[str]


def listing(path: str) -> dict[str, list[int]]:
    """Modification time and size of every ``*.csv`` file in a folder, whatever the name starts with."""
    from pyarrow import fs

    filesystem, root = feed_codec._filesystem(path)
    found = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    return {f.base_name: [f.mtime_ns, f.size] for f in found if f.is_file and f.base_name.lower().endswith(".csv")}


def dealt(names: list[str], sizes: dict[str, list[int]], gone: list[str]) -> list[Files]:
    """Files in groups of bounded size and number."""
    groups, size = [Files([], gone)], 0
    for name in sorted(names):
        if size + sizes[name][1] > BYTES_PER_TASK or len(groups[-1].present) == FILES_PER_TASK:
            groups.append(Files([], []))
            size = 0
        groups[-1].present.append(name)
        size += sizes[name][1]
    return groups


def read_files(path: str, files: Files):
    """Rows of :data:`SCHEMA`; a file that vanished since the listing counts as removed."""
    filesystem, root = feed_codec._filesystem(path)
    for name in files.present:
        try:
            with filesystem.open_input_stream(f"{root.rstrip('/')}/{name}") as stream:
                content = stream.read()
            micros = filesystem.get_file_info(f"{root.rstrip('/')}/{name}").mtime_ns // 1000
        except FileNotFoundError:
            yield name, None, None, True
            continue
        yield name, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros), content, False
    for name in files.gone:
        yield name, None, None, True


class FolderReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> list[Files]:
        files = listing(self.path)
        return dealt([*files], files, [])

    def read(self, partition: Files):
        return read_files(self.path, partition)


class FolderStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, listings: str) -> None:
        self.path, self.listings = path, listings

    def _load(self, number: int) -> dict[str, list[int]]:
        if not number:
            return {}
        filesystem, root = feed_codec._filesystem(self.listings)
        with filesystem.open_input_stream(f"{root}/{number:010d}.json") as stream:
            return json.loads(stream.read())

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        from pyarrow import fs

        filesystem, root = feed_codec._filesystem(self.listings)
        filesystem.create_dir(root, recursive=True)
        known = [f.base_name.removesuffix(".json") for f in filesystem.get_file_info(fs.FileSelector(root)) if f.base_name.endswith(".json")]
        last, current = max(map(int, known), default=0), listing(self.path)
        if current == self._load(last):
            return {"listing": last}
        draft = f"{root}/{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(draft) as stream:
            stream.write(json.dumps(current).encode())
        filesystem.move(draft, f"{root}/{last + 1:010d}.json")
        return {"listing": last + 1}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        before, after = self._load(start["listing"]), self._load(end["listing"])
        changed = [name for name, facts in after.items() if before.get(name) != facts]
        return dealt(changed, after, [name for name in before if name not in after])

    def read(self, partition: Files):
        return read_files(self.path, partition)


class FeedFolder(DataSource):
    """``spark.read`` or ``spark.readStream.format("feed_folder")``, see the module's description."""

    @classmethod
    def name(cls) -> str:
        return "feed_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])

    def streamReader(self, schema) -> FolderStreamReader:
        return FolderStreamReader(self.options["path"], self.options["listings"])


def read_folder(spark: SparkSession, path: str):
    """All delivered files that the folder holds now."""
    spark.dataSource.register(FeedFolder)
    return spark.read.format("feed_folder").option("path", path).load()


def follow_folder(spark: SparkSession, path: str, listings: str):
    """A stream of the files that are added to the folder, rewritten or removed."""
    spark.dataSource.register(FeedFolder)
    return spark.readStream.format("feed_folder").option("path", path).option("listings", listings).load()
