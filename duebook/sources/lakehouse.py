"""Published tables, stored under ``<root>/<layer>/<table>``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.sources.csv_files import CSV_OPTIONS
from duebook.sources.files import join_path, list_names, read_json, write_json
from duebook.sources.scratch import new_scratch_path
from duebook.sources.versions import Version, commit_version, list_committed_versions

LANDED = "landed"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
MODELS = "models"
STATE = "state"

# Supported file formats and their read/write options.
FORMAT_OPTIONS = {"parquet": {}, "orc": {}, "csv": CSV_OPTIONS | {"multiLine": True}}

_LAYOUT_FILE = "_layout.json"

# Pointer file in each table directory that tells external tools where the current version is.
CURRENT_FILE = "_current.json"

_BUCKETS_FILE = "_buckets.json"
MIN_BUCKETS = 16


class Lakehouse:
    """Versioned tables organized by layer under one root, by default a new shared scratch directory.

    Reads use a table's latest committed version. Overwrites are atomic: readers see the previous version
    until the new one is committed, and never see a partial write. For external readers,
    ``_current.json`` in the table directory records the current version's ``folder`` and ``format``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: str = "parquet",
        buckets: int = 0,
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(f"The format must be one of {', '.join(FORMAT_OPTIONS)}.")
        self.spark = spark
        self.root = root or new_scratch_path(spark, "lakehouse")
        self.file_format = file_format
        self._buckets = buckets or max(
            MIN_BUCKETS, spark.sparkContext.defaultParallelism
        )

    def bucket(self, key: str) -> Column:
        """Return the hash bucket expression for a key, used to partition upsert tables.

        The bucket count, derived from the core count by default, is persisted on first use and never changes.
        """
        path = join_path(self.root, _BUCKETS_FILE)
        if not (bucket_config := read_json(self.spark, path)):
            write_json(self.spark, path, bucket_config := {"buckets": self._buckets})
        return F.pmod(F.xxhash64(key), bucket_config["buckets"])

    def path(self, layer: str, table: str) -> str:
        """Return the directory that contains a table's versions."""
        return join_path(self.root, layer, table)

    def replace(
        self, layer: str, table: str, df: DataFrame, run_id: str = ""
    ) -> DataFrame:
        """Atomically overwrite a table with ``df`` and return the rows as written."""
        layout = {"format": self.file_format, "schema": df.schema.jsonValue()}

        def write_version(version: Version) -> None:
            df.write.save(
                version.folder, self.file_format, **FORMAT_OPTIONS[self.file_format]
            )
            write_json(self.spark, join_path(version.folder, _LAYOUT_FILE), layout)

        path = self.path(layer, table)
        version_dir = commit_version(self.spark, path, run_id, write_version).folder
        write_json(
            self.spark,
            join_path(path, CURRENT_FILE),
            {"folder": version_dir.rpartition("/")[2], **layout},
        )
        return self._load(version_dir, layout)

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table using the format and schema it was written with."""
        version_dir = self.location(layer, table)
        return self._load(
            version_dir, read_json(self.spark, join_path(version_dir, _LAYOUT_FILE))
        )

    def location(self, layer: str, table: str) -> str:
        """Return the directory of a table's current version, which external tools can also read."""
        versions = list_committed_versions(self.spark, self.path(layer, table))
        if not versions:
            raise FileNotFoundError(
                f"There is no finished table at {self.path(layer, table)}."
            )
        return versions[-1].folder

    def written_by(self, layer: str, table: str) -> str | None:
        """Return the ID of the run that last committed the table, or None if it has no committed version."""
        versions = list_committed_versions(self.spark, self.path(layer, table))
        return versions[-1].label if versions else None

    def superseded(self, layer: str, table: str) -> list[str]:
        """List the directories of a table's obsolete and failed versions. Only call this between runs."""
        path = self.path(layer, table)
        current_dir = self.location(layer, table)
        version_dirs = [
            join_path(path, name)
            for name in list_names(self.spark, path)
            if name[0].isdigit()
        ]
        return [
            version_dir for version_dir in version_dirs if version_dir != current_dir
        ]

    def _load(self, version_dir: str, layout: dict) -> DataFrame:
        file_format = layout["format"]
        schema = StructType.fromJson(layout["schema"])
        return self.spark.read.load(
            version_dir, file_format, schema, **FORMAT_OPTIONS[file_format]
        )
