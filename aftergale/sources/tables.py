"""Read the jobs' input tables from a directory of Parquet datasets."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from aftergale.errors import InputError
from aftergale.operators.joins import KeyCountsProvider
from aftergale.operators.naming import Gazetteer
from aftergale.sources.files import get_latest_files
from aftergale.sources.schemas import TABLES
from aftergale.storage import filesystem

GAZETTEER_TABLES = ("area_codes", "name_overrides", "name_aliases")

# Approximate input size per micro-batch when processing a backlog. Each batch commits separately.
STREAM_BATCH_BYTES = 64 * 1024**3
# Number of most recent files sampled to detect a stream's hot keys.
LOAD_FILES = 256


class Tables:
    """Reads ``<folder>/<name>.parquet``, a file or a directory of part files, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a full table, raising ``InputError`` if it or any declared column is missing."""
        self.require(name)
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        is_empty = filesystem.total_bytes(self.spark, self.path(name)) == 0
        if not is_empty:
            self.require(name)
        reader = self.spark.readStream.schema(TABLES[name])
        # The streaming file source only accepts a single file if its path is a glob.
        glob_pattern = f"{self.folder}/{{{name}.parquet}}"
        # By default Spark would skip a file that is copied in with an old modification time.
        return reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        ).parquet(glob_pattern)

    def recent_loads(self, name: str, key: str) -> KeyCountsProvider:
        """Return a function that counts a table's recent rows by ``key`` to estimate its stream's hot keys."""

        def count_rows_by_key() -> DataFrame:
            paths = get_latest_files(self.spark, self.path(name), LOAD_FILES)
            recent_df = self.spark.read.schema(TABLES[name]).parquet(*paths)
            return recent_df.groupBy(key).agg(count("*").alias("row_count"))

        return count_rows_by_key

    def require(self, *names: str) -> None:
        """Validate the named tables, raising one error that lists every missing table and column.

        Reading with an explicit schema would otherwise silently fill missing columns with nulls.
        """
        unchecked = [name for name in names if name not in self._checked]
        if errors := list(filter(None, map(self._problem, unchecked))):
            raise InputError("; ".join(errors))
        self._checked.update(names)

    def _problem(self, name: str) -> str | None:
        try:
            actual_columns = {
                column.lower()
                for column in self.spark.read.parquet(self.path(name)).columns
            }
        except AnalysisException:
            return f"table {name} is absent from {self.folder}"
        missing_columns = [
            column for column in TABLES[name].names if column not in actual_columns
        ]
        return (
            f"table {name} lacks the columns {', '.join(missing_columns)}"
            if missing_columns
            else None
        )

    @property
    def deaths(self) -> DataFrame:
        """Monthly death reports by area code."""
        return self.read("death_counts")

    @property
    def winds(self) -> DataFrame:
        """Each storm's peak wind by boundary id."""
        return self.read("storm_winds")

    @property
    def daily_temperature(self) -> DataFrame:
        """Daily mean temperatures, with the year of their source file."""
        return self.read("daily_temperature")

    @property
    def boundaries(self) -> DataFrame:
        """Administrative boundary geometries with their id and name."""
        return self.read("boundaries")

    @cached_property
    def gazetteer(self) -> Gazetteer:
        """The reference table, overrides and aliases used to resolve area codes to names."""
        return Gazetteer(*map(self.read, GAZETTEER_TABLES))
