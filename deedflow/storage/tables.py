"""A directory of named Parquet tables, each overwritten in full: the marts, the market cache and the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.errors import MissingTableError
from deedflow.storage.paths import child, escape_glob, get_commit_time, write_parquet


class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet``. A table with an uncommitted write is treated as missing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._written_schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return child(self.folder, f"{name}.parquet")

    def written_at(self, name: str) -> int | None:
        """Return the table's last commit time in epoch milliseconds, or None if it is missing."""
        return get_commit_time(self.spark, self.path(name))

    def __contains__(self, name: str) -> bool:
        return self.written_at(name) is not None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        stored_df = write_parquet(df, self.path(name))
        self._written_schemas[name] = df.schema
        return stored_df

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(
                f"{name} is missing from {self.folder}; run the stage that writes it first."
            )
        return self.spark.read.load(
            escape_glob(self.path(name)), "parquet", self._written_schemas.get(name)
        )
