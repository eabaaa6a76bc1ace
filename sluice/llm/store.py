"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import run_folder


class Workspace:
    """A folder of its own for one run, below the cluster's shared folder.
    Written tables cut the lineage, so a lost executor costs a re-read only."""

    def __init__(self, df: DataFrame, job: str):
        self.spark = df.sparkSession
        self.folder = run_folder(self.spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
