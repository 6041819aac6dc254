"""Locations of one warehouse: its staging layer and its star schema."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yardstar import store
from yardstar.config import DEFAULT_SETTINGS, LoadSettings

STAGING = "staging"
DW = "dw"
REJECTS = "rejects"
CANDIDATES = "candidates"
REPORTS = "reports"
QUALITY = "quality"
MODELS = "models"


@dataclass
class Warehouse:
    """A warehouse loaded from the feeds under ``source_dir``.

    ``root`` defaults to :func:`yardstar.store.warehouse_root`; pass one to
    keep several independent warehouses (for example per load run).
    ``tables`` names the data files of warehouse tables that a published load
    consists of, wherever they lie; other tables are read from ``root``.
    """

    spark: SparkSession
    source_dir: str
    settings: LoadSettings = DEFAULT_SETTINGS
    root: str | None = None
    tables: dict[str, dict] = field(default_factory=dict)
    _checkpoint: str | None = field(default=None, repr=False)

    def __post_init__(self):
        if self.root is None:
            self.root = store.warehouse_root(self.spark, self.source_dir)
        self._checkpoint = store.ensure_checkpoint_dir(self.spark, self.root)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def publish(self, df: DataFrame, layer: str, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
        store.publish(df, self.path(layer, name), partition_by)
        # Partition columns come back last; restore the written order.
        return self.read(layer, name).select(*df.columns)

    def read(self, layer: str, name: str) -> DataFrame:
        if layer == DW and name in self.tables:
            return self.read_files(name, self.tables[name]["files"])
        return store.read(self.spark, self.path(layer, name))

    def has(self, layer: str, name: str) -> bool:
        return (layer == DW and name in self.tables) or store.exists(self.spark, self.path(layer, name))

    def read_files(self, name: str, files: list[str]) -> DataFrame:
        """Some of the data files of a published warehouse table."""
        schema = StructType.fromJson(json.loads(self.tables[name]["schema"]))
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*files)


# Independent jobs of one load step (tables that do not read each other)
# are submitted together, so small tables share the cluster instead of
# leaving it idle between jobs.
CONCURRENT_JOBS = 4


def run_together(jobs: dict[str, callable], workers: int = CONCURRENT_JOBS) -> dict:
    """Run independent Spark jobs from a few threads; results by name. An
    error in any job is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}
