"""Reports that follow a warehouse from load to load without reading all facts again.

For each report, the facts are counted per combination of dimension keys, and the counts
are stored. A later version adds those of its new data files and takes off those of files
it has replaced; then names and attributes are looked up in its dimensions, so a fact moves
to another row when a merge has changed its vehicle, yard or customer.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardstar import store
from yardstar.plans.reports import COUNT, REPORTS, add_parts
from yardstar.warehouse import DW, Warehouse, run_together


class ReportStore:
    """Stored reports. One record makes all of a refresh visible together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _saved(self, df: DataFrame, path: str) -> dict:
        df.write.parquet(path)
        return {"path": path, "schema": df.schema.json()}

    def _opened(self, saved: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(json.loads(saved["schema"]))).parquet(saved["path"])

    def read(self, name: str) -> DataFrame:
        """A report as last refreshed; its part files in name order hold its rows in order."""
        return self._opened(store.current_version(self.spark, self.folder)["reports"][name])

    def _parts(self, wh: Warehouse, name: str, record: dict | None) -> DataFrame:
        fact, count = REPORTS[name][:2]
        files = wh.tables[fact]["files"]
        if record is None:
            return count(wh.read_files(fact, files))
        before, parts = record["files"][fact], self._opened(record["parts"][name])
        added, gone = sorted(set(files) - set(before)), sorted(set(before) - set(files))
        if added:
            parts = parts.unionByName(count(wh.read_files(fact, added)))
        if gone:
            lost = count(wh.read_files(fact, gone))
            parts = parts.unionByName(lost.select(*(
                (-F.col(c)).cast(lost.schema[c].dataType).alias(c) if c == COUNT or c.startswith(("sum_", "n_")) else c
                for c in lost.columns)))
        return add_parts(parts)

    def refresh(self, wh: Warehouse) -> None:
        """Bring all reports up to date with a published warehouse version. Replaced data
        files have to be there until then. Without a change, nothing is written."""
        record = store.current_version(self.spark, self.folder)
        files = {name: table["files"] for name, table in wh.tables.items()}
        if record and record["files"] == files:
            return
        folder = store.new_folder(self.folder)

        def save(name: str) -> tuple[dict, dict]:
            _, _, report, dims, _ = REPORTS[name]
            parts = self._saved(self._parts(wh, name, record), f"{folder}/parts/{name}")
            rows = report(self._opened(parts), *(wh.read(DW, d) for d in dims))
            return parts, self._saved(rows, f"{folder}/{name}")

        done = run_together({name: (lambda name=name: save(name)) for name in REPORTS})
        store.commit_record(self.spark, self.folder, {
            "files": files, "parts": {n: parts for n, (parts, _) in done.items()},
            "reports": {n: report for n, (_, report) in done.items()}})
