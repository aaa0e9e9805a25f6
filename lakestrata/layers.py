"""The lake's layers and the steps that move a table from one layer to the next.

A ``Lake`` maps layer names (landing, raw, trusted, gold ...) to root folders
on any Hadoop filesystem.  A table keeps its prefix from layer to layer.  The
three steps are:

* ``load_raw`` — full refresh of a raw table from landing data, with chosen columns;
* ``promote`` — run a caller's SQL over one table and overwrite or merge the result
  into the next layer;
* ``combine`` — run a caller's SQL over several tables (a gold step) and overwrite
  or merge the result under its own name.

Every write publishes the table's file manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from lakestrata.operators.merge import merge
from lakestrata.sinks import store


@dataclass
class MergeSpec:
    """How a step's result is merged into an existing table instead of replacing it."""

    keys: list[str]  # equal in matching rows, unless ``on`` says what matches
    update_if: Column | None = None
    insert_if: Column | None = None
    delete_if: Column | None = None
    on: Column | None = None


class Lake:
    def __init__(self, spark: SparkSession, roots: dict[str, str]):
        self.spark = spark
        self.roots = {k: v.rstrip("/") for k, v in roots.items()}

    def path(self, layer: str, prefix: str) -> str:
        return f"{self.roots[layer]}/{prefix.strip('/')}"

    def read(self, layer: str, prefix: str) -> DataFrame:
        return store.read(self.spark, self.path(layer, prefix))

    def exists(self, layer: str, prefix: str) -> bool:
        return store.table_exists(self.spark, self.path(layer, prefix))

    def write(self, df: DataFrame, layer: str, prefix: str, merge_spec: MergeSpec | None = None, files: int | None = None) -> str:
        """Overwrite the table, or merge into it when ``merge_spec`` is given; it must exist then."""
        path = self.path(layer, prefix)
        if merge_spec is not None:
            target = store.read(self.spark, path)
            df = merge(target, df, merge_spec.keys, merge_spec.update_if, merge_spec.insert_if, merge_spec.delete_if, on=merge_spec.on)
        store.overwrite(df, path, files=files)
        return path

    def load_raw(self, landing: DataFrame, prefix: str, columns: list[str] | None = None, layer: str = "raw") -> str:
        """Full refresh of a raw table from landing data, keeping ``columns`` in their given order."""
        df = landing.select(*columns) if columns else landing
        return self.write(df, layer, prefix)

    def _views(self, layer: str, prefixes: list[str], names: dict[str, str] | None) -> None:
        seen = {}
        for p in prefixes:
            name = (names or {}).get(p, p.strip("/").split("/")[-1])
            if name in seen:
                raise ValueError(f"inputs {seen[name]} and {p} would share the view name {name}")
            seen[name] = p
            self.read(layer, p).createOrReplaceTempView(name)

    def promote(
        self,
        prefix: str,
        sql: str,
        source_layer: str = "raw",
        target_layer: str = "trusted",
        merge_spec: MergeSpec | None = None,
    ) -> str:
        """Run ``sql`` over the table (a view named after the prefix's last segment) into the next layer."""
        self._views(source_layer, [prefix], None)
        return self.write(self.spark.sql(sql), target_layer, prefix, merge_spec)

    def combine(
        self,
        inputs: list[str],
        prefix: str,
        sql: str,
        source_layer: str = "trusted",
        target_layer: str = "gold",
        merge_spec: MergeSpec | None = None,
        view_names: dict[str, str] | None = None,
    ) -> str:
        """Run ``sql`` over several tables (one view each) and write the result under ``prefix``."""
        self._views(source_layer, inputs, view_names)
        return self.write(self.spark.sql(sql), target_layer, prefix, merge_spec)
