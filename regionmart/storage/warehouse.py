"""A layered warehouse with one directory and one catalog schema per layer."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regionmart.descriptions import column_description
from regionmart.errors import MissingRelationError
from regionmart.functions.text import quoted
from regionmart.operators.columns import to_nullable_schema
from regionmart.storage import files
from regionmart.storage.scratch import create_scratch_folder
from regionmart.storage.table import Table, compact_partitions

logger = logging.getLogger(__name__)

# Spark config key for the catalog name of a persistent warehouse.
NAME_SETTING = "spark.regionmart.name"

# Empty marker file that identifies a directory as a warehouse.
MARKER_FILE = "_regionmart"


class Layer(StrEnum):
    """Warehouse layers, in data flow order."""

    LAKE = "lake"
    RAW = "raw"
    STAGING = "staging"
    MARTS = "marts"
    AUDIT = "audit"


class Warehouse:
    """Manages tables under `location`, registered in the catalog as `<name>_<layer>.<table>`.

    Without a location, the warehouse is temporary and lasts until the application exits.
    If no name is passed or set in `NAME_SETTING`, one is derived from the location to avoid
    schema name collisions between warehouses.

    Jobs overwrite their own tables. To protect unrelated data, the location must be new, empty or
    an existing warehouse.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(
            spark, str(location or create_scratch_folder(spark))
        )
        if location and not name:
            name = spark.conf.get(NAME_SETTING, None)
        self.name = (
            name
            or f"regionmart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self._is_lasting = bool(location)
        self._claim_location()

    def folder(self, layer: Layer) -> str:
        return files.join_path(self.location, layer)

    def path(self, layer: Layer, name: str) -> str:
        return files.join_path(self.folder(layer), name.lower())

    def relation(self, layer: Layer, name: str) -> str:
        """Return the schema-qualified SQL name of a table or view."""
        return f"{self._schema(layer)}.`{name}`"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored with its tables to keep them in sync."""
        return files.join_path(self.location, "checkpoints", stream_name)

    def table(
        self,
        layer: Layer,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        clustered: bool = True,
        published: bool = True,
    ) -> Table:
        """Return a table. If published in a persistent warehouse, each write syncs the catalog."""
        on_write = (
            partial(self._follow, layer, name)
            if published and self._is_lasting
            else None
        )
        return Table(
            self.spark,
            self.path(layer, name),
            schema,
            partition_by,
            clustered,
            on_write,
        )

    def has(self, layer: Layer, name: str) -> bool:
        return self.spark.catalog.tableExists(self.relation(layer, name))

    def read(self, layer: Layer, name: str) -> DataFrame:
        """Read a table or view, falling back to its Parquet directory if it isn't in the catalog."""
        if self.has(layer, name):
            return self.spark.table(self.relation(layer, name))
        if not files.exists(self.spark, self.path(layer, name)):
            raise MissingRelationError(
                f"The warehouse at {self.location} has no {layer}.{name}."
            )
        return self.spark.read.parquet(self.path(layer, name))

    def store(
        self, layer: Layer, name: str, df: DataFrame, description: str = ""
    ) -> DataFrame:
        """Create or overwrite a table with `df`, register it in the catalog and read it back."""
        table = self.table(layer, name, df.schema, published=False)
        table.replace(df)
        return self.attach(layer, name, table.path, table.schema, description)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write rejected rows to a quarantine table in the audit layer."""
        return self.store(
            Layer.AUDIT,
            name,
            compact_partitions(df),
            "Rows set aside, with the reason.",
        )

    def attach(
        self,
        layer: Layer,
        name: str,
        path: str,
        schema: StructType | str,
        description: str = "",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register existing Parquet data as an external table without modifying its files."""
        self._create_schema(layer)
        relation = self.relation(layer, name)
        if self.has(layer, name):
            if self.spark.catalog.getTable(relation).tableType != "EXTERNAL":
                raise ValueError(f"{relation} exists and isn't an external table.")
            self.spark.sql(f"DROP TABLE {relation}")
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()} {_comment_clause(layer, name, field.name)}"
            for field in to_nullable_schema(schema)
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {relation} ({columns_ddl}) USING parquet {partition_clause} "
            f"COMMENT {quoted(description)} LOCATION {quoted(files.qualify_path(self.spark, path))}"
        )
        logger.info("Published the table %s", relation)
        return self.spark.table(relation)

    def publish(self, layer: Layer, name: str, table: Table) -> None:
        """Create or replace the catalog entry for `table`, even if it was never written."""
        table.create()
        self.attach(
            layer, name, table.path, table.schema, partition_by=table.partition_by
        )
        self._follow(layer, name, table)

    def publish_view(
        self,
        layer: Layer,
        name: str,
        columns: Sequence[str],
        query: str,
        description: str,
    ) -> DataFrame:
        """Register `query` as a view, which reflects later changes to its source tables."""
        self._create_schema(layer)
        view = self.relation(layer, name)
        columns_ddl = ", ".join(
            f"`{column}` {_comment_clause(layer, name, column)}" for column in columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({columns_ddl}) COMMENT {quoted(description)} AS {query}"
        )
        logger.info("Published the view %s", view)
        return self.spark.table(view)

    def _follow(self, layer: Layer, name: str, table: Table) -> None:
        if not self.has(layer, name):
            self.attach(
                layer, name, table.path, table.schema, partition_by=table.partition_by
            )
        if table.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.relation(layer, name)} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(self.relation(layer, name))

    def _claim_location(self) -> None:
        entries = files.children(self.spark, self.location)
        if not entries:
            files.write_text(
                self.spark, files.join_path(self.location, MARKER_FILE), ""
            )
        elif MARKER_FILE not in entries:
            raise FileExistsError(
                f"{self.location} holds other files and isn't a warehouse."
            )

    def _schema(self, layer: Layer) -> str:
        return f"`{self.name}_{layer}`"

    def _create_schema(self, layer: Layer) -> None:
        location = quoted(self.folder(layer))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema(layer)} LOCATION {location}"
        )


def _comment_clause(layer: Layer, model: str, column: str) -> str:
    """Build a column's COMMENT clause in staging and marts only, where names have fixed meanings."""
    description = layer in (Layer.STAGING, Layer.MARTS) and column_description(
        model, column
    )
    return f"COMMENT {quoted(description)}" if description else ""
