"""SQL tables that hold the reports a dashboard reads.

``CatalogReportStore`` keeps each report as a table of the session catalog, stored under a
folder of the lake. ``JdbcReportStore`` writes the same tables to an external database
through Spark's JDBC writer. Both replace a table's whole contents on every write. The
catalog store also keeps histories of stream snapshots keyed by micro-batch id, where
writing a batch id again replaces that batch's rows instead of adding to them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class CatalogReportStore:
    """Report tables in a database of the session catalog, stored at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.versions: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def folder(self, table: str) -> str:
        return f"{self.location}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace ``table`` with the rows of ``df``; columns and types come from it.

        The rows are written to a folder of their own before the table is pointed at it, so a
        failed write leaves the old table as it was. Of the versions this store wrote, the newest
        two stay: readers of the one before may still be at work.
        """
        path = f"{self.folder(table)}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._point(table, path, df.schema)
        versions = self.versions.setdefault(table, [])
        versions.append(path)
        if len(versions) > 2:
            self._files(versions[0]).delete(self._path(versions.pop(0)), True)

    def _point(self, table: str, path: str, schema: StructType) -> None:
        name = self.name(table)
        columns = [(field.name, field.dataType) for field in schema]
        if self.exists(table):
            if [(field.name, field.dataType) for field in self.spark.table(name).schema] == columns:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(f"{self.database}.{table}", path, "parquet", schema)

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def restore(self, table: str) -> None:
        """Register a table that an earlier session left in the store's folder. A catalog held in
        memory forgets its tables when the session ends; their files stay."""
        files = self._files(self.location)
        if self.exists(table) or not files.exists(self._path(self.folder(table))):
            return
        names = [status.getPath().getName() for status in files.listStatus(self._path(self.folder(table)))]
        complete = [name for name in names if name.startswith("v")
                    and files.exists(self._path(f"{self.folder(table)}/{name}/_SUCCESS"))]
        if complete:
            path = f"{self.folder(table)}/{max(complete)}"
            self._point(table, path, self.spark.read.parquet(path).schema)
        elif any(name.startswith("batch_id=") for name in names):
            self._create_history(table, self.spark.read.parquet(self.folder(table)).drop("batch_id").schema)

    def _create_history(self, table: str, schema: StructType) -> None:
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}, batch_id bigint) USING parquet "
                       f"PARTITIONED BY (batch_id) LOCATION '{self.folder(table)}'")
        self._files(self.folder(table)).mkdirs(self._path(self.folder(table)))
        self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def replace_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` as micro-batch ``batch_id`` of ``table``, replacing an earlier delivery.

        The table is partitioned by ``batch_id``; each write names its partition, so it
        replaces that batch's rows and leaves every other batch as it was.
        """
        session = df.sparkSession
        self.restore(table)
        if not self.exists(table):
            self._create_history(table, df.schema)
        view = f"_batch_rows_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        try:
            columns = ", ".join(f"`{c}`" for c in df.columns)
            session.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (batch_id = {int(batch_id)}) "
                f"SELECT {columns} FROM `{view}`"
            )
        finally:
            session.catalog.dropTempView(view)

    def read(self, table: str) -> DataFrame:
        self.restore(table)
        return self.spark.table(self.name(table))


class JdbcReportStore:
    """Report tables in a database reached over JDBC (for example the dashboard's PostgreSQL).

    ``properties`` carries the driver class, user and password. The JDBC driver jar must be
    on the cluster's class path.
    """

    def __init__(self, url: str, properties: dict[str, str]):
        self.url = url
        self.properties = dict(properties)

    def replace(self, table: str, df: DataFrame) -> None:
        df.write.jdbc(self.url, table, mode="overwrite", properties=self.properties)

    def append(self, table: str, df: DataFrame) -> None:
        df.write.jdbc(self.url, table, mode="append", properties=self.properties)

    def replace_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Not offered: Spark's JDBC writer cannot delete one batch's rows, so a repeated
        micro-batch would be stored twice. Keep histories in a catalog store and let the
        database hold the latest snapshot."""
        raise NotImplementedError(
            "snapshot histories need a store that can replace one batch; use CatalogReportStore, "
            "or mode='latest' with this store"
        )

    def read(self, table: str) -> DataFrame:
        return SparkSession.active().read.jdbc(self.url, table, properties=self.properties)
