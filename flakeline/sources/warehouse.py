"""Warehouse tables: Parquet folders under a root, or a database reached over JDBC.

A full load never overwrites what readers use. It writes all declared tables into a new version, and
``publish`` then makes that version the one that everyone reads, with one small file: the publications
are numbered files, and the last one names the current version. A load that stops before leaves readers
on the old tables, and ``go_back`` publishes an earlier version again. Versions are never deleted here.
Batches are appended to the tables of the current version. A database has no versions; there publishing
replaces table after table.

``replace`` drops a table's rows and writes the new ones with the declared column types;
``append`` adds rows, creating the table when it is absent. Callers pass tables in foreign-key
order (parents before children). JDBC writes use batched inserts and declare text widths so a
created table gets ``varchar(n)`` columns.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from flakeline.model import TABLE_ORDER, TABLES_BY_NAME
from flakeline.session import run_folder
from flakeline.sources.files import create_marker, folder_names, path_exists

JDBC_BATCH_SIZE = 1000
PUBLICATIONS = "_published"
VERSIONS = "versions"


@dataclass
class Warehouse:
    """Where the warehouse tables live: ``root`` for Parquet, or ``jdbc_url`` for a database.

    ``version`` names the folder of one version's tables; without it, the published version is used.
    """

    root: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    version: str | None = None

    def __post_init__(self) -> None:
        if (self.root is None) == (self.jdbc_url is None):
            raise ValueError("give exactly one of root or jdbc_url")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _place(self, spark: SparkSession, name: str) -> str:
        """A table's folder; declared tables lie in a version's folder once one was published."""
        version = self.pinned(spark).version if name in TABLES_BY_NAME else None
        return self.path(f"{VERSIONS}/{version}/{name}" if version else name)

    def publications(self, spark: SparkSession) -> list[tuple[int, str]]:
        """The version number and folder of every publication so far, the current one last."""
        names = [name.split("-") for name in folder_names(spark, self.path(PUBLICATIONS))]
        return [(int(number), folder) for _, number, folder in names]

    def pinned(self, spark: SparkSession) -> Warehouse:
        """This warehouse fixed to the version that is current now, for reading several tables that fit."""
        if self.version or self.jdbc_url:
            return self
        published = self.publications(spark)
        return replace(self, version=published[-1][1]) if published else self

    def new_version(self, spark: SparkSession) -> Warehouse:
        """A place for all tables of a load, which nobody reads before it is published."""
        if self.jdbc_url:
            return Warehouse(root=run_folder(spark, "new-version"))
        return replace(self, version=uuid.uuid4().hex)

    def publish(self, spark: SparkSession, tables: Warehouse) -> None:
        """Make all tables of a new version the current ones at once."""
        if self.jdbc_url:
            for name in TABLE_ORDER:
                self.replace(tables.read(spark, name), name)
            return
        self._announce(spark, max((number for number, _ in self.publications(spark)), default=0) + 1, tables.version)

    def go_back(self, spark: SparkSession, number: int) -> None:
        """Make an earlier version the current one again."""
        self._announce(spark, number, dict(self.publications(spark))[number])

    def _announce(self, spark: SparkSession, number: int, version: str) -> None:
        place = len(self.publications(spark)) + 1
        create_marker(spark, self.path(f"{PUBLICATIONS}/{place:08d}-{number}-{version}"))

    def read(self, spark: SparkSession, name: str, extra: str = "") -> DataFrame:
        """Read a table; a declared table is read with its declared schema (no inference job).

        ``extra`` declares further columns, null where files lack them.
        """
        if self.jdbc_url:
            return spark.read.jdbc(self.jdbc_url, name, properties=self.jdbc_properties)
        table = TABLES_BY_NAME.get(name)
        if table is None:
            return spark.read.parquet(self.path(name))
        schema = ", ".join([f"{c} {t}" for c, t in table.columns] + [extra] * bool(extra))
        return spark.read.schema(schema).parquet(self._place(spark, name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        if self.jdbc_url:
            try:
                self.read(spark, name).schema
                return True
            except AnalysisException:
                return False
        return path_exists(spark, self._place(spark, name))

    def _jdbc_options(self, name: str) -> dict[str, str]:
        options = dict(self.jdbc_properties)
        options["batchsize"] = str(JDBC_BATCH_SIZE)
        table = TABLES_BY_NAME.get(name)
        if table and table.text_limits:
            options["createTableColumnTypes"] = ", ".join(
                f"{c} VARCHAR({n})" for c, n in table.text_limits.items())
        return options

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        if self.jdbc_url:
            df.write.jdbc(self.jdbc_url, name, mode=mode, properties=self._jdbc_options(name))
        else:
            df.write.mode(mode).parquet(self._place(df.sparkSession, name))

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace table ``name`` with ``df`` (its types are written as they are)."""
        self._write(df, name, "overwrite")

    def append(self, df: DataFrame, name: str) -> None:
        """Append ``df`` to table ``name``, creating the table if it is absent."""
        self._write(df, name, "append")
