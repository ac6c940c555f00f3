"""JDBC access to a relational database."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from forecourt.workspace import Location

JDBC_URL_CONFIG_KEY = "spark.forecourt.jdbc.url"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections Spark may open."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Return an embedded Derby database, which tasks can only access in local mode."""
        scheme, _, path = Location(spark, folder).qualified.partition(":")
        if scheme != "file" or not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {JDBC_URL_CONFIG_KEY} to a database that the executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:{path};create=true")

    def has_table(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()

    def transact(self, statements: Iterable[str]) -> None:
        """Execute SQL statements on the database in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def upload(self, df: DataFrame, table: str) -> None:
        """Create a table from ``df`` over parallel connections. Task retries can insert duplicate rows."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(
            self.url, table, mode="errorifexists", properties=dict(self.properties)
        )

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table or view, range-partitioned on the numeric ``partition_column`` if one is given."""
        reader = self.spark.read.option("preferTimestampNTZ", True)
        properties = dict(self.properties)
        if partition_column:
            bounds_query = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}) bounds"
            lower_bound, upper_bound = reader.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            if lower_bound is not None:
                return reader.jdbc(
                    self.url,
                    table,
                    partition_column,
                    lower_bound,
                    upper_bound,
                    self.connections,
                    properties=properties,
                )
        return reader.jdbc(self.url, table, properties=properties)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()
