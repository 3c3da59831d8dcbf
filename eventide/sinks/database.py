"""Appending micro-batches to a database table, each exactly once.

Tasks insert a batch in parallel into a table of its own. One transaction then moves the rows
into the target and records the batch, so a stop at any moment leaves the batch either whole
or absent, and running it again adds nothing.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

TRIES = 5


class DatabaseTable:
    """The table ``table`` at the JDBC address ``url``; ``<table>_batches`` lists its batches.

    A task that a lost executor had already finished inserts its rows again. The rows counted by
    Spark then differ from those in the batch's own table, and the batch is inserted anew.
    """

    def __init__(self, spark: SparkSession, url: str, table: str,
                 properties: dict[str, str] | None = None, batch_size: int = 50):
        self.spark = spark
        self.url, self.table = url, table
        self.properties = dict(properties or {})
        self.batch_size = batch_size

    def _run(self, *statements: str) -> bool:
        """Run statements in one transaction; whether the last one found or changed a row."""
        jvm = self.spark.sparkContext._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"])
        given = jvm.java.util.Properties()
        for name, value in self.properties.items():
            given.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, given)
        try:
            connection.setAutoCommit(False)
            for text in statements:
                statement = connection.createStatement()
                found = (statement.getResultSet().next() if statement.execute(text)
                         else statement.getUpdateCount() > 0)
                statement.close()
            connection.commit()
            return found
        except Py4JJavaError:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _insert(self, rows: DataFrame, table: str) -> int:
        """Insert rows in parallel, ``batch_size`` at a time, and return how many Spark counted."""
        counted = Observation()
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("append").option(
            "batchsize", self.batch_size).jdbc(self.url, table, properties=self.properties)
        return counted.get["rows"]

    def _has(self, version: int) -> bool:
        wanted = f"SELECT batch FROM {self.table}_batches WHERE batch = {version}"
        try:
            return self._run(wanted)
        except Py4JJavaError:
            # No batch yet. If the database is out of reach, this fails too.
            self._run(f"CREATE TABLE {self.table}_batches (batch BIGINT NOT NULL PRIMARY KEY)")
            return self._run(wanted)

    def append(self, rows: DataFrame, version: int) -> bool:
        """Add ``rows`` as batch ``version``; False, with nothing added, if it already was."""
        if self._has(version):
            return False
        for _ in range(TRIES):
            stage = f"{self.table}_{uuid.uuid4().hex[:12]}"
            wanted = self._insert(rows, stage)
            if self._run(f"SELECT COUNT(*) FROM {stage} HAVING COUNT(*) = {wanted}"):
                break
            self._run(f"DROP TABLE {stage}")
        else:
            raise RuntimeError(f"tasks kept being repeated while inserting batch {version}")
        self._insert(rows.sparkSession.createDataFrame([], rows.schema), self.table)
        quote = self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url).quoteIdentifier
        columns = ", ".join(quote(c) for c in rows.columns)
        self._run(f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {stage}",
                  f"INSERT INTO {self.table}_batches VALUES ({version})")
        self._run(f"DROP TABLE {stage}")
        return True

    def read(self) -> DataFrame:
        """The rows appended so far."""
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)
