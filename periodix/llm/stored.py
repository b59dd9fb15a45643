"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from periodix.session import run_folder

#: With this setting Spark deletes a query's shuffle files when it ends, instead of when the driver next collects garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return what is read back.

    Later steps then start from files that every executor can read, instead of
    repeating the work before them, and the shuffle files of this one are released.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``stored``, once nothing that is still to run reads them."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
