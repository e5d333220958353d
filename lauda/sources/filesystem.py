"""Minimal file operations for publishing output to any file system Spark can write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lauda.session import task_count


class FileSystem:
    """Wrapper around the Hadoop file system for a given directory."""

    def __init__(self, spark: SparkSession, directory: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(directory).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, with its scheme, as in Spark's file listings."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent directories."""
        self._hadoop.createNewFile(self._path(path))


def input_files(df: DataFrame) -> DataFrame:
    """Return each input file's ``uri`` without copying paths to Python or into the query plan."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toIndexedSeq()
    uris_rdd = spark._jsc.sc().parallelize(
        uris, task_count(spark), string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
    ).toDF("uri")


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without copying their paths to Python."""
    return len(df._jdf.inputFiles())
