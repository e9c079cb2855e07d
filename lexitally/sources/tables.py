"""Schemas and readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    raise_error,
    spark_partition_id,
    struct,
    substring_index,
    unix_millis,
    xxhash64,
)

from lexitally.sources import listing
from lexitally.sources.options import stream_options
from lexitally.storage.filesystem import is_file, literally
from lexitally.vocabulary import Vocabulary

TABLE_SCHEMAS = {
    "corpus_lines": {
        "doc": "string",
        "folder": "string",
        "file_id": "bigint",
        "byte_offset": "bigint",
        "text": "string",
        "written_at": "timestamp",
        "arrived_at": "timestamp",
    },
    "text_files": {"path": "string", "content": "binary", "modified_at": "timestamp"},
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
    "doc_changes": {
        "change_id": "bigint",
        "doc": "string",
        "action": "string",
        "text": "string",
        "changed_at": "timestamp",
    },
    "doc_catalog": {
        "doc": "string",
        "author_id": "bigint",
        "genre": "string",
        "pub_year": "int",
        "held_out": "boolean",
    },
    "vocabulary": {"word": "string", "word_no": "bigint"},
    "word_lists": {"list_name": "string", "entry": "string"},
    "saved_searches": {"search_id": "bigint", "text": "string"},
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def get_schema_ddl(table_name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table_name].items()
    )


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate a table's schema and select its declared columns, casting integers as needed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in TABLE_SCHEMAS[table_name].items()
        if actual_types.get(column) != dtype
        and not {actual_types.get(column), dtype} <= _INTEGER_TYPES
    ]
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")
    casts = {
        c: col(c).cast(dtype)
        for c, dtype in TABLE_SCHEMAS[table_name].items()
        if actual_types[c] != dtype
    }
    return df.select(
        [casts.get(column, column) for column in TABLE_SCHEMAS[table_name]]
    )


def read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(table_name))
    return reader.options(**stream_options(spark)).parquet(folder)


def as_lines(df: DataFrame, name_column: str, text_column: str) -> DataFrame:
    """Project a DataFrame to ``doc`` and ``text``. A null name fails the job when evaluated."""
    missing = [
        column for column in (name_column, text_column) if column not in df.columns
    ]
    if missing:
        raise SchemaError(
            f"No column {', '.join(missing)} among {', '.join(df.columns)}"
        )
    name, text = (
        df[f"`{column}`"].cast("string") for column in (name_column, text_column)
    )
    null_name_error = raise_error(
        f"Column {name_column} must name a document in every row"
    )
    return df.select(coalesce(name, null_name_error).alias("doc"), text.alias("text"))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an input with far fewer splits than cores. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if n_cores < 2 * n_splits <= 8 * n_cores:
        # A Parquet row group is read by one task, however many splits it spans.
        n_splits = df.select(spark_partition_id()).distinct().count()
    return df.repartition(n_cores) if 2 * n_splits <= n_cores else df


class Tables:
    """The input tables in a directory, validated against their declared schemas on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, table_name: str) -> str:
        """Return a table's storage path."""
        return f"{self._folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table and enforce its declared schema."""
        return enforce_schema(
            self._spark.read.parquet(self.path(table_name)), table_name
        )

    def read_with_row_ids(self, table_name: str) -> DataFrame:
        """Read a table with a ``row_id`` that distinguishes duplicates, independent of file splits.

        ``row_id.file`` is a hash of the source file's name, size and modification time.
        """
        relative_path = substring_index(
            "_metadata.file_path", f"/{table_name}.parquet", -1
        )
        file_hash = xxhash64(
            relative_path, "_metadata.file_size", "_metadata.file_modification_time"
        )
        row_id = struct(file_hash.alias("file"), "_metadata.row_index")
        return self.read(table_name).withColumn("row_id", row_id)

    def fingerprint(self, table_name: str) -> str:
        """Hash the names, sizes and modification times of a table's files, without reading rows."""
        return listing.fingerprint(self._spark, self.path(table_name))

    def parts(self, table_name: str) -> DataFrame:
        """List the part files that :meth:`read` scans, as ``file``, ``size`` and ``modified``."""
        files_df = self._spark.read.load(self.path(table_name), "binaryFile")
        metadata_df = files_df.select("path", "length", unix_millis("modificationTime"))
        return metadata_df.toDF("file", "size", "modified")

    def read_parts(self, table_name: str, files: Iterable[str]) -> DataFrame:
        """Read a subset of the files listed by :meth:`parts`."""
        if is_file(self._spark, self.path(table_name)):
            return self.read(table_name)
        reader = self._spark.read.option("basePath", self.path(table_name))
        return enforce_schema(reader.parquet(*map(literally, files)), table_name)

    @cached_property
    def lines(self) -> DataFrame:
        """The ingested text lines, partitioned for parallel tokenization."""
        return repartition_if_needed(self.read("corpus_lines"))

    @cached_property
    def documents(self) -> DataFrame:
        """Whole documents, one per row, partitioned for parallel tokenization."""
        return repartition_if_needed(self.read("documents"))

    @cached_property
    def files(self) -> DataFrame:
        """Raw files, one per row, partitioned for parallel extraction."""
        return repartition_if_needed(self.read("text_files"))

    @cached_property
    def catalog(self) -> DataFrame:
        """Document metadata: author, genre and publication year."""
        return self.read("doc_catalog")

    @cached_property
    def changes(self) -> DataFrame:
        """The document-level change feed."""
        return self.read("doc_changes")

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The words to count, in their declared order."""
        return Vocabulary(self.read("vocabulary"), order_by="word_no")
