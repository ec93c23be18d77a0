"""Batch and streaming readers that load the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelens.functions.columns import all_not_null
from tunelens.schemas import INPUT_SCHEMAS, POLL_TABLES
from tunelens.sources.files import FileSystem

# Files may land in arbitrary subdirectories, which are not treated as partition columns.
_FILE_OPTIONS = {"recursiveFileLookup": "true", "timeZone": "UTC"}


def get_table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in ``data_dir``, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``. Poll tables fall back to ``NAME.json``."""
    path = get_table_path(data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if name in POLL_TABLES and not FileSystem(spark, path).exists(path):
        raw_df = read_files(
            spark, get_table_path(data_dir, name, "json"), schema, "json"
        )
        return raw_df.filter(all_not_null("listener", "poll_ts"))
    return read_files(spark, path, schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Batch-read the files at ``path``. A malformed JSON line becomes a row of nulls."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_FILE_OPTIONS)
        .load(path)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving files from ``path``."""
    reader = (
        spark.readStream.format(file_format).schema(schema).options(**_FILE_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The streaming file source needs a directory or a glob, so wrap a single file in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)
