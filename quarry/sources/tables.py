"""Loading the project's tables and locating the shared work folder.

Every job reads its input through :func:`read_table`, so the scan stays a plain Parquet
relation: Catalyst pushes filters and column pruning into it, and the reader splits large
files between tasks by ``spark.sql.files.maxPartitionBytes``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw visa petitions as exported: every field but the case number and arrival time is text.
PETITIONS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("case_status", T.StringType()),
        T.StructField("employer_name", T.StringType()),
        T.StructField("soc_name", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("full_time_position", T.StringType()),
        T.StructField("prevailing_wage", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("worksite", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

# Telecom accounts; the training and held-out files share this layout.
CHURN_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("account_length", T.IntegerType()),
        T.StructField("area_code", T.IntegerType()),
        T.StructField("international_plan", T.StringType()),
        T.StructField("voice_mail_plan", T.StringType()),
        T.StructField("number_vmail_messages", T.IntegerType()),
        T.StructField("total_day_minutes", T.DoubleType()),
        T.StructField("total_day_calls", T.IntegerType()),
        T.StructField("total_day_charge", T.DoubleType()),
        T.StructField("total_eve_minutes", T.DoubleType()),
        T.StructField("total_eve_calls", T.IntegerType()),
        T.StructField("total_eve_charge", T.DoubleType()),
        T.StructField("total_night_minutes", T.DoubleType()),
        T.StructField("total_night_calls", T.IntegerType()),
        T.StructField("total_night_charge", T.DoubleType()),
        T.StructField("total_intl_minutes", T.DoubleType()),
        T.StructField("total_intl_calls", T.IntegerType()),
        T.StructField("total_intl_charge", T.DoubleType()),
        T.StructField("customer_service_calls", T.IntegerType()),
        T.StructField("churn", T.BooleanType()),
    ]
)

HEADLINE_COLUMNS = [f"top{i}" for i in range(1, 26)]

HEADLINES_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("news_date", T.DateType()),
        T.StructField("label", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in HEADLINE_COLUMNS]
)

DECLARED_SCHEMAS = {
    "visa_petitions": PETITIONS_RAW_SCHEMA,
    "churn_train": CHURN_SCHEMA,
    "churn_test": CHURN_SCHEMA,
    "daily_headlines": HEADLINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Read one table. With ``declared=True`` the known schema is imposed instead of the file's."""
    reader = spark.read
    if declared:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A table stored as a folder is streamed as it is, and new files dropped into it become
    new micro-batches. A table stored as a single file is addressed through a glob that
    matches only that file, because the file source needs a folder or a pattern.
    """
    path = table_path(data_dir, name)
    if not is_directory(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(DECLARED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that serves it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or exports put them under this folder. On a cluster
    the configuration must name it; only a local-mode session, whose executors all run on
    this machine, gets a fresh scratch folder when the setting is missing.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # one machine runs every executor here, so a fresh local folder is shared by all of them
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    return base.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quarry/{job}/{uuid.uuid4().hex}"
