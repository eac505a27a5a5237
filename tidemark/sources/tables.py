"""Declared schemas of the app's raw tables and readers for them.

Reading with a declared schema avoids schema inference (a full footer scan on
every file at scale) and fails loudly when an upstream type changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "feed_actions": (
        "user_id BIGINT, post_id BIGINT, action STRING, time TIMESTAMP, gender INT, age INT, "
        "country STRING, city STRING, os STRING, source STRING, exp_group INT"
    ),
    "message_actions": (
        "user_id BIGINT, receiver_id BIGINT, time TIMESTAMP, source STRING, exp_group INT, "
        "gender INT, age INT, country STRING, city STRING, os STRING"
    ),
    "registrations": "reg_ts BIGINT, uid BIGINT",
    "logins": "auth_ts BIGINT, uid BIGINT",
    "account_sources": "uid BIGINT, source STRING, platform STRING",
    "revenue_test": "user_id BIGINT, revenue DOUBLE, testgroup STRING",
    "aa_split": "uid BIGINT, experiment_variant INT, version STRING, operating_system STRING, purchase INT",
    "installs": "device_id STRING, installation_date TIMESTAMP, source STRING, install_cost DOUBLE",
    "holidays": "ds DATE, holiday STRING",
    "coupons": "card_id BIGINT, card_nm STRING, receive_dt DATE, use_dt DATE",
    "ads": (
        "ad_id BIGINT, xyz_campaign_id INT, fb_campaign_id BIGINT, age STRING, gender STRING, "
        "interest INT, impressions BIGINT, clicks BIGINT, spent DOUBLE, total_conversion INT, "
        "approved_conversion INT"
    ),
    "listings": (
        "id BIGINT, host_id BIGINT, room_type STRING, price STRING, review_scores_rating STRING, "
        "host_verifications STRING, experiences_offered STRING, neighbourhood_cleansed STRING, "
        "first_review STRING"
    ),
    "cars": (
        "car_id BIGINT, car_name STRING, fueltype STRING, aspiration STRING, carbody STRING, "
        "drivewheel STRING, enginetype STRING, cylindernumber STRING, wheelbase DOUBLE, "
        "carlength DOUBLE, carwidth DOUBLE, curbweight DOUBLE, enginesize DOUBLE, boreratio DOUBLE, "
        "horsepower DOUBLE, price DOUBLE"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` (``<data_dir>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of Parquet files.

    ``data_dir`` may hold the table either as a single ``<name>.parquet`` file
    or as a ``<name>.parquet`` folder that upstream keeps appending files to.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
             decimal_comma_columns: tuple[str, ...] = (), encoding: str = "UTF-8") -> DataFrame:
    """Delimited text with a header.

    Columns in ``decimal_comma_columns`` are read as text and parsed with a
    comma as decimal separator ("3,14" is 3.14); text that does not parse
    becomes NULL rather than failing the job.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    for name in decimal_comma_columns:
        df = df.withColumn(name, F.translate(F.col(name).cast("string"), ",", ".").try_cast("double"))
    return df
