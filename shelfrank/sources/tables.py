"""Readers for the Parquet tables of a data folder, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def shelf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelf_events")


def shelf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelf_lines")


def shelf_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelf_changes")


def reader_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reader_ids")


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_vectors")


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_vectors")


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_records")
