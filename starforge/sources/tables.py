"""Readers for the five raw inputs stored as Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.schemas import INPUT_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw input table.

    With ``declared`` the table is read with its declared schema, so only the
    warehouse's columns are scanned and types are fixed up front; otherwise
    every stored column is read as stored.
    """
    reader = spark.read
    if declared:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs of one warehouse build."""

    business: DataFrame
    reviewer: DataFrame
    review: DataFrame
    tip: DataFrame
    checkin: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawInputs":
        return cls(**{name: read_input(spark, source_dir, name) for name in INPUT_SCHEMAS})
