"""Persist fitted models as single-row Parquet tables that any engine can read."""

from dataclasses import astuple, fields
from typing import Self

from pyspark.sql import SparkSession

from vicinal.plans.sizing import create_small_df

_COLUMN_TYPES = {
    int: "long",
    float: "double",
    list[int]: "array<long>",
    list[float]: "array<double>",
    list[list[float]]: "array<array<double>>",
    list[list[list[float]]]: "array<array<array<double>>>",
}


class Model:
    """Base class for model dataclasses whose fields are numbers or (nested) lists of numbers."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        schema = ", ".join(
            f"{field.name} {_COLUMN_TYPES[field.type]}" for field in fields(self)
        )
        create_small_df(spark, [astuple(self)], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**spark.read.parquet(path).first().asDict())
