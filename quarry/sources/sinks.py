"""File sinks: headered UTF-8 CSV and newline-delimited JSON with explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flat_for_csv(df: DataFrame) -> DataFrame:
    """CSV holds only flat values: nested columns are written as JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as UTF-8 CSV files with a header row; quotes are escaped by doubling."""
    (
        _flat_for_csv(df).write.mode(mode)
        .option("header", True).option("encoding", "UTF-8").option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV written by ``write_csv`` (or any headered CSV) with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True).option("escape", '"').option("multiLine", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def write_ndjson(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """One JSON object per row; missing values are written as explicit ``null``."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
    return path
