"""Import legacy silver Parquet files written by a single-node DataFrame library.

These files include the DataFrame index as a column and store integer columns containing nulls as floats
with NaN, which is exact only below 2^53. Timestamps are timezone-aware and may have nanosecond precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, timestamp_micros, when

from filmstrata.functions.text import nan_to_null
from filmstrata.operators.constraints import Table
from filmstrata.operators.frames import conform_to_schema
from filmstrata.session import session_settings
from filmstrata.sources.files import write_table

_FIRST_INEXACT_FLOAT = float(2**53)
_RENAMED_COLUMNS = {"timestamp": "rated_at"}


def _restore_types(legacy_df: DataFrame, table: Table) -> DataFrame:
    """Cast to the schema of ``table``, adding a ``<column>_inexact`` flag for each nullable integer column.

    A float too large to identify a unique integer is set to null and flagged so that it can be
    fetched again; keeping it could silently substitute a rounded value for the original.
    """
    stored_types = dict(legacy_df.dtypes)
    flag_fields = []
    for attribute in table.attributes:
        name = attribute.name
        if attribute.type == "timestamp_ntz" and stored_types.get(name) == "bigint":
            legacy_df = legacy_df.withColumn(
                name, timestamp_micros(expr(f"{name} div 1000"))
            )
        if attribute.type != "bigint" or attribute.required or name in table.key:
            continue
        flag_fields.append(f"{name}_inexact boolean")
        restored_columns = {f"{name}_inexact": lit(False)}
        if stored_types.get(name) == "double":
            value = nan_to_null(col(name))
            is_inexact = coalesce(F.abs(value) >= _FIRST_INEXACT_FLOAT, lit(False))
            restored_columns = {
                name: when(~is_inexact, value),
                f"{name}_inexact": is_inexact,
            }
        legacy_df = legacy_df.withColumns(restored_columns)
    return conform_to_schema(legacy_df, ", ".join([table.schema, *flag_fields]))


def import_table(
    spark: SparkSession, table: Table, legacy_folder: str, target_folder: str
) -> DataFrame:
    """Migrate a legacy folder to ``target_folder`` using the declared schema, and return the written table."""
    with session_settings(
        spark,
        {
            "spark.sql.legacy.parquet.nanosAsLong": "true",
            "spark.sql.session.timeZone": "UTC",
        },
    ):
        legacy_df = spark.read.parquet(legacy_folder).withColumnsRenamed(
            _RENAMED_COLUMNS
        )
        return write_table(_restore_types(legacy_df, table), target_folder)
