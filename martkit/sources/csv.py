"""CSV sources: read folders of CSV files by header name and cast.

The files carry a header; columns may come in any order and extra columns
are ignored. Fields holding commas, quotes or line breaks are quoted with
doubled quotes, and an empty field is null. Every value is read as a string
and then cast with ANSI semantics, so a value that does not cast fails the
load instead of turning into null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.quality import ValidationError



def read_csv_folder(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """All CSV files of a folder as string columns named by the header.

    ``multiline`` allows quoted line breaks inside fields; such files cannot
    be split inside, so each file is read by one task.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _cast(col: str, target: str):
    """Cast a string column, failing the job on a value that does not cast.

    ``try_cast`` plus an explicit error keeps the failure independent of the
    session's ANSI setting. Timestamps accept ``yyyy-MM-dd HH:mm:ss`` with an
    optional fraction; booleans accept true/false in any case.
    """
    c = F.col(col)
    if target == "string":
        return c
    message = F.concat(F.lit(f"value does not cast to {target} in column {col}: "), c)
    return F.when(c.isNull(), F.lit(None).cast(target)).otherwise(
        F.coalesce(c.try_cast(target), F.raise_error(message).cast(target))
    )


def select_typed(df: DataFrame, renames: Mapping[str, str], types: Mapping[str, str]) -> DataFrame:
    """Pick source columns by name, rename and cast them; fail on a bad value."""
    missing = [c for c in renames if c not in df.columns]
    if missing:
        raise ValidationError(f"CSV lacks columns {missing}")
    return df.select(*[_cast(src, types[dst]).alias(dst) for src, dst in renames.items()])
