"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from paidtrail.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs only the stage that was running, and
    lets several later steps read one result without computing it again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
