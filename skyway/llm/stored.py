"""Keep intermediate tables where every executor finds them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from skyway.session import ensure_checkpoint_dir


def stored(table: DataFrame) -> DataFrame:
    """Write ``table`` as Parquet in a new folder of the session's checkpoint folder and read it back.

    What follows starts from the written rows: they are computed once, stay the
    same when an executor is lost, and carry no plan along.  The files stay
    until the checkpoint folder of the application is deleted, since results
    may still be read.
    """
    spark = table.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
