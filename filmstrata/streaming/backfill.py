"""Backfill a streaming job from existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from filmstrata.session import new_scratch_path
from filmstrata.sources.files import HadoopFileSystem
from filmstrata.streaming.jobs import StreamJob, read_inbox


def backfill(job: StreamJob, *tables: DataFrame, instalments: int = 3) -> DataFrame:
    """Replay ``tables`` through ``job``, one input stream per table, and return the job's result.

    Rows are hash-partitioned into ``instalments`` chunks, so they arrive in no particular order. The job
    processes each chunk, stops, and resumes from its checkpoint for the next.
    """
    spark, fs = job.spark, HadoopFileSystem(job.spark)
    tmp_dir = new_scratch_path(spark, "backfill")
    streams = []
    for index, df in enumerate(tables):
        chunk_col = pmod(xxhash64(*df.columns), lit(instalments))
        df.withColumn("instalment", chunk_col).write.partitionBy("instalment").parquet(
            f"{tmp_dir}/pending/{index}"
        )
        fs.make_folder(f"{tmp_dir}/inbox/{index}")
        streams.append(read_inbox(spark, f"{tmp_dir}/inbox/{index}", df.schema.toDDL()))
    fs.remove_on_exit(tmp_dir)

    for chunk_id in range(instalments):
        for index in range(len(tables)):
            for pending_dir in fs.glob(
                f"{tmp_dir}/pending/{index}/instalment={chunk_id}"
            ):
                fs.rename(pending_dir, f"{tmp_dir}/inbox/{index}/{chunk_id}")
        job.catch_up(*streams)
    return job.read()
