"""Write a stream to a keyed table with exactly-once semantics.

A job processes all available data, updates its table and stops; rerunning with the same output
folder resumes from the checkpoint. Spark replays micro-batches deterministically and the table skips
batches it has already committed, so a failure at any point causes no data loss or duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.relational import create_literal_df
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.storage import join_path, generate_temp_path
from riskloom.sources.tables import stream_table


@dataclass
class StreamJob:
    """A streaming job with an input folder and an output folder for its checkpoint and tables."""

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self):
        self.output_dir = self.output_dir or generate_temp_path(self.spark, "stream")

    def source(self, table_name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, table_name, self.files_per_batch)

    def table(self, name: str, key: str, newest_by: Sequence[str] = ()) -> KeyedTable:
        return KeyedTable(self.spark, join_path(self.output_dir, name), key, newest_by)

    def drain(
        self,
        stream_df: DataFrame,
        target_table: KeyedTable,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Call ``process_batch`` on each micro-batch of changed rows, then return ``target_table``'s contents.

        Batches are numbered from 1. If no data has ever arrived, an empty batch 0 creates the table.
        """
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", join_path(self.output_dir, "progress"))
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if target_table.last_version() is None:
            process_batch(create_literal_df(self.spark, [], stream_df.schema), 0)
        return target_table.read()

    def maintain(self, name: str, key: str, aggregates: DataFrame) -> DataFrame:
        """Upsert a streaming aggregation into a table by ``key`` and return the table's contents."""
        table = self.table(name, key)
        return self.drain(
            aggregates,
            table,
            lambda batch_df, batch_number: upsert_state(table, batch_df, batch_number),
        )


def upsert_state(table: KeyedTable, batch_df: DataFrame, batch_number: int) -> None:
    """Upsert the output of a stateful operator.

    Spark updates its state store only when the batch is evaluated, so a replayed batch that is
    already committed must still be written to the noop sink.
    """
    if table.has(batch_number):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_df, batch_number)
