"""BPE encoding and decoding of DataFrames. Neither shuffles, and each task buffers a few MB at a time."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from riskloom.functions.columns import as_column
from riskloom.llm.buffers import Ragged, rebatch_by_size
from riskloom.llm.frames import select_id_and_text
from riskloom.llm.tokenizer import Tokenizer

_IDS_PER_BATCH = 1 << 20


def encode(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full text of every row, including duplicates, and return its id and ``token_ids``.

    Null or empty text produces no tokens, and null ids are preserved. With ``round_trip``, the token
    ids are also decoded into a ``decoded`` column within the same task.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            token_ids = tokenizer.encode(batch["text"])
            decoded = {"decoded": tokenizer.decode(token_ids)} if round_trip else {}
            yield pa.record_batch(
                {"id": batch["id"], "token_ids": token_ids.to_lists(), **decoded}
            )

    schema = "id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    encoded_df = select_id_and_text(documents_df, id_column, text_column).mapInArrow(
        encode_batches, schema
    )
    return encoded_df.withColumnRenamed("id", id_column)


def decode(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode the token ids of every row and return its id and ``text``.

    Special tokens are included in the output. A null array decodes to an empty string, null and
    unknown token ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "ids", _IDS_PER_BATCH):
            texts = tokenizer.decode(Ragged.of_lists(batch["ids"]))
            yield pa.record_batch({"id": batch["id"], "text": texts})

    tokens_df = encoded_df.select(
        as_column(id_column).cast("long").alias("id"),
        array_compact(as_column(ids_column)).alias("ids"),
    )
    return tokens_df.mapInArrow(
        decode_batches, "id long, text string"
    ).withColumnRenamed("id", id_column)
