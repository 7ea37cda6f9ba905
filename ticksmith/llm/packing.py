"""Pack tokenized documents into training sequences without padding or mixing documents.

A document's tokens are split by the binary form of their number: as many pieces of the longest
sequence as fit, then one piece for each power of two in the rest. Every piece is a sequence of its
own. Sequences of equal length share a bucket, so a training batch is drawn from one bucket and
needs no padding, and attention never crosses documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm import textbytes
from ticksmith.llm.frames import map_arrow
from ticksmith.llm.word_tokens import WordTokens

END_OF_DOCUMENT = (1).to_bytes(4, "little")


def pieces(total: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of each piece of a document with `total` tokens; lengths are powers of two."""
    start = 0
    while start < total:
        length = min(longest, 1 << (total - start).bit_length() - 1)
        yield start, length
        start += length


def pack(documents: DataFrame, vocabulary: str, longest: int = 2048) -> DataFrame:
    """One row per sequence: doc_id, start, length, tokens, doc_tokens, bucket, sequence_id, offset.

    `tokens` holds the ids as little-endian unsigned 32-bit integers. A document ends with id 1, so a
    null or empty text gives one sequence of one token. `bucket` is the binary logarithm of the
    length; write the result with partitionBy("bucket") to batch sequences of equal length.
    Rows that repeat a doc_id are packed like any others. `longest` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens.of(vocabulary)
        for batch in textbytes.chunks(batches):
            data, offsets = textbytes.flat(batch.column("text"))
            text, rows = data.tobytes(), []
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                ids = words.ids(text[begin:end]) + END_OF_DOCUMENT
                total = len(ids) // 4
                rows += [(doc_id, start, length, ids[4 * start:4 * (start + length)], total, length.bit_length() - 1)
                         for start, length in pieces(total, longest)]
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "start", "length", "tokens", "doc_tokens", "bucket"])

    return (documents.select("doc_id", "text")
            .transform(map_arrow, split, "doc_id long, start long, length long, tokens binary, doc_tokens long, bucket long")
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def digest(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The packed sequences with a checksum in place of their ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(documents, vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")
