"""Pack documents into training sequences, ordered along a space-filling curve."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from daybook.filesystem import Location
from daybook.llm.batches import (
    from_bytes,
    map_text_slices,
    to_bytes,
    to_lists,
    to_structs,
)
from daybook.llm.hilbert import document_keys
from daybook.llm.tokenizing import choose_token_dtype, worker_encoder
from daybook.operators.running import (
    split_skewed_groups,
    with_preceding_aggregates,
    with_prefix_sum,
)
from daybook.workspace import materialize


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer JSON file and its end-of-document id. See ``WordEncoder`` for ``word_by_word``.

    ``folder`` is any path or URI that Spark can read. It defaults to the local directory set in the
    TOKENIZER_DIR environment variable. Executors do not need a copy of the file.
    """

    file_name: str
    end_id: int
    word_by_word: bool = False
    folder: str | None = None

    @property
    def path(self) -> str:
        folder = self.folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return f"{folder}/{self.file_name}"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split the token stream into sequences.

    Similar documents end up in the same sequence, and every sequence but the last is full. Returns
    one row per document piece: ``doc_id``, the piece's ``start`` in the document, its ``length``
    and token ``ids``, the document's ``doc_tokens`` (including the end token), the ``sequence_id``,
    the ``offset`` in that sequence, and the document's ``position`` in the stream.

    Null or empty text yields only the end token, and long texts span as many sequences as needed.
    Ties on the curve are broken by ``doc_id``, nulls first. Duplicate rows are all packed, each in
    a separate pass over the curve so that a document does not follow its own copy; ``position``
    distinguishes them. Only ``doc_id`` and ``text`` are read.
    """
    tokenizer_json = Location(docs.sparkSession, vocabulary.path).read_text()
    # Store and shuffle token ids as binary, because Spark processes arrays element by element.
    token_dtype = choose_token_dtype(tokenizer_json, vocabulary.end_id)
    encoded = materialize(
        _encode(docs, vocabulary, tokenizer_json, token_dtype, dimensions), "tokens"
    )
    # Sort only narrow rows, so the token ids are shuffled just once, in the join with positions.
    sort_cols = ["lap", "curve_key", "doc_id", "content"]
    indexed = _with_duplicate_index(encoded.drop("ids"))
    positions = with_prefix_sum(indexed, sort_cols, col("doc_tokens"), "position")
    pieces = encoded.join(positions.select("row", "position"), "row").select(
        "doc_id",
        "doc_tokens",
        "position",
        inline(_split_into_pieces(sequence_length, token_dtype.itemsize)),
    )
    unpack_udf = arrow_udf(lambda ids: _unpack(ids, token_dtype), "array<int>")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        unpack_udf("ids").alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "position",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    A sequence whose length is a power of two is left unpadded.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces, F.sum("length"))
    sequences = sequences.toDF("sequence_id", "pieces", "n")
    pad_length = (
        when(bit_count("n") > 1, sequence_length - col("n")).otherwise(0).cast("int")
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``lap``, the number of preceding rows with the same id and text (null for the first)."""
    group_cols = ["doc_id", "content"]
    blocks = split_skewed_groups(df, group_cols, ["row"])
    return with_preceding_aggregates(
        df, group_cols, ["row"], blocks, lap=(F.sum, lit(1))
    )


def _split_into_pieces(sequence_length: int, bytes_per_id: int) -> Column:
    """Split a document at sequence boundaries, keeping only each piece's own token id bytes."""
    position = col("position")
    end = position + col("doc_tokens")
    first_seq, last_seq = (
        call_function("div", pos, lit(sequence_length)) for pos in (position, end - 1)
    )

    def build_piece(sequence_id: Column) -> Column:
        global_start = greatest(position, sequence_id * sequence_length)
        start = global_start - position
        length = least(end, (sequence_id + 1) * sequence_length) - global_start
        byte_offset, byte_length = (
            (count * bytes_per_id).cast("int") for count in (start, length)
        )
        return struct(
            start.alias("start"),
            length.alias("length"),
            substring("ids", byte_offset + 1, byte_length).alias("ids"),
            sequence_id.alias("sequence_id"),
            (global_start - sequence_id * sequence_length).alias("offset"),
        )

    return transform(sequence(first_seq, last_seq), build_piece)


def _unpack(packed: pa.Array, number: np.dtype) -> pa.Array:
    ids, lengths = from_bytes(packed, number)
    return to_lists(ids.astype(np.int32), lengths)


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tokenizer_json: str,
    number: np.dtype,
    dimensions: int,
) -> DataFrame:
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, lengths = worker_encoder(
            broadcast_json.value, vocabulary.word_by_word
        ).encode(texts)
        terminated_ids = np.insert(
            ids.astype(number), lengths.cumsum(), vocabulary.end_id
        )
        return to_structs(
            curve_key=document_keys(ids, lengths, dimensions),
            doc_tokens=lengths + 1,
            ids=to_bytes(terminated_ids, lengths + 1),
        )

    encoded = map_text_slices(
        docs, encode_texts, "curve_key long, doc_tokens long, ids binary"
    )
    encoded_docs = docs.select(
        "doc_id", xxhash64("text").alias("content"), encoded.alias("encoded")
    )
    docs_with_id = encoded_docs.withColumn("row", monotonically_increasing_id())
    return docs_with_id.select("row", "doc_id", "content", "encoded.*")
