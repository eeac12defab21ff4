"""Byte-level BPE encoding of documents with a finite-state transducer, and streaming decoding back to text."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from labelloom.llm.pieces import Splitter
from labelloom.llm.ragged import from_binary, from_lists, to_binary, to_lists
from labelloom.llm.steps import broadcast_model, select_id_and_text, map_slices
from labelloom.llm.transducer import Transducer
from labelloom.llm.vocabulary import Vocabulary

ID_BYTES = 4
# Each distinct piece is encoded once per slice, but processing a slice takes nearly 40 times its size in memory.
SLICE_BYTES = 1 << 19
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

# Well-formed UTF-8 per the Unicode Standard: lead byte -> (continuation byte count, valid range of the first one).
CONTINUATION = range(0x80, 0xC0)
LEAD_BYTES = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, CONTINUATION)),
    **dict.fromkeys(range(0xE1, 0xF0), (2, CONTINUATION)),
    **dict.fromkeys(range(0xF1, 0xF4), (3, CONTINUATION)),
    0xE0: (2, range(0xA0, 0xC0)),
    0xED: (2, range(0x80, 0xA0)),
    0xF0: (3, range(0x90, 0xC0)),
    0xF4: (3, range(0x80, 0x90)),
}


class Utf8StateMachine:
    """Decodes UTF-8 one byte at a time. Each maximal ill-formed subpart becomes one replacement character."""

    def __init__(self):
        self.missing = 0
        self.expected = CONTINUATION
        self.code_point = 0

    def read(self, byte: int) -> str:
        """Consume one byte and return any completed characters."""
        if self.missing and byte in self.expected:
            self.missing, self.expected = self.missing - 1, CONTINUATION
            self.code_point = self.code_point << 6 | byte & 0x3F
            return "" if self.missing else chr(self.code_point)
        flushed = self.finish()
        if byte not in LEAD_BYTES:
            return flushed + (chr(byte) if byte < 0x80 else REPLACEMENT)
        self.missing, self.expected = LEAD_BYTES[byte]
        self.code_point = byte & 0x3F >> self.missing
        return flushed

    def finish(self) -> str:
        """Flush an incomplete sequence as a replacement character, or return an empty string if none is pending."""
        incomplete, self.missing = self.missing, 0
        return REPLACEMENT if incomplete else ""


class StreamDecoder:
    """Decodes token ids incrementally, buffering only the bytes of an incomplete character.

    Most tokens are valid UTF-8 on their own and leave the state machine in its initial state, so runs of them are
    decoded in one step. Out-of-vocabulary ids decode to a replacement character.
    """

    def __init__(self, vocabulary: Vocabulary):
        id_to_token = {token_id: token for token, token_id in vocabulary.ids.items()}
        self._unknown = max(id_to_token) + 1
        tokens = [
            id_to_token.get(token_id, REPLACEMENT.encode())
            for token_id in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._fragment = np.array(
            [
                not token or token.decode(errors="ignore").encode() != token
                for token in tokens
            ]
        )
        self._machine = Utf8StateMachine()

    def feed(self, ids: Sequence[int]) -> str:
        """Consume the next token ids and return any newly decoded text."""
        ids = np.minimum(np.asarray(ids, np.int64).view(np.uint64), self._unknown)
        data, offsets = from_binary(self._tokens.take(ids))
        data, parts, cursor = data.tobytes(), [], 0
        fragments = np.flatnonzero(self._fragment[ids])
        for start, end in [
            *zip(offsets[fragments].tolist(), offsets[fragments + 1].tolist()),
            (len(data), len(data)),
        ]:
            if cursor < start:
                parts += self._machine.finish(), data[cursor:start].decode()
            parts += map(self._machine.read, data[start:end])
            cursor = end
        return "".join(parts)

    def finish(self) -> str:
        """Flush any incomplete character and reset the decoder for the next stream."""
        return self._machine.finish()


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode each row's full text without special tokens, returning doc_id, n_tokens and token_ids.

    token_ids is an array or, if `packed`, little-endian 32-bit integers as stored in training shards. Null or empty
    text produces no tokens, and memory use for very long texts scales with their length. Null and duplicate doc_ids
    pass through, other columns are ignored, and empty input produces empty output. Does not shuffle.
    """
    return map_slices(
        select_id_and_text(docs),
        _make_encoder(docs.sparkSession, vocabulary, packed),
        _schema(packed),
        SLICE_BYTES,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token_ids (array or packed) into the `text` column. Null token_ids decode to an empty string."""
    df = encoded_df.drop("text")
    decode = _make_decoder(encoded_df.sparkSession, vocabulary)
    schema = StructType([*df.schema, StructField("text", StringType())])
    return map_slices(
        df,
        lambda batch: (*batch.columns, decode(batch["token_ids"])),
        schema,
        sized_by="token_ids",
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Combine `encode_documents` and `decode_documents` in one Python worker, so ids are sent to the JVM only once."""
    encode = _make_encoder(docs.sparkSession, vocabulary, packed)
    decode = _make_decoder(docs.sparkSession, vocabulary)

    def encode_and_decode(batch: pa.RecordBatch) -> tuple:
        *columns, ids = encode(batch)
        return *columns, ids, decode(ids)

    return map_slices(
        select_id_and_text(docs),
        encode_and_decode,
        f"{_schema(packed)}, text string",
        SLICE_BYTES,
    )


def _schema(packed: bool) -> str:
    return (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, packed: bool
) -> Callable[[pa.RecordBatch], tuple]:
    encoder_bc = broadcast_model(spark, (Splitter(), Transducer(vocabulary)))

    def encode(batch: pa.RecordBatch) -> tuple:
        (splitter, transducer), (data, offsets) = encoder_bc.value, from_binary(
            batch["text"]
        )
        pieces, piece_offsets, *_ = splitter(data, offsets)
        data, id_offsets = from_binary(
            transducer.encode(pieces.dictionary).take(pieces.indices)
        )
        offsets = id_offsets[np.searchsorted(piece_offsets, offsets)]
        ids = (
            to_binary(data, offsets)
            if packed
            else to_lists(data.view("<i4"), offsets // ID_BYTES)
        )
        return batch["doc_id"], np.diff(offsets) // ID_BYTES, ids

    return encode


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], list[str]]:
    decoder_bc = broadcast_model(spark, StreamDecoder(vocabulary))

    def decode(token_ids: pa.Array) -> list[str]:
        if pa.types.is_list(token_ids.type):
            ids, offsets = from_lists(token_ids)
            streams = np.split(ids.fill_null(-1).to_numpy(), offsets[1:-1])
        else:
            data, offsets = from_binary(token_ids)
            streams = [stream.view("<u4") for stream in np.split(data, offsets[1:-1])]
        return [
            decoder_bc.value.feed(stream) + decoder_bc.value.finish()
            for stream in streams
        ]

    return decode
