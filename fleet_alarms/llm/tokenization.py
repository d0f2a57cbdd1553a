"""Encode texts into byte-level BPE token ids, decode them, and apply edits to encoded texts.

A text's ids are packed into one binary value of little-endian unsigned 32-bit integers, the format that training
jobs read: `numpy.frombuffer(token_ids, "<u4")`. None of these operations requires a shuffle.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.llm.arrays import to_list_array
from fleet_alarms.llm.distribute import share
from fleet_alarms.llm.prefix_bpe import PrefixEncoder
from fleet_alarms.llm.texts import join_to_bytes, map_column, text_column

_ID_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-rank mapping. Each worker builds its encoder once and reuses it across tasks."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a file with a Base64 token and its rank on each line. Only the submitting machine needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def encoder(self) -> PrefixEncoder:
        """The cached encoder, including its memoized results."""
        return PrefixEncoder(self.ranks)

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids and a trailing null sentinel."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed token ids to bytes. Values that are null or contain an unknown id decode to null."""
        filled = packed.fill_null(b"")
        ids = np.minimum(
            np.frombuffer(join_to_bytes(filled, ""), "<u4"), len(self.tokens) - 1
        )
        tokens = to_list_array(
            self.tokens.take(ids), pc.binary_length(filled).to_numpy() // _ID_BYTES
        )
        return pc.if_else(packed.is_valid(), pc.binary_join(tokens, b""), None)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode `text` into `token_ids`, with the token count as `n_tokens` and a round-trip check as `restores`.

    Null text is treated as empty and yields no ids. There are no special tokens; their names encode as plain text.
    """
    broadcast_vocab = share(docs.sparkSession, Vocabulary(vocabulary.ranks))

    def encode(texts: pa.Array) -> list:
        texts = texts.fill_null("")
        packed = pa.array(
            map(broadcast_vocab.value.encoder.encode, texts.to_pylist()), pa.binary()
        )
        round_trips = pc.equal(
            broadcast_vocab.value.decode(packed), texts.cast(pa.binary())
        )
        return [packed, pc.binary_length(packed).to_numpy() // _ID_BYTES, round_trips]

    return map_column(
        docs,
        text_column(),
        encode,
        "token_ids binary, n_tokens long, restores boolean",
        keep,
    )


def decode_ids(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids` into the binary column `decoded`.

    The result is null if the value is null, ends in a truncated id, or contains an out-of-vocabulary id.
    """
    broadcast_vocab = share(encoded.sparkSession, Vocabulary(vocabulary.ranks))
    aligned_ids = F.when(
        F.length("token_ids") % _ID_BYTES == 0, F.col("token_ids")
    ).alias("ids")
    return map_column(
        encoded,
        aligned_ids,
        lambda ids: [broadcast_vocab.value.decode(ids)],
        "decoded binary",
        keep,
    )


def apply_edits(
    edits: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Apply each row's edit and return the updated `token_ids`, re-encoding only the bytes near the edit.

    Each row has `token_ids` from `encode_texts` and a `replacement` for the code points in [`start`, `end`).
    Positions are clamped to the text bounds. A null `start` appends, a null `end` inserts, a null `replacement`
    deletes, and null `token_ids` are treated as empty text.
    """
    broadcast_vocab = share(edits.sparkSession, Vocabulary(vocabulary.ranks))
    start = F.greatest(
        F.coalesce(F.col("start").cast("long"), F.lit(1 << 40)), F.lit(0)
    )
    request = F.struct(
        F.coalesce("token_ids", F.lit(b"")).alias("packed"),
        start.alias("start"),
        F.greatest(F.col("end").cast("long"), start).alias("end"),
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    )

    def edit(requests: pa.Array) -> list:
        return [
            [
                broadcast_vocab.value.encoder.edit(**request)
                for request in requests.to_pylist()
            ]
        ]

    return map_column(edits, request.alias("request"), edit, "token_ids binary", keep)
