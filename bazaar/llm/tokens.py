"""Byte-pair encoding and decoding of whole texts, exactly as one pass over each text would give.

Long texts are encoded by tree concatenation: they are halved until the pieces
are short, wherever the cuts fall, and the pieces are encoded in parallel. Two
neighbouring encodings are joined by encoding a window around the cut again, and
the window grows until its first tokens agree with the left encoding and its last
tokens with the right one. From there on neither side can change, because a
byte-pair encoding is settled by its neighbouring tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import use_small_batches

PIECE_CHARS = 1 << 15
# Tokens on each side of a cut that the first window covers, and that must agree at its ends.
WINDOW, AGREEING = 32, 4
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Codec:
    """A byte-level BPE vocabulary read from the text of its JSON file."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        symbols = _byte_of_symbol()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(symbols[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._first_byte = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.uint8)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self._first_byte[i] = token[0]

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")

    def _inside_character(self, token: int) -> bool:
        return self._first_byte[token] & 0xC0 == 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of a text from those of its two parts."""
        size = WINDOW
        while True:
            start, stop = max(len(left) - size, 0), min(size, len(right))
            while start and self._inside_character(left[start]):
                start -= 1
            while stop < len(right) and self._inside_character(right[stop]):
                stop += 1
            window = self.encode(self.decode(np.concatenate([left[start:], right[:stop]])))
            same_left = not start or np.array_equal(window[:AGREEING], left[start : start + AGREEING])
            same_right = stop == len(right) or np.array_equal(window[-AGREEING:], right[stop - AGREEING : stop])
            if same_left and same_right:
                return np.concatenate([left[:start], window, right[stop:]])
            size *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        while len(parts) > 1:
            pairs = [self.join(parts[i], parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(parts) - len(parts) % 2 :]
        return parts[0]


@cache
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def _packed(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _encoded(codec: Codec, text: str) -> tuple[bytes]:
    return (_packed(codec.encode(text)),)


def _encoded_and_decoded(codec: Codec, text: str) -> tuple[bytes, str]:
    ids = codec.encode(text)
    return _packed(ids), codec.decode(ids)


def _mapped(vocabulary, made: dict[str, pa.DataType], convert: Callable):
    """Put the columns in ``made`` in place of the last one of each batch, value by value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            values = [convert(codec, v.as_py()) for v in batch.column(batch.num_columns - 1)]
            columns = [pa.array([v[i] for v in values], kind) for i, kind in enumerate(made.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], *made])

    return run


def _halves(text: str, at: int = 0) -> list[str]:
    if len(text) <= PIECE_CHARS:
        return [text]
    count = -(-len(text) // PIECE_CHARS)
    step = -(-len(text) // count)
    return [text[i : i + step] for i in range(0, len(text), step)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, digest, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            pieces = _halves(text.as_py())
            n = len(pieces)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.as_py()] * n, pa.int64()), pa.array([digest.as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(pieces)],
                ["id", "digest", "place", "piece"],
            )


def _joined(vocabulary, decoded: bool):
    def run(table: pa.Table) -> pa.Table:
        codec = _codec(vocabulary.value)
        rows = sorted(zip(table["place"].to_pylist(), table["ids"].to_pylist(), strict=True))
        copies = sum(place == 0 for place, _ in rows)
        ids = codec.join_all([np.frombuffer(part, dtype="<u4") for _, part in rows[::copies]])
        found = {"id": pa.array([table["id"][0].as_py()] * copies, pa.int64()), "ids": pa.array([_packed(ids)] * copies, pa.binary())}
        return pa.table(found | {"text": pa.array([codec.decode(ids)] * copies, pa.string())} if decoded else found)

    return run


def encode_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, decoded: bool = False
) -> DataFrame:
    """Token ids of every text: (id, ids), with ids packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in JSON, read on the
    driver. Strings of its special tokens inside a text become those tokens. A null
    text is encoded like an empty one, to no ids. Rows are neither merged nor
    dropped when ids repeat or are null; other columns are ignored. With ``decoded``,
    a column ``text`` holds what the ids decode to, found in the same pass.
    """
    use_small_batches(docs.sparkSession)
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )
    encode = _mapped(vocabulary, {"ids": pa.binary()}, _encoded)
    both = _mapped(vocabulary, {"ids": pa.binary(), "text": pa.string()}, _encoded_and_decoded)
    schema = "id long, ids binary" + ", text string" * decoded
    short = source.where(F.length("text") <= PIECE_CHARS).mapInArrow(both if decoded else encode, schema)
    pieces = (
        source.where(F.length("text") > PIECE_CHARS)
        .select("id", F.xxhash64("text").alias("digest"), "text")
        .mapInArrow(_cut, "id long, digest long, place int, piece string")
        .repartition("id", "digest", "place")
        .mapInArrow(encode, "id long, digest long, place int, ids binary")
    )
    long = pieces.groupBy("id", "digest").applyInArrow(_joined(vocabulary, decoded), schema)
    return short.unionAll(long).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Texts of packed token ids: the first column of ``encoded``, its ids and ``text``.

    Special tokens are written out; bytes that form no character become U+FFFD.
    Null ids give an empty text. ``encoded`` should be a stored table: Spark can stall
    when a task passes rows from one Python worker to another. To encode and decode
    at once, use ``encode_texts(..., decoded=True)``.
    """
    use_small_batches(encoded.sparkSession)
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(file.read())
    key = encoded.columns[0]
    decode = _mapped(vocabulary, {"text": pa.string()}, lambda codec, ids: (codec.decode(np.frombuffer(ids or b"", dtype="<u4")),))
    kind = encoded.schema[0].dataType.simpleString()
    return encoded.select(F.col(f"`{key}`"), "ids", F.col("ids").alias("packed")).mapInArrow(
        decode, f"`{key}` {kind}, ids binary, text string"
    )
