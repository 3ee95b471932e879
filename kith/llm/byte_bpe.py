"""Byte-level BPE encoding and decoding with a vocabulary given as a rank file.

The rank file (base64 token, space, rank on each line) is turned into a serialised sentencepiece
BPE model: every token becomes a piece spelled with one printable character per byte, scored by its
negative rank, so that sentencepiece merges in the order of the ranks. Normalisation is the
identity. Texts are first cut by the split pattern; each cut is encoded by itself.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.columns import append_columns, even_slices

#: The public split pattern of the vocabulary: contractions, letters, digits, marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_split = regex.compile(SPLIT_PATTERN).findall

#: The same cuts, found twice as fast, for texts whose letters and digits are all Latin.
_LATIN = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_split_latin = re.compile(
    rf" ?[{_LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+"
).findall
_BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")

#: One character for each byte value, none of them special to sentencepiece.
BYTE_CHARACTERS = [chr(0x4E00 + b) for b in range(256)]

_SPELLING = str.maketrans({chr(b): BYTE_CHARACTERS[b] for b in range(256)})

#: Distinct cuts whose ids a task remembers, and the longest cut it remembers.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 40


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, in the order of their ranks."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: bytes are length-delimited, integers varints, floats 32-bit."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which piece i is token i.

    Field numbers are those of sentencepiece's public model format. The model needs a piece for
    unknown characters; it comes last and is never produced, as every byte is a token.
    """
    spelled = [token.decode("latin-1").translate(_SPELLING).encode() for token in tokens]
    pieces = [_field(1, piece) + _field(2, -float(rank)) for rank, piece in enumerate(spelled)]
    pieces.append(_field(1, b"<unk>") + _field(2, -float(len(tokens))) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class Encoder:
    """Encode texts to token ids; the ids of cuts seen lately are remembered."""

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the index where each text's ids begin."""
        cuts = [(_split if _BEYOND_LATIN.search(t) else _split_latin)(t) for t in texts]
        known = self._known
        new = list(set().union(*cuts).difference(known))
        spelled = [cut.encode().decode("latin-1").translate(_SPELLING) for cut in new]
        ids = self._pieces.encode(spelled, num_threads=1)
        known.update(zip(new, [struct.pack(f"<{len(x)}i", *x) for x in ids], strict=True))
        made = [b"".join(map(known.__getitem__, text_cuts)) for text_cuts in cuts]
        for cut in [cut for cut in new if len(cut) > REMEMBERED_LENGTH]:
            del known[cut]
        if len(known) > REMEMBERED:
            self._known = {}
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in made], dtype=np.int64)])
        return np.frombuffer(b"".join(made), np.int32), offsets


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``token_ids array<int>``, the encoding of the whole text; null and empty give no ids.

    ``keep`` names the columns carried on, by default all. The file at ``ranks_path`` is read once,
    where the job is started.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(sentencepiece_model(read_ranks(ranks_path)))
    made: list[Encoder] = []

    def compute(texts: pa.Array) -> list:
        if not made:
            made.append(Encoder(shared.value))
        ids, offsets = made[0].encode([t or "" for t in texts.to_pylist()])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]

    return append_columns(docs, "token_ids array<int>", compute, text, keep)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Append ``decoded binary``, the bytes that ``token_ids`` stand for; null gives no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    kept = [f for f in encoded.schema if f.name.lower() != "decoded"]
    names = [f.name for f in kept]
    schema = encoded.select(*names).withColumn("decoded", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for part in even_slices(batch, pc.list_value_length(batch.column("token_ids"))):
                decoded = [b"".join(map(token, ids or ())) for ids in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.binary())], names=[*names, "decoded"]
                )

    return encoded.select(*names).mapInArrow(run, schema)
