"""SentencePiece ids of whole texts, with the source bytes that every piece came from.

Normalising a text replaces the longest match at each place by the entry of
the model's compiled character map, and white space by a visible mark. The
source position of every normalised character is recorded, so that pieces,
which are cut from the normalised text, can be traced back to bytes of the
original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

MARK = "▁"
#: Tokens that a task hands over at once.
BATCH_TOKENS = 1 << 21


class CharacterMap:
    """A model's compiled character map: a double-array trie of UTF-8 keys and the texts that replace them."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.values = compiled[4 + size:]
        self.starts: dict[str, bool] = {}

    def longest(self, data: bytes) -> tuple[int, str | None]:
        """Bytes of the longest key that `data` begins with, and its replacement. (0, None): no key."""
        found, at = (0, None), 0
        if not self.units:
            return found
        at = self._child(at, self.units[at])
        for n, byte in enumerate(data, 1):
            at ^= byte
            if at >= len(self.units) or self.units[at] & 0x800000FF != byte:
                break
            unit = self.units[at]
            at = self._child(at, unit)
            if unit >> 8 & 1:
                value = self.units[at] & 0x7FFFFFFF
                found = (n, self.values[value:self.values.index(b"\0", value)].decode())
        return found

    @staticmethod
    def _child(at: int, unit: int) -> int:
        return at ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def may_start(self, char: str) -> bool:
        """Whether a key can begin with the character."""
        if char not in self.starts:
            at, inside = (self._child(0, self.units[0]), True) if self.units else (0, False)
            for byte in char.encode() if inside else b"":
                at ^= byte
                inside = at < len(self.units) and self.units[at] & 0x800000FF == byte
                if not inside:
                    break
                at = self._child(at, self.units[at])
            self.starts[char] = inside
        return self.starts[char]


class PieceEncoder:
    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(p.type == p.USER_DEFINED for p in proto.pieces) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined pieces or white space as a suffix aren't supported")
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(proto.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.original = SentencePieceProcessor(model_proto=model)
        plain = proto.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = False
        self.processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece) for p in proto.pieces], np.int32)
        # Pieces <0x80> to <0xBF> continue a character that is spelled in bytes.
        self.continues = np.array([p.type == p.BYTE and 0x80 <= int(p.piece[1:-1], 16) < 0xC0 for p in proto.pieces])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the source byte of each of its characters; one more entry for the end."""
        if not text:
            return "", np.zeros(1, np.int32)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        widths = 1 + (codes >= 0x80).astype(np.int32) + (codes >= 0x800) + (codes >= 0x10000)
        source = np.concatenate([[0], np.cumsum(widths)]).astype(np.int32)
        if first := "".join(c for c in set(text) if self.map.may_start(c)):
            text, source = self._mapped(text, source, re.compile(f"[{re.escape(first)}]"))
        if self.rules.remove_extra_whitespaces:
            spaces = np.frombuffer(text.encode("utf-32-le"), "<u4") == 0x20
            kept = np.flatnonzero(~(spaces & np.concatenate([[True], spaces[:-1]])))
            if len(kept) and spaces[kept[-1]]:
                end, kept = source[kept[-1]], kept[:-1]
            else:
                end = source[-1]
            text, source = "".join([text[i] for i in kept]), np.append(source[kept], end)
        if text and self.rules.add_dummy_prefix:
            text, source = " " + text, np.concatenate([source[:1], source])
        return text.replace(" ", MARK) if self.rules.escape_whitespaces else text, source

    def _mapped(self, text: str, source: np.ndarray, first: re.Pattern) -> tuple[str, np.ndarray]:
        texts, sources, done = [], [], 0
        data = text.encode()
        for match in first.finditer(text):
            at = match.start()
            if at < done:
                continue  # inside the last replacement
            size, value = self.map.longest(data[source[at]:source[at] + 256])
            if value is None:
                continue
            texts += [text[done:at], value]
            sources += [source[done:at], np.full(len(value), source[at], np.int32)]
            done = int(np.searchsorted(source, source[at] + size))
        return "".join([*texts, text[done:]]), np.concatenate([*sources, source[done:]])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the source bytes where the pieces begin, followed by the end of the last."""
        normal, source = self.normalise(text)
        ids = np.array(self.processor.encode(normal), np.int32)
        if self.processor.unk_id() in ids:  # stands for any number of characters
            sizes = [len(p.surface) for p in self.processor.encode(normal, out_type="proto").pieces]
        else:
            sizes = self.sizes[ids]
            sizes[:-1][self.continues[ids[1:]]] = 0  # the character counts for its last byte
        return ids, source[np.cumsum(np.concatenate([[0], sizes]))]


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """Kept for the later tasks of a Python worker."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, np.int32)]), pa.int32()))


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per document: doc_id, ids, bounds.

    `ids` are those that the sentencepiece library gives for the whole text,
    without begin or end ids. Piece i came from the bytes bounds[i] to
    bounds[i + 1] of the text in UTF-8.

    A missing text is an empty one and has no ids. Rows are encoded one by
    one, so repeated rows and missing ids get a result each; other columns are
    not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            doc_ids, done, held, ids, bounds = batch.column("doc_id"), 0, 0, [], []
            for i, text in enumerate(batch.column("text"), 1):
                own, own_bounds = encoder.encode(text.as_py() or "")
                ids.append(own)
                bounds.append(own_bounds)
                held += len(own)
                if held >= BATCH_TOKENS or i == len(batch):
                    yield pa.RecordBatch.from_arrays([doc_ids.slice(done, i - done), _lists(ids), _lists(bounds)],
                                                     names=["doc_id", "ids", "bounds"])
                    done, held, ids, bounds = i, 0, [], []

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, bounds array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds the text that the library decodes from `ids` to the rows of `encode_pieces`."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_encoder(model).original
        for batch in batches:
            texts = [processor.decode(ids.values.to_numpy().tolist()) if len(ids) else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids", "bounds").mapInArrow(
        decode, "doc_id long, ids array<int>, bounds array<int>, decoded string")
