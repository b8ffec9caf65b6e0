"""Offset-preserving SentencePiece encoding and decoding of whole texts.

A text is normalised first: at each position the longest prefix found in the
model's compiled character map is replaced, and the source position of every
byte is recorded.  Pieces cover the normalised text without gaps, so each one
projects to a byte span of the original text through that record.

A null text is treated as empty: it has the begin and end ids only.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.llm.storage import batch_rows
from encore.sources.tables import read_table

SPACE_MARK = "▁"


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 prefixes.

    The map starts with the size of the trie in bytes; the replacement texts
    follow the trie, each ended by a zero byte.  An empty map changes nothing.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4).tolist() if size else []
        self.texts = compiled[4 + size :]

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Bytes matched at ``start`` and their replacement, for the longest match."""
        found = None
        at = self._child(0, self.units[0])
        for i in range(start, len(text)):
            at ^= text[i]
            unit = self.units[at]
            if unit & 0x800000FF != text[i]:
                break
            at = self._child(at, unit)
            if unit >> 8 & 1:  # a value hangs below this node
                found = i + 1 - start, self.units[at] & 0x7FFFFFFF
        if found is None:
            return None
        length, value = found
        return length, self.texts[value : self.texts.index(0, value)]

    @staticmethod
    def _child(at: int, unit: int) -> int:
        return at ^ (unit >> 10 << ((unit & 0x200) >> 6))

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source offset."""
        if not self.units:
            return text, np.arange(len(text) + 1)
        out, sources, at = [], [], 0
        while at < len(text):
            match = self.longest_prefix(text, at)
            if match is None:
                length = max(1, (0xE5000000 >> ((text[at] >> 4) * 2) & 3) + 1) if text[at] >= 0x80 else 1
                match = length, text[at : at + length]
                steps = range(at, at + len(match[1]))
            else:
                steps = [at] * len(match[1])
            out.append(match[1])
            sources += steps
            at += match[0]
        return b"".join(out), np.array([*sources, len(text)])


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.processor = SentencePieceProcessor(model_proto=model)
        parsed = sentencepiece_model_pb2.ModelProto()
        parsed.ParseFromString(model)
        rules = parsed.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        if not parsed.trainer_spec.byte_fallback or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("needs a model with byte fallback and a leading space that keeps white space")
        pieces = [p.piece for p in parsed.pieces]
        # Bytes that a piece covers, with its mark as one space and as the mark itself.
        kinds = np.array([p.type for p in parsed.pieces])
        self.widths, self.marked_widths = (np.array([len(p.replace(SPACE_MARK, m).encode()) for p in pieces]) for m in (" ", SPACE_MARK))
        for widths in (self.widths, self.marked_widths):
            widths[kinds == 6] = 1  # a single byte
            widths[(kinds == 3) | (kinds == 2)] = 0  # control pieces

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with begin and end ids."""
        return [np.array(i, dtype="<u4") for i in self.processor.encode(texts, add_bos=True, add_eos=True, num_threads=1)]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of each piece in the original text.

        The leading space that the model adds belongs to no byte.
        """
        if not self.map.units and SPACE_MARK not in text:
            ends = np.maximum(np.cumsum(self.widths[ids]) - 1, 0)
        else:
            normal, sources = self.map.apply(text.encode())
            # In the model's text each space is a mark of several bytes.
            mark = len(SPACE_MARK.encode())
            sizes = np.where(np.frombuffer(normal + b".", dtype=np.uint8) == ord(" "), mark, 1)
            ends = np.repeat(sources, sizes)[np.maximum(np.cumsum(self.marked_widths[ids]) - mark, 0)]
        return np.concatenate(([0], ends[:-1])), ends

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.processor.decode([i.tolist() for i in ids], num_threads=1)


@lru_cache(maxsize=2)
def codec_of(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Ids and original byte spans of each text: (doc_id, ids, starts, ends)."""
    model = Path(model_path or default_model()).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = codec.encode(texts)
            spans = [codec.spans(t, i) for t, i in zip(texts, ids, strict=True)]
            columns = ([i.astype(np.int32) for i in ids], [s for s, _ in spans], [e for _, e in spans])
            kinds = (pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "ids", "starts", "ends"]
            )

    named = documents.selectExpr("cast(doc_id as long) as doc_id", "text")
    return named.mapInArrow(encode, "doc_id long, ids array<int>, starts array<long>, ends array<long>")


def round_trip_digests(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode and decode each text, keeping counts and digests only.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian 32-bit
    integers), decoded_sha256, and covered_bytes, the end of the last span.
    """
    batch_rows(documents.sparkSession)
    model = Path(model_path or default_model()).read_bytes()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):  # ids of few texts at a time
                batch = whole.slice(at, 256)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                ids = codec.encode(texts)
                decoded = codec.decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids]),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                        pa.array([int(codec.spans(t, i)[1][-1]) for t, i in zip(texts, ids, strict=True)], pa.int64()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"],
                )

    named = documents.selectExpr("cast(doc_id as long) as doc_id", "text")
    return named.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece round trip of the documents table."""
    return round_trip_digests(read_table(spark, folder, "documents"))
