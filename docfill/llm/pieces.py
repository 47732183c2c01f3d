"""SentencePiece encoding and decoding with the ``tokenizers`` library.

A SentencePiece model file is read and rebuilt from the parts that the faster
library offers: normaliser, white space marker, unigram scores or merges, and
byte fallback. Tasks encode whole batches on several threads.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from docfill.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNIGRAM, BPE = 1, 2                        # model types
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6  # piece types
UNKNOWN_TEXT = " ⁇ "                       # what an unknown piece is decoded to
PART_BYTES = 1_000_000                     # of text to encode at a time
REMEMBERED_BYTES = 4_000_000               # of words and their ids, before the rarer ones are forgotten


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protobuf message: number and raw value."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            octet = data[at]
            at += 1
            value |= (octet & 127) << shift
            shift += 7
            if octet < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """The parts of a SentencePiece model file that encoding depends on."""
    pieces: list[tuple[str, float, int]]   # text, score, type
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""                  # compiled normalisation rules
    add_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls([])
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
            elif field == 3:
                rules = dict(_fields(value))
                model.char_map = rules.get(2, b"")
                model.add_prefix = bool(rules.get(3, 1))
                model.squeeze_spaces = bool(rules.get(4, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Each way to join two pieces into a third, best third first."""
        joined = {p: (-score, i) for i, (p, score, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
        found = [(joined[p], joined[p[:k]][1], joined[p[k:]][1], p[:k], p[k:]) for p in joined
                 for k in range(1, len(p)) if p[:k] in joined and p[k:] in joined]
        return [pair[-2:] for pair in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.kind == UNIGRAM:
            built = Tokenizer(models.Unigram([p[:2] for p in self.pieces], unknown, self.byte_fallback))
        elif self.kind == BPE:
            built = Tokenizer(models.BPE({p: i for i, (p, _, _) in enumerate(self.pieces)}, self.merges(),
                                         unk_token=self.pieces[unknown][0], fuse_unk=True,
                                         byte_fallback=self.byte_fallback))
        else:
            raise ValueError(f"unsupported SentencePiece model type {self.kind}")
        steps = [normalizers.Precompiled(self.char_map)] if self.char_map else []
        if self.squeeze_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        built.encode_special_tokens = True
        return built

    def single_words(self) -> bool:
        """Whether no piece reaches from one word into the next."""
        return not any(SPACE in p.lstrip(SPACE) for p, _, _ in self.pieces)


class Codec:
    """Encodes and decodes texts exactly as the SentencePiece model ``data`` does."""

    def __init__(self, data: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.by_word = self.model.add_prefix and self.model.single_words()
        self.known: dict[str, bytes] = {}      # ids as 32-bit numbers
        self.known_bytes = 0
        self.older: dict[str, bytes] = {}      # words met before those, forgotten unless met again
        self.octets = pa.array([self._octets(*piece) for piece in self.model.pieces], pa.large_binary())
        self.marked = np.array([piece.startswith(SPACE) for piece, _, _ in self.model.pieces])
        self.silent = np.array([kind == CONTROL for _, _, kind in self.model.pieces])

    @staticmethod
    def _octets(piece: str, _score: float, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == CONTROL:
            return b""
        return UNKNOWN_TEXT.encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode()

    def encode_parts(self, texts: pa.Array) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """The column part by part: texts, a null one as an empty one, their
        piece ids in a row, and how many ids each text has."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PART_BYTES, "right")))
            part = [t or "" for t in texts[start:stop].to_pylist()]
            yield part, *self._encode(part)
            start = stop

    def encode(self, texts: pa.Array, check: bool = False) -> tuple[pa.ListArray, list[bool]]:
        """Piece ids of each text, none for a null text, and if asked whether
        each text decodes to itself."""
        flat, sizes, same = bytearray(), [np.zeros(1, np.int64)], []
        for part, ids, size in self.encode_parts(texts):
            flat += ids.data
            sizes.append(size)
            if check:
                same += [a == b for a, b in zip(self.decode(ids, size), part, strict=True)]
        offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        values = pa.Array.from_buffers(pa.int32(), len(flat) // 4, [None, pa.py_buffer(flat)])
        return pa.ListArray.from_arrays(offsets, values), same

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes each new word once, on all threads, and puts its ids wherever
        the word stands."""
        if self.model.char_map or self.model.squeeze_spaces:
            texts = [self.tokenizer.normalizer.normalize_str(t) for t in texts]
        if self.by_word:
            # a word owns the spaces before it: all but the last space of a run are written as markers
            texts = [re.sub("(?<= ) |^ ", SPACE, t) if "  " in t or t.startswith(" ") else t for t in texts]
            words = pc.split_pattern(pa.array([t or None for t in texts], pa.large_string()), " ")
        else:
            words = pa.array([[t] if t else None for t in texts], pa.large_list(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        missing = [w for w in distinct if w not in self.known]
        self._remember({w: self.older[w] for w in missing if w in self.older})
        self._learn([w for w in missing if w not in self.older])
        ids = [self.known[w] for w in distinct]
        if self.known_bytes > REMEMBERED_BYTES:
            self.older, self.known, self.known_bytes = self.known, {}, 0
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        word = coded.indices.to_numpy()
        size = lengths[word]
        ends = np.cumsum(size)
        places = np.repeat((np.cumsum(lengths) - lengths)[word] - ends + size, size) + np.arange(size.sum())
        last = np.append(0, np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy()))
        return flat[places], np.diff(np.append(0, ends)[last])

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, each compared with the original library's."""
        prefix = SPACE if self.model.add_prefix else ""
        for start in range(0, len(words), 5000):
            part = words[start:start + 5000]
            found = self.tokenizer.encode_batch_fast([prefix + w for w in part], add_special_tokens=False)
            ids = [e.ids for e in found]
            # an empty word, a space at the end, is only in a text a space
            wanted = [i if w else e for w, e, i in zip(part, ids, self.original.encode(part, num_threads=1), strict=True)]
            if ids != wanted:
                word, ours, theirs = next(x for x in zip(part, ids, wanted, strict=True) if x[1] != x[2])
                raise ValueError(f"{word!r} is encoded as {ours}, but SentencePiece gives {theirs}")
            self._remember({w: np.array(i, np.int32).tobytes() for w, i in zip(part, ids, strict=True)})

    def _remember(self, words: dict[str, bytes]) -> None:
        self.known.update(words)
        self.known_bytes += sum(len(w) + len(ids) for w, ids in words.items())

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> Iterator[str]:
        """The texts of piece ids in a row, ``sizes`` of them each. Each byte
        that belongs to no character becomes U+FFFD."""
        pieces = self.octets.take(pa.array(ids))
        at = np.frombuffer(pieces.buffers()[1], np.int64)
        data = memoryview(pieces.buffers()[2] or b"")
        controls = self.silent[ids].any()
        starts = np.cumsum(sizes) - sizes
        for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
            if controls and self.silent[ids[start:start + size]].any():
                yield self.original.decode(ids[start:start + size].tolist())
                continue
            text = str(data[at[start]:at[start + size]], "utf-8", "each byte")
            yield text[1:] if self.model.add_prefix and size and self.marked[ids[start]] else text


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("each byte", _each_byte)


@lru_cache(maxsize=2)
def _codec(data: bytes) -> Codec:
    return Codec(data)


def _model(model_file: str | None) -> bytes:
    return Path(model_file or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def with_piece_ids(docs: DataFrame, model_file: str | None = None, text: str = "text",
                   name: str = "piece_ids") -> DataFrame:
    """Add the SentencePiece ids of ``text``, an empty array for null and empty
    texts. ``model_file`` is read once, on the driver, and sent to the tasks;
    by default it is the model in the folder that ``TOKENIZER_DIR`` names."""
    sent = docs.sparkSession.sparkContext.broadcast(_model(model_file))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _codec(sent.value).encode(texts)[0]

    return docs.withColumn(name, encoded(docs[text]))


def with_decoded(docs: DataFrame, model_file: str | None = None, ids: str = "piece_ids",
                 name: str = "decoded") -> DataFrame:
    """Add the text that SentencePiece ids stand for; null for null ids."""
    sent = docs.sparkSession.sparkContext.broadcast(_model(model_file))

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
        texts = _codec(sent.value).decode(arrays.flatten().to_numpy(), sizes)
        return pa.array([t if there else None for t, there in zip(texts, arrays.is_valid().to_pylist(), strict=True)],
                        pa.string())

    return docs.withColumn(name, decoded(docs[ids]))


def with_checked_piece_ids(docs: DataFrame, model_file: str | None = None, text: str = "text",
                           name: str = "pieces") -> DataFrame:
    """Add a struct of ``ids``, as :func:`with_piece_ids` gives them, and
    ``same_text``, whether they decode to exactly the text. Both come from one
    pass, as asking for them apart would encode twice."""
    sent = docs.sparkSession.sparkContext.broadcast(_model(model_file))

    @F.arrow_udf("ids array<int>, same_text boolean")
    def checked(texts: pa.Array) -> pa.Array:
        ids, same = _codec(sent.value).encode(texts, check=True)
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "same_text"])

    return docs.withColumn(name, checked(docs[text]))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every stored document, and whether they decode to its text."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return with_checked_piece_ids(docs).select(
        "doc_id", F.size("pieces.ids").alias("n_pieces"), F.col("pieces.ids").alias("piece_ids"), "pieces.same_text")
