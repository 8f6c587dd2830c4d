"""Encode text to SentencePiece ids and back with the tokenizers library.

A SentencePiece model file is read as what it is, a protocol buffer, and rebuilt from its parts: the
normaliser (compiled character map, removal of extra spaces), the ``▁`` that stands for a space and
opens a text, the pieces with unigram scores or byte-pair merges, and bytes for unknown characters.
Whole texts are encoded in batches on several threads; a task holds no more than one batch. Each task
first checks that both libraries give the same ids, on probe texts and on the first texts of its own input.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, models, normalizers

from cellvet.udf import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
BAD_BYTES = "replace-each-byte"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2
#: Texts that go through every part of a model: spaces, scripts, unknown characters, its own marks.
PROBES = ("", " ", "a", "Hello world", "  two  spaces ", "tab\tand\nlines\n", "naïve café", "日本語 текст", "🙂 \x00", "<s> ▁x")
#: Texts of each task whose ids are compared with the original library's.
CHECKED = 20
#: Bytes of text that are encoded at once.
CHUNK = 1 << 18


def bpe_merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All ways to join two pieces to a third, best piece first."""
    merges = []
    for piece in sorted(scores, key=scores.get, reverse=True):
        cuts = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
        merges += [(a, b) for a, b in cuts if a in scores and b in scores]
    return merges


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec, self.norm = proto.trainer_spec, proto.normalizer_spec
        if any(p.type == USER_DEFINED for p in proto.pieces) or spec.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined pieces or spaces at word ends are not supported")
        unk = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        normal = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        if spec.model_type == UNIGRAM:
            backend = models.Unigram([(p.piece, p.score) for p in proto.pieces], unk, spec.byte_fallback)
        elif spec.model_type == BPE:
            ids, unk_piece = {p.piece: i for i, p in enumerate(proto.pieces)}, proto.pieces[unk].piece
            backend = models.BPE(
                ids, bpe_merges(normal), unk_token=unk_piece, fuse_unk=True, byte_fallback=spec.byte_fallback
            )
        else:
            raise ValueError("only unigram and byte-pair models are supported")
        self.tokenizer = Tokenizer(backend)
        codecs.register_error(BAD_BYTES, lambda error: ("\uFFFD", error.start + 1))
        charsmap = self.norm.precompiled_charsmap
        self.charsmap = normalizers.Precompiled(charsmap) if charsmap else None
        self.bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
            else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
            else spec.unk_surface.encode() if p.type == UNKNOWN else b""
            for p in proto.pieces
        ]

    def normalise(self, text: str) -> str:
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.norm.remove_extra_whitespaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        if text and self.norm.add_dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        found = self.tokenizer.encode_batch_fast([self.normalise(t) for t in texts], add_special_tokens=False)
        ids = [np.array(e.ids, np.int32) for e in found]
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids; each byte that is no UTF-8 becomes U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", BAD_BYTES)
        return text[1:] if self.norm.add_dummy_prefix and text[:1] == " " else text

    def check_parity(self, model: bytes, texts: Sequence[str]) -> None:
        """Stop unless ids and texts are those of the original library."""
        original = SentencePieceProcessor(model_proto=model)
        want = original.encode(texts, num_threads=1)
        ids, sizes = self.encode(texts)
        for text, old, new in zip(texts, want, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
            if old != new.tolist() or original.decode(old) != self.decode(old):
                raise ValueError(f"the rebuilt tokenizer differs from its model on {text[:80]!r}")


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``CHUNK`` bytes of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CHUNK, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode_texts(
    docs: DataFrame, model: bytes, text: str = "text", into: str = "token_ids", lossless: str | None = None
) -> DataFrame:
    """``docs`` with the ids of each text as an array of int (null for null, empty for empty).

    ``lossless`` names a further column that tells whether decoding the ids gives the text back (true
    for null). Columns with these names are replaced. Whole texts are encoded, however long.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one model file of a few MB
    new = [T.StructField(into, T.ArrayType(T.IntegerType()))]
    new += [T.StructField(lossless, T.BooleanType())] if lossless else []
    kept = [f for f in docs.schema if f.name.lower() not in {n.name.lower() for n in new}]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        unchecked = True
        for part in (part for batch in batches for part in slices(batch, text)):
            texts = part[text].fill_null("").to_pylist()
            if unchecked:
                codec.check_parity(shared.value, [*PROBES, *texts[:CHECKED]])
                unchecked = False
            ids, sizes = codec.encode(texts)
            missing = np.append(part[text].is_null().to_numpy(False), False)
            offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32(), mask=missing)
            columns = [part[f.name] for f in kept] + [pa.ListArray.from_arrays(offsets, pa.array(ids))]
            if lossless:
                own = np.split(ids, np.cumsum(sizes)[:-1])
                columns.append(pa.array([codec.decode(i.tolist()) == t for i, t in zip(own, texts, strict=True)]))
            yield pa.record_batch(columns, [f.name for f in [*kept, *new]])
        pa.default_memory_pool().release_unused()  # the worker lives on, idle, beside later stages

    return docs.mapInArrow(encode, T.StructType([*kept, *new]))


def decode_ids(docs: DataFrame, model: bytes, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """``docs`` with the text of each array of ids (null for null). A column called ``into`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(shared.value)
        for batch in batches:
            rows = (row.values.to_numpy().tolist() if row.is_valid else None for row in batch)
            yield pa.array([None if row is None else codec.decode(row) for row in rows], pa.string())

    return docs.withColumn(into, decode(F.col(f"`{ids}`")))
