"""Subword encoding by the best-scoring pieces of a SentencePiece vocabulary, for texts of any length.

The best segmentation is a longest path, and longest paths over consecutive
stretches combine like matrix products in which sums take the place of
products and maxima that of sums. Texts are cut into chunks. For a long text
each chunk yields a matrix: the best score from every offset at which a
piece may cross into it to every offset at which one may cross out. Combining
the matrices gives the offsets that the best segmentation uses; each chunk is
then traced back between its own two offsets, independently of the others.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN_PIECE, CONTROL, UNUSED, BYTE = 1, 2, 3, 5, 6
#: Settings of a model file: search for the best sum of scores, with bytes for what no piece fits, and leave texts as they are.
BEST_SCORES = b"\x12\x05\x18\x01\x98\x02\x01" + b"\x1a\x12\x0a\x08identity\x12\x00\x18\x00\x20\x00\x28\x00"
#: Characters of a chunk.
CHUNK = 32_768
#: Words whose best pieces are remembered by a task.
REMEMBERED = 50_000
#: Chunks encoded at once, which bounds the strings and ids that a task holds besides its input.
AT_ONCE = 256
#: Below every piece, so that bytes are used only where no piece fits.
UNKNOWN = 10.0
#: Least score of a piece. Some vocabularies give pieces of last resort far less, at which the library's sums are too coarse to tell paths apart.
LOWEST = -1e6


def _piece(name: str, score: float, kind: int) -> bytes:
    """A piece as a model file has it."""

    def sized(tag: bytes, data: bytes) -> bytes:
        return tag + bytes([len(data) & 127 | 128, len(data) >> 7]) + data

    return sized(b"\x0a", sized(b"\x0a", name.encode()) + b"\x15" + struct.pack("<f", score) + b"\x18" + bytes([kind]))


class Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece model, small enough to travel with each task."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        given = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(given.get_piece_size())
        names, scores = [given.id_to_piece(i) for i in ids], np.array([max(given.get_score(i), LOWEST) for i in ids])
        other = ((given.is_unknown, UNKNOWN_PIECE), (given.is_control, CONTROL), (given.is_unused, UNUSED), (given.is_byte, BYTE))
        kinds = [next((kind for test, kind in other if test(i)), NORMAL) for i in ids]
        self.pieces = {names[i]: (i, float(scores[i])) for i in ids if kinds[i] == NORMAL}
        self.byte_ids = [given.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(given.is_byte, self.byte_ids)):
            raise ValueError("the vocabulary has no byte pieces")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("the vocabulary has pieces that go on into the next word")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=b"".join(map(_piece, names, scores, kinds)) + BEST_SCORES)
        self.longest = max(map(len, self.pieces), default=1)
        self.beginnings = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        self.unknown = min((s for _, s in self.pieces.values()), default=0.0) - UNKNOWN
        self.scores = np.where(np.array(kinds) == NORMAL, scores, 0.0)
        # A character in bytes counts once, at its first byte.
        self.scores[[i for b, i in enumerate(self.byte_ids) if b >> 6 != 2]] = self.unknown
        self.words: dict[str, bytes] = {}

    def __reduce__(self):
        return _loaded, (self.model,)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            return cls(file.read())

    def edges(self, text: str, start: int) -> Iterator[tuple[int, float]]:
        """(end, score) of the pieces at a position, or of its character in bytes."""
        single = False
        for end in range(start + 1, min(len(text), start + self.longest) + 1):
            part = text[start:end]
            if part not in self.beginnings:
                break
            if (found := self.pieces.get(part)) is not None:
                single |= end == start + 1
                yield end, found[1]
        if not single:
            yield start + 1, self.unknown

    def encode(self, text: str) -> np.ndarray:
        """Ids of the best segmentation of a stretch of text in which spaces are already marked.

        No piece goes on from a word into the next space, so words are encoded one by one.
        """
        words = WORD.findall(text)
        if len(self.words) > REMEMBERED:
            self.words = {}
        new = [w for w in set(words) if w not in self.words]
        for word, ids in zip(new, self.library.encode(new, num_threads=1)):
            self.words[word] = array("i", ids).tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    @cached_property
    def spellings(self) -> dict[int, bytes]:
        """What each id stands for, in UTF-8."""
        return {i: p.encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def decode(self, ids: Iterable[int]) -> bytes:
        """The text of ids in UTF-8, with plain spaces."""
        return b"".join(map(self.spellings.__getitem__, ids)).replace(SPACE.encode(), b" ")

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best scores from offset i after the chunk's start to offset j after its end, at `size`; text goes on beyond it."""
        width = self.longest
        at = np.full((size + width, width), -np.inf)
        at[np.arange(min(width, len(at))), np.arange(min(width, len(at)))] = 0.0
        # Every path passes the start of each word that no piece from before the chunk can reach.
        passed = [m.end() - 1 for m in re.finditer(f"[^{SPACE}]{SPACE}", text) if width < m.end() <= size + 1]
        start = 0
        while start < size:
            if passed and start == passed[0] < passed[-1]:
                at[passed[-1]] = at[start] + self.scores[self.encode(text[start:passed[-1]])].sum()
                start = passed[-1]
                continue
            for end, score in self.edges(text, start):
                if end < len(at):
                    at[end] = np.maximum(at[end], at[start] + score)
            start += 1
        return at[size:size + width].T


@lru_cache(1)
def _loaded(model: bytes) -> Vocabulary:
    """The tasks of a Python process share one vocabulary."""
    return Vocabulary(model)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best scores through two neighbouring stretches; associative."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """The offset at each boundary of the best path that starts at 0 and ends right at the end."""
    width = len(matrices[0])
    after = [np.where(np.arange(width) == 0, 0.0, -np.inf)[:, None]]
    for m in reversed(matrices):
        after.append(combine(m, after[-1]))
    after.reverse()
    offsets = [0]
    for m, rest in zip(matrices, after[1:]):
        offsets.append(int(np.argmax(m[offsets[-1]] + rest[:, 0])))
    return offsets


def encode(docs: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, chunk, ids, restored) for every chunk of every text of `docs` (doc_id, text).

    A text's ids are those of its chunks in order. Each chunk is decoded again;
    restored says whether that gave the same text, which fails only where a
    text holds the vocabulary's own sign for a space. Null and empty texts give
    one chunk without ids. A doc_id may be null or repeated; each row gives chunks of its own. A text starts with an implied space, as the
    format has it; among equally good segmentations any may be chosen.
    """
    width = vocabulary.longest
    if chunk <= width:
        raise ValueError("chunks must be longer than pieces")
    text = F.coalesce("text", F.lit(""))
    spaced = F.when(text == "", "").otherwise(F.concat(F.lit(" "), text))
    sized = docs.select("doc_id", spaced.alias("text")).withColumns({"size": F.length("text"), "row_key": F.monotonically_increasing_id()})
    numbers = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / chunk).cast("int") - 1, F.lit(0)))
    cut = sized.select("row_key", "doc_id", "size", "text", F.explode(numbers).alias("chunk")).select(
        "row_key", "doc_id", "chunk", (F.col("size") > chunk).alias("long"), F.least(F.lit(chunk), F.col("size") - F.col("chunk") * chunk).alias("size"),
        # One piece more than the chunk, since the last may cross its end.
        F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + width)).alias("text"),
    )

    @F.pandas_udf("array<double>")
    def matrices(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([vocabulary.matrix(t.replace(" ", SPACE), n).ravel() for t, n in zip(texts, sizes)], dtype=object)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(k, AT_ONCE)
                texts, starts, ends = (part.column(name).to_pylist() for name in ("text", "enter", "end"))
                found = [vocabulary.encode(t[a:b].replace(" ", SPACE)) for t, a, b in zip(texts, starts, ends)]
                bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found)))
                restored = pa.array([vocabulary.decode(i.tolist()) == t[a:b].encode() for i, t, a, b in zip(found, texts, starts, ends)], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("chunk"), ids, restored], ["doc_id", "chunk", "ids", "restored"])

    def traced(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        offsets = crossings([np.asarray(m, float).reshape(width, width) for m in rows.matrix])
        return pd.DataFrame({"row_key": rows.row_key, "chunk": rows.chunk, "enter": offsets[:-1], "leave": offsets[1:]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = cut.where("not long").select("doc_id", "chunk", "text", F.lit(0).alias("enter"), F.col("size").cast("int").alias("end"))
    parts = stored(cut.where("long"))
    scored = parts.select("row_key", "chunk", matrices("text", "size").alias("matrix"))
    # A text is at most 2 GB, so its matrices take some hundred megabytes at most.
    found = scored.groupBy("row_key").applyInPandas(traced, "row_key long, chunk int, enter int, leave int")
    joined = parts.join(found, ["row_key", "chunk"]).select("doc_id", "chunk", "text", "enter", (F.col("size") + F.col("leave")).cast("int").alias("end"))
    return short.union(joined).mapInArrow(encoded, f"doc_id {id_type}, chunk int, ids array<int>, restored boolean")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, chunk, text): the text of each chunk's ids, without the implied space at the start of a text."""

    @F.pandas_udf("string")
    def of(ids: pd.Series, chunks: pd.Series) -> pd.Series:
        return pd.Series([vocabulary.decode(i).decode("utf-8", "replace")[int(c == 0):] for i, c in zip(ids, chunks)], dtype=object)

    return encoded.select("doc_id", "chunk", of("ids", "chunk").alias("text"))
