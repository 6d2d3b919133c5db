"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

All pieces of a vocabulary go into one automaton.  A text is read once; at each position
the automaton's output links give every piece that ends there, and each is tried as the
last step of the best path so far (Viterbi).  Characters without a piece are written as
byte pieces, so that decoding gives back exactly the text that was encoded.

No piece crosses from one word into the next, so words are encoded one by one and
the result of each distinct word is reused within a task.

A null text has null pieces and an empty one has none.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct words whose pieces a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 300_000
_SPACE = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces with spaces as spaces, their ids and log-probabilities, and the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    size: int

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a ``.model`` file that has byte pieces.

        BPE vocabularies store the rank of each merge as its score.  The rank is turned
        into a log-probability by Zipf's law, as a sum of ranks would shun long pieces.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = [i for i in range(len(model)) if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte pieces")
        plain = [i for i in range(len(model)) if i not in special and not model.is_byte(i)]
        ids = {model.id_to_piece(i).replace(_SPACE, " "): i for i in plain}
        ranked = all(model.get_score(i).is_integer() for i in plain)
        scores = {model.id_to_piece(i).replace(_SPACE, " "):
                  -math.log(2 - model.get_score(i)) if ranked else model.get_score(i) for i in plain}
        return cls(ids, scores, byte_ids, len(model))

    def encode(self, text: Column) -> Column:
        """Piece ids of ``text``."""
        return F.arrow_udf(self._encode, "array<int>")(text)

    def decode(self, pieces: Column) -> Column:
        """The text that ``encode`` made ``pieces`` from."""
        return F.arrow_udf(self._decode, "string")(pieces)

    def _encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(self)
        for texts in batches:
            found = [encoder.text(t) for t in texts.to_pylist()]
            offsets = np.zeros(len(found) + 1, dtype=np.int32)
            np.cumsum([0 if f is None else len(f) for f in found], out=offsets[1:])
            values = np.concatenate([f for f in found if f is not None] or [np.zeros(0, np.int32)])
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()),
                                           mask=pa.array([f is None for f in found]))

    def _decode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = [b""] * self.size
        for text, i in self.ids.items():
            piece[i] = text.encode()
        for byte, i in enumerate(self.byte_ids):
            piece[i] = bytes([byte])
        for lists in batches:
            yield pa.array([None if ids is None else b"".join(map(piece.__getitem__, ids))[1:].decode()
                            for ids in (x.values.to_numpy().tolist() if x.is_valid else None for x in lists)],
                           pa.string())


class _Encoder(dict):
    """Pieces by word; words that are not known yet are encoded when asked for.

    Pieces with a character that has no piece of its own are left out, so a character
    is either covered alone or never, and only the latter become bytes.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.covered = {piece for piece in vocabulary.ids if len(piece) == 1}
        self.lengths = [0] * vocabulary.size
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            if self.covered.issuperset(piece):
                self.lengths[i] = len(piece)
                self.automaton.add_word(piece, (len(piece), i, vocabulary.scores[piece]))
        self.automaton.make_automaton()
        self.byte_ids = vocabulary.byte_ids
        joined = any(re.search(r"[^ ] |\n.|.\n", piece) for piece in vocabulary.ids)
        self.words = re.compile(r"(?s:.+)" if joined else r" *[^ \n]+| +|\n").findall

    def text(self, text: str | None) -> np.ndarray | None:
        if text is None:
            return None
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words: Iterable[str] = self.words(" " + text) if text else []
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int32)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if self.covered.issuperset(word):
            found = self._best_path(word)
        else:
            found = []
            for known, run in groupby(word, self.covered.__contains__):
                run = "".join(run)
                found += self._best_path(run) if known else [self.byte_ids[b] for b in run.encode()]
        self[word] = found = tuple(found)
        return found

    def _best_path(self, word: str) -> list[int]:
        best = [-math.inf] * len(word) + [0.0]  # best[-1] is the score before the first character
        last_piece = [0] * len(word)
        for end, (length, i, score) in self.automaton.iter(word):
            score += best[end - length]
            if score > best[end]:
                best[end] = score
                last_piece[end] = i
        end, pieces = len(word) - 1, []
        while end >= 0:
            i = last_piece[end]
            pieces.append(i)
            end -= self.lengths[i]
        pieces.reverse()
        return pieces


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Pieces of every whole document, and whether decoding them gives the text back.

    ``model_path`` defaults to the 32k piece model in the folder TOKENIZER_DIR names.
    One row per document: doc_id, pieces, n_pieces, restored (null for a null text).
    """
    vocabulary = PieceVocabulary.load(model_path or default_model())
    return spark.read.parquet(f"{tables_dir}/documents.parquet") \
        .select("doc_id", "text", vocabulary.encode(F.col("text")).alias("pieces")) \
        .select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                (vocabulary.decode(F.col("pieces")) == F.col("text")).alias("restored"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
