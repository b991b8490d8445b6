"""SentencePiece encoding and decoding by a search over pairs of neighbouring pieces.

Spaces become ``▁``, and each word is split into pieces, with byte fallback.  A pair of
neighbours is allowed only if merging its joined text yields that pair again; the one path
that all pairs allow is the model's segmentation, and a depth-first search finds it.  Pieces never hold a space after another
character, so words are encoded once each and kept in a cache.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.text import KEPT, map_texts
from strata.llm.token_files import id_lists
from strata.llm.words import WordCache

SPACE = "▁"
#: Score of parts that do not merge.
NEVER = float("-inf")
#: Pairs of neighbouring pieces whose verdict is kept in memory.
KNOWN_PAIRS = 1 << 17
#: Characters by which arcs are looked up, and the lengths to try where no piece starts with them.
START = 5
SHORT = tuple(range(START - 1, 0, -1))


class PieceTransducer:
    """Pieces of a SentencePiece BPE model as arcs from their text to their id."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.trainer_spec.model_type != 2 or spec.normalizer_spec.precompiled_charsmap:
            raise ValueError("only BPE models with the identity normaliser are supported")
        kinds = {"normal": 1, "byte": 6}
        self.score = {p.piece: p.score for p in spec.pieces if p.type == kinds["normal"]}
        self.id = {p.piece: i for i, p in enumerate(spec.pieces)}
        self.bytes = [self.id[p.piece] for p in spec.pieces if p.type == kinds["byte"]]
        self.text = [(bytes([int(p.piece[3:5], 16)]) if p.type == kinds["byte"] else
                      p.piece.replace(SPACE, " ").encode() if p.type == kinds["normal"] else b"")
                     for p in spec.pieces]
        #: The id of each piece as little-endian 32-bit bytes.
        self.coded = {piece: self.id[piece].to_bytes(4, "little") for piece in self.score}
        sizes: dict[str, set[int]] = {}
        for piece in self.score:
            if len(piece) >= START:
                sizes.setdefault(piece[:START], {1}).add(len(piece))
        for start, found in sizes.items():
            found.update(size for size in range(2, START) if start[:size] in self.score)
        #: Lengths that an arc may have, long before short, by the characters it starts with.
        self.sizes = {start: sorted(found, reverse=True) for start, found in sizes.items()}
        self.allowed = lru_cache(KNOWN_PAIRS)(self._pair)
        self.steps: dict[str, tuple | None] = {}

    def _steps(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds ``piece``: the score of each merge, and the first and last part
        before each one and at the end.  None if merging never yields it in one part."""
        if piece not in self.steps:
            parts, scores, first, last = list(piece), [], [piece[0]], [piece[-1]]
            while len(parts) > 1:
                options = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                if (best := max(options)) == NEVER:
                    break
                at = options.index(best)  # the leftmost of equals
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                scores.append(best)
                first.append(parts[0])
                last.append(parts[-1])
            found = ([*scores, NEVER], first, last) if len(parts) == 1 else None
            if len(piece) == 1 and piece not in self.score:
                return found  # any character may come; only the model's pieces are kept
            self.steps[piece] = found
        return self.steps[piece]

    def _pair(self, left: str, right: str) -> bool:
        """Whether the pair machine has an arc from ``left`` to ``right``: merging both side
        by side, best score first, never joins parts across their border."""
        after = self._steps(right)
        if not left or after is None:
            return after is not None
        (scores, _, ends), (others, starts, _) = self._steps(left), after
        a = b = 0
        while True:
            across = self.score.get(ends[a] + starts[b], NEVER)
            if scores[a] >= others[b]:
                if across > scores[a]:
                    return False
                if scores[a] == NEVER:
                    return True
                a += 1
            elif across >= others[b]:
                return False
            else:
                b += 1

    def shortest_path(self, word: str) -> list[str]:
        """Pieces and single characters on the one path that all pairs allow.

        The pairs leave one path to each position and one to the end, so the search
        goes depth first, long arcs before short ones, and stops at the end."""
        score, sizes, allowed = self.score, self.sizes, self.allowed
        path, left, at, end = [""], "", 0, len(word)
        longest = end  # of the arcs still to be tried from here
        while at < end:
            for size in sizes.get(word[at : at + START], SHORT):
                if size <= longest:
                    arc = word[at : at + size]
                    if (size == 1 or arc in score) and allowed(left, arc):
                        path.append(arc)
                        left = arc
                        at += size
                        longest = end - at
                        break
            else:
                path.pop()
                at -= len(left)
                longest = len(left) - 1
                left = path[-1]
        return path[1:]

    def encode_word(self, word: str) -> bytes:
        """Ids as little-endian 32-bit bytes; characters outside the model become byte pieces."""
        path = self.shortest_path(word)
        try:
            return b"".join([self.coded[arc] for arc in path])
        except KeyError:
            return b"".join([self.coded.get(arc) or b"".join(self.bytes[b].to_bytes(4, "little") for b in arc.encode())
                             for arc in path])

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, without the space put before it."""
        raw = b"".join(map(self.text.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _codec(model: bytes):
    """The transducer, and a function from texts to ids as bytes."""
    pieces = PieceTransducer(model)

    def normalised(word: str) -> str:
        return word.replace(" ", SPACE)

    cache = WordCache(lambda words: [pieces.encode_word(SPACE + normalised(w)) for w in words])

    def encode(texts: list[str]) -> list[bytes]:
        return cache.encode_texts(texts, lambda w: pieces.encode_word(SPACE + normalised(w)))

    return pieces, encode


KEPT.append(_codec)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids`` and ``round_trip`` of every document's whole text.

    ``round_trip`` tells whether the ids decode to the text again, which fails only where a
    text itself holds the character that stands for spaces.  Null and empty texts have no ids."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        pieces, encode_texts = _codec(model.value)
        encoded = [ids if text else b"" for text, ids in zip(texts, encode_texts(texts))]
        same = [pieces.decode(np.frombuffer(ids, "<u4")) == text
                for text, ids in zip(texts, encoded)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()),
             pa.array([len(ids) // 4 for ids in encoded], pa.int32()), id_lists(encoded),
             pa.array(same, pa.bool_())], ["doc_id", "n_pieces", "ids", "round_trip"])

    return map_texts(docs.select("doc_id", "text"), run,
                     "doc_id long, n_pieces int, ids array<int>, round_trip boolean", keeps=_codec)


def run_piece_encoding(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents and check that they decode to their texts."""
    return encode(spark.read.parquet(f"{source_dir}/documents.parquet"),
                  model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
