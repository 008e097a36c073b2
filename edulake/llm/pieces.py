"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

For every prefix of a phrase the table holds the last token of its encoding,
which is unique: of the tokens that end there, the one that is compatible with
the last token of the prefix before it.  Two tokens are compatible if merging
their joined text gives these two again.  The ids follow from the end of the
table backwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from edulake.llm.common import documents, kept_by_worker, rows_by_size
from edulake.llm.tokens import tokenizer_file

SPACE = "▁"
# Phrases and token pairs that a worker remembers before it starts afresh, and the longest phrase worth it.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64


class PieceCodec:
    """The encoder and decoder of one vocabulary file: byte fallback, a space before the text, no other changes to it."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.end = model.eos_id()
        self.content = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.content[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.content[i] = bytes([value])
        self.content[model.unk_id()] = " ⁇ ".encode()

        self.phrases = self._phrase_pattern()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()

    def _phrase_pattern(self) -> re.Pattern:
        """Cut a text where no piece reaches across: around unknown characters, before spaces and after words, if possible."""
        known = {c for piece in self.ids for c in piece} - {SPACE}
        letters = re.escape("".join(sorted(c for c in known if c.isalpha())))
        others = re.escape("".join(sorted(c for c in known if not c.isalpha())))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            phrase = f"[{SPACE}{letters}{others}]+"
        elif any(a.isalpha() and not b.isalpha() for piece in self.ids for a, b in zip(piece, piece[1:])):
            phrase = f"{SPACE}*+[{letters}{others}]+|{SPACE}+"
        else:
            phrase = f"{SPACE}*+[{others}]*+[{letters}]+|{SPACE}*+[{others}]+|{SPACE}+"
        return re.compile(f"{phrase}|.", re.DOTALL)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by plain merging: always the best-scored pair, the first of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _compatible(self, a: str, b: str) -> bool:
        found = self.pairs.get((a, b))
        if found is None:
            found = self.pairs[a, b] = self.merged(a + b) == [a, b]
        return found

    def _phrase(self, text: str) -> bytes:
        """The ids of one phrase as native 32-bit integers."""
        if len(text) == 1 and text not in self.ids:
            return array("i", [self.byte_ids[b] for b in text.encode()]).tobytes()
        last: list[str] = [""] * len(text)
        for stop, piece in self.matches.iter(text):
            if last[stop]:
                continue  # the last token of a prefix is unique
            start = stop + 1 - len(piece)
            if not start or (last[start - 1] and self._compatible(last[start - 1], piece)):
                last[stop] = piece
        ids, place = [], len(text)
        while place:
            ids.append(self.ids[last[place - 1]])
            place -= len(last[place - 1])
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, with the end id, as native 32-bit integers."""
        parts = []
        for phrase in self.phrases.findall(SPACE + text.replace(" ", SPACE)) if text else []:
            ids = self.known.get(phrase)
            if ids is None:
                ids = self._phrase(phrase)
                if len(phrase) <= LONGEST_REMEMBERED:
                    self.known[phrase] = ids
            parts.append(ids)
        if len(self.known) > REMEMBERED:
            self.known = {}
        if len(self.pairs) > REMEMBERED:
            self.pairs = {}
        return b"".join(parts) + np.int32(self.end).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of a document's ids, without the space that encoding put before it."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@kept_by_worker(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec per worker process and vocabulary."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) per document; the ids end with the end id.

    A null or empty text has the end id only.  Repeated rows and null doc_ids
    are kept, other columns are ignored, and a text is encoded whole.
    """
    def encode(batches: Iterator) -> Iterator:
        codec = piece_codec(vocabulary)
        for rows in rows_by_size(batches, 1 << 20):
            raw = [codec.encode(text) for _, text in rows]
            stops = np.cumsum([0, *(len(r) // 4 for r in raw)])
            ids = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(raw), np.int32)))
            yield pa.record_batch([pa.array([doc_id for doc_id, _ in rows], pa.int64()), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decoded_texts(codec: PieceCodec, ids: pa.ListArray) -> list[str]:
    """The texts of a batch of documents, whose ids become Python numbers one document at a time."""
    return [codec.decode(own.as_py() or []) for own in ids]


def decode_pieces(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, text): encoded documents with their decoded text; null ids give an empty one."""
    def decode(batches: Iterator) -> Iterator:
        codec = piece_codec(vocabulary)
        for batch in batches:
            texts = pa.array(decoded_texts(codec, batch["ids"]), pa.string())
            yield pa.record_batch([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode all documents; returns the number of ids and digests of the ids and the decoded text."""
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    found = decode_pieces(encode_pieces(documents(spark, input_dir), vocabulary), vocabulary)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
