"""SentencePiece BPE encoding by backtracking, and decoding.

A BPE encoding is the one sequence of pieces in which every two neighbours are
compatible: merging their joined text again by the merge order gives back the
same two pieces. So instead of merging a text from its characters, the encoder
takes the longest piece at each position (found with an Aho-Corasick automaton),
checks it against the piece before it, and on a conflict tries the next shorter
piece or steps back. Positions from which no valid continuation exists are set in a
bitfield and not tried again.

No piece holds a space mark after another character, so a text is encoded word
by word, and frequent words only once. Words are cut again behind letters, where no piece goes on with punctuation.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import list_array, per_worker, read_table, text_slices, tokenizer_path

SPACE = "▁"
CACHED_WORDS = 300_000
CACHED_PAIRS = 500_000
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
MODEL_FILE = "piece_bpe_32k.model"


class Fitting(dict):
    """For one piece, the longest start of each other piece that can follow it, '' if there is none."""

    def __init__(self, encoder: PieceEncoder, left: str):
        super().__init__({"": ""})
        self.encoder, self.left = encoder, left

    def __missing__(self, piece: str) -> str:
        # Two pieces are compatible if merging their text again gives the same two.
        fits = not self.left or self.encoder.merge(self.left + piece) == [self.left, piece]
        self.encoder.after.pairs += 1
        self[piece] = found = piece if fits else self[self.encoder.shorter[piece]]
        return found


class Followers(dict):
    """A :class:`Fitting` for each piece met so far."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder, self.pairs = encoder, 0

    def __missing__(self, left: str) -> Fitting:
        self[left] = found = Fitting(self.encoder, left)
        return found


class PieceEncoder:
    """Encodes as the sentencepiece library does with a BPE model that leaves texts as they are."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self.bytes = {}
        for i, piece in enumerate(self.pieces):
            if library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self.scores[piece], self.ids[piece] = library.get_score(i), i
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        # Letters, and whatever else some piece has behind one, stay together.
        behind = {b for p in self.ids for a, b in zip(p, p[1:], strict=False) if a.isalpha() and not b.isalpha() and b != SPACE}
        inner = "(?:" + "|".join([r"[^\W\d_]", *map(re.escape, sorted(behind))]) + ")" if behind else r"[^\W\d_]"
        self.parts = re.compile(f"{SPACE}+(?:(?!{inner})[^{SPACE}])*{inner}*|(?:(?!{inner})[^{SPACE}])+{inner}*|{inner}+")
        self.foreign = re.compile("[^" + re.escape("".join(p for p in self.ids if len(p) == 1)) + "]")
        self.automaton.make_automaton()
        # The next shorter piece with the same start, '' if there is none.
        self.shorter = {p: next((p[:i] for i in range(len(p) - 1, 0, -1) if p[:i] in self.ids), "") for p in self.ids}
        self.after = Followers(self)
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scored neighbours, the leftmost of equals, until none is a piece."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def longest_at(self, text: str) -> list[str]:
        """The longest piece that starts at each position."""
        found = [""] * len(text)
        for end, (before, piece) in self.automaton.iter(text):
            found[end - before] = piece  # matches come by their ends, so the last one from a start is the longest
        return found

    def backtrack(self, text: str) -> list[str]:
        """The encoding of a text whose characters are all pieces.

        Where the longest matches in a row are compatible, they are it already.
        """
        longest = [piece for _, (_, piece) in self.automaton.iter_long(text)]
        after, shorter = self.after, self.shorter
        for i, (left, right) in enumerate(zip(longest, longest[1:], strict=False), 1):
            if after[left][right] != right:
                break
        else:
            return longest
        found = self.longest_at(text)
        failed = 0  # bit i: no valid encoding goes on from position i
        path = ["", *longest[:i]]
        at = sum(map(len, path))
        piece = after[path[-1]][longest[i]]
        while True:
            while piece and failed >> at + len(piece) & 1:
                piece = after[path[-1]][shorter[piece]]
            if piece:
                path.append(piece)
                at += len(piece)
                if at == len(text):
                    return path[1:]
                piece = after[piece][found[at]]
            else:
                failed |= 1 << at
                last = path.pop()
                at -= len(last)
                piece = after[path[-1]][shorter[last]]

    def encode_part(self, part: str) -> bytes:
        """The ids of a text that pieces never join to what is around it, as 32-bit integers."""
        if not self.foreign.search(part):
            return array("i", [self.ids[p] for p in self.backtrack(part)]).tobytes()
        out: list[int] = []
        start = 0
        for i, char in enumerate(part + "\0"):
            if i == len(part) or char not in self.ids:
                if i > start:
                    out += [self.ids[p] for p in self.backtrack(part[start:i])]
                if i < len(part):
                    out += [self.bytes[b] for b in char.encode()]
                start = i + 1
        return array("i", out).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        if not text:
            return b""
        words = WORDS.findall(SPACE + text.replace(" ", SPACE))
        known = self.known
        new = list(set(words).difference(known))
        for word in new[:]:
            parts = self.parts.findall(word)
            for part in parts:
                if part not in known:
                    known[part] = self.encode_part(part)
                    new.append(part)
            if len(parts) > 1:
                known[word] = b"".join(map(known.__getitem__, parts))
        if self.after.pairs > CACHED_PAIRS:
            self.after = Followers(self)
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > CACHED_WORDS:  # the first words stay, which are mostly the frequent ones
            for word in new:
                known.pop(word, None)
        return ids


def encode_pieces(docs: DataFrame, model_dir: str | None = None, model_file: str = MODEL_FILE, with_decoded: bool = False) -> DataFrame:
    """doc_id and ``ids``, the piece ids of each whole text, without begin or end ids.

    A null or empty text has no ids. ``with_decoded`` adds ``decoded`` as :func:`decode_pieces` does, without
    handing the ids to another step first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(PieceEncoder, tokenizer_path(model_dir, model_file))
        for batch in batches:
            for rows, texts in text_slices(batch):
                ids = [encoder.encode(t) for t in texts]
                columns = {"doc_id": rows.column("doc_id"), "ids": list_array(ids, np.int32, pa.int32())}
                if with_decoded:
                    columns["decoded"] = pa.array([encoder.library.decode(array("i", i).tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>" + (", decoded string" if with_decoded else ""))


def decode_pieces(tokens: DataFrame, model_dir: str | None = None, model_file: str = MODEL_FILE) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``, to doc_id and ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=tokenizer_path(model_dir, model_file))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = library.decode(rows.column("ids").to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())],
                    ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    pieces = encode_pieces(read_table(spark, data_dir, "documents"), with_decoded=True)
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
