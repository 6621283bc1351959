"""Encode texts to the ids of a SentencePiece merge vocabulary with seeded merge dropout, and decode them.

Encoding starts from single characters and joins neighbours, best-ranked merge
first.  With dropout, a keyed hash of a merge's place decides whether it is
skipped, so the same word comes out in varied pieces, the same ones in every
run.  Whatever is skipped, the pieces spell the text, so decoding gives it back.

No merge crosses from a word into the space after it.  So a batch of texts is
cut at spaces, and all words are encoded side by side.  Each distinct word is
encoded once without dropout.  Where the hash skips none of the merges that this
took, the result stands; every other occurrence is encoded on its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from mercata.llm.hashing import mix

SPACE = "▁"
_WORDS = re.compile(r" *[^ ]+| +")
_NEVER = np.iinfo(np.int32).max
#: Text encoded at a time: words that recur within it are encoded once.  A task's memory grows with it.
CHUNK_BYTES = 1 << 20
#: Occurrences of words that are encoded side by side.
WORDS_AT_ONCE = 1 << 15


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts without the one space before each, and their number per text.

    Further spaces belong to the word that follows them.
    """
    if pc.any(pc.match_substring(texts, "  ")).as_py():
        found = [[w[1:] for w in _WORDS.findall(" " + t)] if t else [] for t in texts.to_pylist()]
        return pa.array([w for x in found for w in x], pa.string()), np.array([len(x) for x in found], np.int64)
    split = pc.split_pattern(texts, " ")
    sizes, words = split.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), split.flatten()
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        words = words.filter(pa.array(~np.repeat(empty, sizes)))
        sizes[empty] = 0
    return words, sizes


def _spots(place: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A merge is known by where its two parts begin and where it ends, which is 0 at the end of a word."""
    ends = np.where(at + 2 < len(place), place[np.minimum(at + 2, len(place) - 1)], 0).astype(np.uint64)
    return (place[at].astype(np.uint64) << np.uint64(42)) + (place[at + 1].astype(np.uint64) << np.uint64(21)) + ends


def _skipped(spots: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
    return mix(spots * np.uint64(0x9E3779B97F4A7C15) ^ keys) < np.uint64(min(int(dropout * 2**64), 2**64 - 1))


class PieceModel:
    """The pieces of a SentencePiece merge (BPE) model with byte fallback."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        self.pieces = [p.piece for p in proto.pieces]
        self.first_byte = self.pieces.index("<0x00>")
        usable = {p.piece: (k, p.score) for k, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in usable):
            raise ValueError("the model has pieces that reach over a space")
        #: Id of each single character; characters without a piece follow after all ids.
        self.characters = np.arange(0x110000, dtype=np.int32) + len(self.pieces)
        for piece, (k, _) in usable.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = k
        #: A written space mark is no space: it is spelt in bytes, so that it decodes to itself.
        self.characters[0x20], self.characters[ord(SPACE)] = self.characters[ord(SPACE)], len(self.pieces) + ord(SPACE)
        ranks = {s: r for r, s in enumerate(sorted({s for _, s in usable.values()}, reverse=True))}
        merges = {
            (usable[piece[:c]][0] << 32 | usable[piece[c:]][0]): (ranks[score], k)
            for piece, (k, score) in usable.items()
            for c in range(1, len(piece))
            if piece[:c] in usable and piece[c:] in usable
        }
        self._index_merges(merges)

    def _index_merges(self, merges: dict[int, tuple[int, int]]) -> None:
        """Spread the merges over a table of slots; merges that share a slot go one table further."""
        keys = np.fromiter(merges, np.int64, len(merges))
        ranks, ids = np.array(list(merges.values()), np.int64).reshape(-1, 2).T
        self.tables = []
        while len(keys):
            table = np.full(1 << 19, -1, np.int64), np.zeros(1 << 19, np.int32), np.zeros(1 << 19, np.int32)
            slot, at = np.unique(self._slot(keys, len(self.tables)), return_index=True)
            for column, values in zip(table, (keys, ranks, ids)):
                column[slot] = values[at]
            self.tables.append(table)
            keys, ranks, ids = (np.delete(x, at) for x in (keys, ranks, ids))

    @staticmethod
    def _slot(keys: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, 2 * table + 1, 1 << 64))
        return ((keys.view(np.uint64) * factor) >> np.uint64(45)).astype(np.int64)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting id of joining each pair; ``_NEVER`` where the vocabulary has no such merge."""
        keys = left.astype(np.int64) << 32 | right
        rank, made = np.full(len(keys), _NEVER, np.int32), np.zeros(len(keys), np.int32)
        open_ = np.arange(len(keys))
        for k, (known, ranks, ids) in enumerate(self.tables):
            slot = self._slot(keys[open_], k)
            hit = known[slot] == keys[open_]
            rank[open_[hit]], made[open_[hit]] = ranks[slot[hit]], ids[slot[hit]]
            open_ = open_[~hit & (known[slot] >= 0)]
        return rank, made

    def encode_words(
        self, words: pa.Array, keys: np.ndarray, dropout: float, merges: list[tuple[np.ndarray, np.ndarray]] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word one after the other, and the bounds of each word.

        A word stands for itself after a space.  ``keys`` seeds the dropout of
        each word.  Each round makes the best merge that every word still has,
        wherever it occurs in it.  ``merges`` collects the words and spots of
        all merges that are made.
        """
        text = "".join([" " + w for w in words.to_pylist()])
        symbols = self.characters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False) + 1
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        place = (np.arange(len(symbols)) - bounds[word]).astype(np.int32)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def ranked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Merges of the symbols at ``at`` with the next ones, after dropout."""
            rank, made = self._lookup(symbols[at], symbols[at + 1])
            if dropout:
                rank[_skipped(_spots(place, at), keys[word[at]], dropout)] = _NEVER
            return rank, made

        rank, made = np.full(len(symbols), _NEVER, np.int32), np.zeros(len(symbols), np.int32)
        at = np.flatnonzero(word[:-1] == word[1:])
        if len(at):
            rank[at], made[at] = ranked(at)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(rank, starts)
            live = best < _NEVER
            sizes = np.diff(np.append(starts, len(symbols)))
            alive = np.repeat(live, sizes)
            if not live.all():
                done.append((word[~alive], place[~alive], symbols[~alive]))
                symbols, word, place, rank, made = (x[alive] for x in (symbols, word, place, rank, made))
                best, sizes = best[live], sizes[live]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(best, sizes))
            # In a row of overlapping merges (aaaa), every second one is made.
            new_run = np.concatenate([[True], np.diff(chosen) > 1])
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
            if merges is not None:
                merges.append((word[chosen], _spots(place, chosen)))
            symbols[chosen] = made[chosen]
            left = np.ones(len(symbols), bool)
            left[chosen + 1] = False
            position = chosen - np.arange(len(chosen))
            symbols, word, place, rank, made = (x[left] for x in (symbols, word, place, rank, made))
            # Merges with a changed part, or whose end moved, are looked up again.
            changed = np.zeros(len(symbols) + 1, bool)
            changed[position] = changed[position - 1] = True
            at = np.flatnonzero(changed[:-1])
            rank[at] = _NEVER
            at = at[at + 1 < len(symbols)]
            at = at[word[at] == word[at + 1]]
            if len(at):
                rank[at], made[at] = ranked(at)
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
        word, place, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._spell(word[order], symbols[order], len(words))

    def _spell(self, word: np.ndarray, symbols: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as their bytes."""
        sizes = np.ones(len(symbols), np.int64)
        odd = np.flatnonzero(symbols >= len(self.pieces))
        spelt = [chr(c).encode() for c in symbols[odd] - len(self.pieces)]
        sizes[odd] = [len(b) for b in spelt]
        ids = np.repeat(symbols, sizes)
        if len(odd):
            ids[np.repeat(symbols >= len(self.pieces), sizes)] = np.frombuffer(b"".join(spelt), np.uint8) + self.first_byte
        counts = np.bincount(word, sizes, n_words).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(counts)])

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many texts and the bounds of each text; ``keys`` seeds each text's dropout.

        Every occurrence of a word has a dropout of its own.  A text begins with
        a space of its own, which decoding takes off again; an empty text has no ids.
        """
        words, sizes = _words(texts)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        if not bounds[-1]:
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        coded = words.dictionary_encode()
        code = coded.indices.to_numpy().astype(np.int64)
        merges: list[tuple[np.ndarray, np.ndarray]] | None = [] if dropout else None
        ids, limits = self.encode_words(coded.dictionary, np.zeros(len(coded.dictionary), np.uint64), 0.0, merges)
        pools, counts = [ids], [np.diff(limits)]
        if merges:
            spot = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
            own_keys = mix(np.repeat(keys, sizes) + mix(spot.astype(np.uint64)))
            changed, n_codes = self._changed(code, own_keys, merges, dropout), len(coded.dictionary)
            for start in range(0, len(changed), WORDS_AT_ONCE):
                part = changed[start : start + WORDS_AT_ONCE]
                ids, limits = self.encode_words(words.take(pa.array(part)), own_keys[part], dropout)
                code[part] = n_codes + np.arange(len(part))
                n_codes += len(part)
                pools.append(ids.astype(np.int32))
                counts.append(np.diff(limits))
        ids, counts = np.concatenate(pools), np.concatenate(counts)
        starts = np.cumsum(counts) - counts
        taken = counts[code]
        ends = np.cumsum(taken)
        at = np.arange(ends[-1]) + np.repeat(starts[code] - ends + taken, taken)
        return ids[at], np.concatenate([[0], ends])[bounds]

    @staticmethod
    def _changed(code: np.ndarray, keys: np.ndarray, merges: list[tuple[np.ndarray, np.ndarray]], dropout: float) -> np.ndarray:
        """Occurrences of words in which a merge of the plain encoding is skipped."""
        word, spots = (np.concatenate(x) for x in zip(*merges))
        order = np.argsort(word, kind="stable")
        spots, sizes = spots[order], np.bincount(word, minlength=int(code.max()) + 1)
        starts, changed = np.cumsum(sizes) - sizes, []
        for first in range(0, len(code), WORDS_AT_ONCE):
            part, key = code[first : first + WORDS_AT_ONCE], keys[first : first + WORDS_AT_ONCE]
            n = sizes[part]
            row = np.repeat(np.arange(len(part)), n)
            at = np.arange(len(row)) + (starts[part] - np.cumsum(n) + n)[row]
            changed.append(first + np.unique(row[_skipped(spots[at], key[row], dropout)]))
        return np.concatenate(changed)

    def spellings(self) -> np.ndarray:
        """The bytes that each id stands for."""
        out = np.array([p.replace(SPACE, " ").encode() for p in self.pieces], object)
        out[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return out


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _load(path: str) -> PieceModel:
    """The model at ``path``, read once per worker process."""
    if path not in _LOADED:
        _LOADED[path] = PieceModel(path)
    return _LOADED[path]


_LOADED: dict[str, PieceModel] = {}


def _repeats(ids: np.ndarray, last: tuple[int | None, int]) -> np.ndarray:
    """How many rows directly before each row have its id; ``last`` is the id before the first row, and its number."""
    at = np.arange(len(ids))
    new = np.concatenate([[True], ids[1:] != ids[:-1]])
    first = np.maximum.accumulate(np.where(new, at, 0))
    return at - first + np.where((first == 0) & (ids == last[0]), last[1] + 1, 0)


def encode_pieces(df: DataFrame, model: str | None = None, dropout: float = 0.1, seed: int = 0, check: bool = False) -> DataFrame:
    """Turn rows of (doc_id, text) into (doc_id, ids): the text as piece ids with merge dropout.

    A null or empty text has no ids.  The ids depend on the seed, the id and
    the text alone, not on how rows are dealt to tasks.  Rows that repeat the id of the
    row before them, as a mix of sources has them, are cut anew each time.
    ``check`` decodes each text again and adds ``restored``, whether it came back
    unchanged; null counts as empty.
    """
    path = model or default_model()
    names = ["doc_id", "ids", *["restored"] * check]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, last = _load(path), (None, 0)
        start, spelt = mix(np.array([seed], np.int64).view(np.uint64)), pieces.spellings() if check else None
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("text").fill_null("")
            doc_ids = batch.column("doc_id").fill_null(0).to_numpy()
            again = _repeats(doc_ids, last)
            last = doc_ids[-1], again[-1]
            keys = mix(mix(doc_ids.view(np.uint64) ^ start) + again.astype(np.uint64))
            chunk = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                ids, bounds = pieces.encode(texts[a:b], keys[a:b], dropout)
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                restored = [pc.equal(pa.array(_texts(column, spelt), pa.string()), texts[a:b])] if check else []
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], column, *restored], names)

    schema = "doc_id long, ids array<int>" + ", restored boolean" * check
    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _texts(ids: pa.ListArray, spelt: np.ndarray) -> list[str]:
    bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
    values = ids.flatten().to_numpy()
    return [b"".join(spelt[values[a:b]])[1:].decode() for a, b in zip(bounds, bounds[1:])]


def decode_pieces(df: DataFrame, model: str | None = None) -> DataFrame:
    """Turn rows of (doc_id, ids) back into (doc_id, text)."""
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = _load(path).spellings()
        for batch in batches:
            texts = _texts(batch.column("ids"), spelt)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return df.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids with a tenth of the merges skipped, and whether decoding gives its text back."""
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), check=True)
