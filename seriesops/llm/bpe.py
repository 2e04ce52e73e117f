"""Byte-pair encoding and decoding of whole texts with the vocabulary file of a public word-level tokenizer.

Each new word is a row of a contiguous array of parts beside an array of the ranks of neighbouring parts. Again and
again the smallest rank of a row is found, the boundary it stands for is deleted and the ranks next to it are
looked up anew, for many words of the same length at once. Words are remembered within a task.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.words import SPACED, TextBlock, text_blocks
from seriesops.plans.tables import table
from seriesops.session import ship_package

TOKENIZER_FILE = "word_bpe_49k.json"


def _characters(*kinds: str) -> str:
    """A pattern's ranges of all characters whose Unicode category begins with one of the given letters."""
    codes = [c for c in range(0x110000) if unicodedata.category(chr(c))[0] in kinds and not 0xD800 <= c <= 0xDFFF]
    runs = [[c] for c in codes[:1]]
    for before, c in zip(codes, codes[1:]):
        if c == before + 1:
            runs[-1][1:] = [c]
        else:
            runs.append([c])
    return "".join("-".join(rf"\U{c:08x}" for c in run) for run in runs)


_LETTERS, _DIGITS = _characters("L"), _characters("N")
#: Characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The vocabulary's own split of a text into words: English endings, letters, single digits, other signs.
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_SPACE}{_LETTERS}{_DIGITS}]+")
_NO_PAIR = np.int32(2**31 - 1)
_REMEMBERED = 400_000
_LONG = 64


def _byte_signs() -> list[str]:
    """The printable sign that stands for each byte in byte-level vocabularies."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


class WordBpe:
    """A vocabulary and its merges, as arrays that are cheap to send to tasks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.sign = os.path.commonprefix(list(self.special)) if self.special else None
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = [""] * (1 + max(chain(vocab.values(), self.special.values())))
        for token, i in chain(vocab.items(), self.special.items()):
            self.tokens[i] = token
        signs = _byte_signs()
        self.inner = np.array([vocab[s] for s in signs], np.int32)
        self.final = np.array([vocab[s + end] for s in signs], np.int32)
        pairs = np.array([(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]], np.int64)
        order = np.argsort(pairs[:, 0], kind="stable")
        self.pairs, self.ranks = pairs[order, 0], order.astype(np.int32)
        self.merged = pairs[:, 1].astype(np.int32)  # by rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NO_PAIR)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(lengths[order]) != 0)).tolist() + [len(words)]
        for a, b in zip(edges, edges[1:]):
            n = int(lengths[order[a]]) if a < b else 0
            if n > _LONG:
                for i in order[a:b].tolist():
                    out[i] = self._long(words[i])
                continue
            for at in range(a, b, 8192):
                own = order[at : min(b, at + 8192)].tolist()
                self._short([words[i] for i in own], n, own, out)
        return out

    def _parts(self, text: bytes, n: int) -> np.ndarray:
        data = np.frombuffer(text, np.uint8).reshape(-1, n)
        parts = self.inner[data]
        parts[:, -1] = self.final[data[:, -1]]
        return parts

    def _short(self, words: list[bytes], n: int, own: list[int], out: list[bytes]) -> None:
        parts = self._parts(b"".join(words), n)
        ranks = np.full((len(words), n), _NO_PAIR)  # the last column has no right neighbour
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        own, columns = np.array(own), np.arange(n)
        while len(own):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(own)), at]
            done = least == _NO_PAIR
            if done.any():
                raw, size = parts[done].astype("<u4").tobytes(), 4 * parts.shape[1]
                for k, i in enumerate(own[done].tolist()):
                    out[i] = raw[k * size : (k + 1) * size]
                parts, ranks, own, at, least = (x[~done] for x in (parts, ranks, own, at, least))
                if not len(own):
                    return
            rows = np.arange(len(own))
            kept = columns[:-1] + (columns[:-1] > at[:, None])
            parts[rows, at] = self.merged[least]
            parts, ranks, columns = np.take_along_axis(parts, kept, 1), np.take_along_axis(ranks, kept, 1), columns[:-1]
            width = len(columns)
            ranks[rows, at] = np.where(at + 1 < width, self.rank(parts[rows, at], parts[rows, np.minimum(at + 1, width - 1)]), _NO_PAIR)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.rank(parts[left, at[left] - 1], parts[left, at[left]])

    def _long(self, word: bytes) -> bytes:
        """The same for one long word: all places of the smallest rank merge in one step, from the left."""
        parts = self._parts(word, len(word))[0]
        while len(parts) > 1:
            ranks = self.rank(parts[:-1], parts[1:])
            least = ranks.min()
            if least == _NO_PAIR:
                break
            at = np.flatnonzero(ranks == least)
            run = at - np.arange(len(at))  # equal in overlapping pairs such as "aa" in "aaaa"
            first = np.flatnonzero(np.append(True, np.diff(run) != 0))
            at = at[(np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % 2 == 0]
            parts[at] = self.merged[least]
            parts = np.delete(parts, at + 1)
        return parts.astype("<u4").tobytes()

    def split(self, text: str) -> list[str]:
        """A text's words as the vocabulary splits them, special tokens among them."""
        parts = self.marks.split(text) if self.sign is not None and self.sign in text else [text]
        return [w for part in parts for w in ([part] if part in self.special else _WORDS.findall(self.normal(part)))]

    @staticmethod
    def normal(text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        return text.lower()

    def encode(self, block: TextBlock, known: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a block and where each text's ids begin and end.

        What stands between white space is encoded once. ``known`` remembers it, by its hash, for later blocks.
        """
        if len(known) > _REMEMBERED:
            known.clear()
        hashes, first, inverse = np.unique(block.hashes(), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in known]
        text = block.data.tobytes()
        split = [self.split(text[a:b].decode()) for a, b in zip(block.starts[first[new]].tolist(), block.ends[first[new]].tolist())]
        words = list(set(chain.from_iterable(split)).difference(self.special))
        ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
        ids |= {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        known.update((keys[i], b"".join([ids[w] for w in own])) for i, own in zip(new, split))
        found = [known[h] for h in keys]
        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begin, count = (np.cumsum(length) - length)[inverse], length[inverse]
        ends = np.append(0, np.cumsum(count))
        at = np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])
        return np.frombuffer(b"".join(found), "<u4")[at], ends[block.first]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens of the ids, joined by a space: the vocabulary file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``ids`` (binary, little-endian unsigned 32-bit integers) and ``decoded`` of every text.

    ``path`` is a vocabulary file with merges of byte-level parts and a word-end suffix; the driver reads it. Special
    tokens that a text spells out are encoded as such. Null and empty texts have no tokens; every row gives a row,
    and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    bpe = WordBpe(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, bytes] = {}
        for batch in batches:
            for rows, block in text_blocks(batch, "text", SPACED):
                ids, ends = bpe.encode(block, known)
                packed = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                decoded = [bpe.decode(ids[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(ends)), packed, pa.array(decoded, pa.string())], ["id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).alias("text")).mapInArrow(run, "id long, n_tokens long, ids binary, decoded string")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, ready to be packed into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_texts(docs, path).select(F.col("id").alias("doc_id"), "n_tokens", "ids", "decoded")


def corpus_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document with digests of its ids and of the text they decode to."""
    found = encode_documents(spark, table(spark, data_dir, "documents"), data_dir)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
