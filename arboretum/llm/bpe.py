"""Byte-pair encoding as a streaming transducer, and decoding by an incremental state machine.

A token sequence is the encoding of a word exactly if each neighbouring pair of
tokens encodes to itself, so every prefix of a word has one possible last token. The
transducer notes that token for each prefix as it reads. The merges need no more
lookahead than the longest token: the word's tokens pass through one of the last
prefixes within it, so what these agree on is stable and leaves. Of a long word only
the part that is not yet stable is held.
"""

from __future__ import annotations

import codecs
import hashlib
import itertools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arboretum.llm.workers import prepare

# Entries after which a table of known words or pairs of tokens is begun anew.
MOST_KEPT = 100_000
# Longer words are encoded each time they occur.
LONGEST_KEPT = 200
# Texts whose tokens are held at a time.
SLICE = 100
_DECODE_BLOCK = 1 << 16
# Marks that end a word and are words of their own.
_CLOSING = frozenset(".,;:!?")
# Bytes of a word after which its stable tokens leave.
_BLOCK = 1 << 12
# Added to the last byte of a word, which has symbols of its own.
_LAST = 256


def _unassigned() -> str:
    """The characters that Python's Unicode table doesn't know yet, as ranges of a character class."""
    known = np.array([unicodedata.category(chr(c)) != "Cn" for c in range(0x110000)])
    edges = np.flatnonzero(np.diff(np.concatenate([[True], known, [True]])))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))


# The tokenizer library may know these characters, so it normalises and splits what holds some.
_NEWER = re.compile(f"[{_unassigned()}]")
# Where else Python's lower() and split() differ from the tokenizer file's normalisation: control
# characters that only Python takes for white space, and capital sigma.
_UNUSUAL = re.compile("[\x1c-\x1f\u03a3]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Known(dict):
    """Results worked out before; others are worked out when asked for."""

    def __init__(self, work_out: Callable):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key: str | int) -> bytes | bool:
        found = self.work_out(key)
        if isinstance(key, int) or len(key) <= LONGEST_KEPT:
            if len(self) > MOST_KEPT:
                self.clear()
            self[key] = found
        return found


class Transducer:
    """The merges of a vocabulary, applied to one byte after another."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int], suffix: str):
        letters = byte_letters()
        symbols = {letter + suffix * last: byte + _LAST * last for byte, letter in enumerate(letters) for last in (False, True)}
        self.begin = max(vocabulary.values()) + 1  # stands before the first token
        self.size = self.begin + 1
        self.ranks = {vocabulary[a] * self.size + vocabulary[b]: rank for rank, (a, b) in enumerate(merges)}
        spelling = {vocabulary[s]: [s] for s in symbols}
        self.halves: dict[int, tuple[int, int, int]] = {}  # the merge that makes each token
        for rank, (a, b) in enumerate(merges):
            token = vocabulary[a + b]
            spelling.setdefault(token, spelling[vocabulary[a]] + spelling[vocabulary[b]])
            self.halves.setdefault(token, (rank, vocabulary[a], vocabulary[b]))
        # Tree of all tokens by their bytes: each node leads from a byte to the next node and the token that ends there.
        self.tree: dict[int, tuple[dict, int | None]] = {}
        for token, parts in spelling.items():
            if self._merge([vocabulary[s] for s in parts], vocabulary, merges) == [token]:
                node = self.tree
                for s in parts[:-1]:
                    node = node.setdefault(symbols[s], ({}, None))[0]
                node[symbols[parts[-1]]] = node.get(symbols[parts[-1]], ({},))[0], token
        self.lengths = {token: len(parts) for token, parts in spelling.items()}
        self.lookahead = max(self.lengths.values())
        self.fits = _Known(lambda pair: self._fit(*divmod(pair, self.size)))

    def _merge(self, parts: list[int], vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> list[int]:
        """Apply the merges to a few tokens, best rank first."""
        while len(parts) > 1:
            ranks = [self.ranks.get(a * self.size + b, len(merges)) for a, b in itertools.pairwise(parts)]
            best = min(ranks)
            if best == len(merges):
                break
            at = ranks.index(best)
            parts[at:at + 2] = [vocabulary["".join(merges[best])]]
        return parts

    def _fit(self, a: int, b: int) -> bool:
        """Whether token b can follow token a: no merge joins them while they are built up.

        The merges of both are undone, latest first. At each stage the parts that touch must not
        be a pair that merges before the next stage; of equal merges the left one comes first.
        """
        ranks, halves, size = self.ranks, self.halves, self.size
        limit = len(ranks)
        while True:
            if ranks.get(a * size + b, limit) < limit:
                return False
            of_a, of_b = halves.get(a), halves.get(b)
            if of_a is None and of_b is None:
                return True
            if of_b is None or of_a is not None and of_a[0] > of_b[0]:
                limit, a = of_a[0], of_a[2]
            else:
                limit, b = of_b[0] + 1, of_b[1]

    def encode(self, word: bytes) -> Iterator[list[int]]:
        """Ids of one word: blocks of tokens as soon as they are stable, then the rest."""
        tree, fits, size, lookahead = self.tree, self.fits, self.size, self.lookahead
        body, final = word[:-1], word[-1] + _LAST
        start = 0
        reached = [self.begin] + [-1] * min(len(word), _BLOCK + lookahead)  # the last token of each prefix from `start` on
        for at in range(len(word)):
            end = at - start
            if end and end % _BLOCK == 0:
                stable = self._stable(reached, end)
                yield self._path(reached, stable)
                start += stable
                end -= stable
                reached = reached[stable:]
                reached += [-1] * (end + _BLOCK + lookahead + 1 - len(reached))
            before, node = reached[end] * size, tree
            for byte in body[at:at + lookahead]:
                found = node.get(byte)
                if found is None:
                    break
                node, token = found
                end += 1
                if token is not None and reached[end] < 0 and fits[before + token]:
                    reached[end] = token
            else:
                token = node.get(final, (None, None))[1]
                if token is not None and fits[before + token]:
                    yield [*self._path(reached, at - start), token]
                    return

    def _path(self, reached: list[int], end: int) -> list[int]:
        """The tokens that lead to a prefix."""
        path = []
        while end:
            path.append(reached[end])
            end -= self.lengths[reached[end]]
        return path[::-1]

    def _stable(self, reached: list[int], end: int) -> int:
        """The longest prefix whose tokens no later byte can change.

        No token is longer than the lookahead, so the word's tokens pass through one of the last
        prefixes within it. What all of these have in common is stable.
        """
        open_prefixes = set(range(max(0, end + 1 - self.lookahead), end + 1))
        while len(open_prefixes) > 1:
            longest = max(open_prefixes)
            open_prefixes.remove(longest)
            open_prefixes.add(longest - self.lengths[reached[longest]])
        return open_prefixes.pop()


class Codec:
    """Encoder and decoder of one tokenizer file for words with an end-of-word suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.transducer = Transducer(merges, model["vocab"], self.suffix)
        self.normalizer = Tokenizer.from_str(json.dumps(spec)).normalizer
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.splitter = Tokenizer.from_str(json.dumps(spec | {"pre_tokenizer": split})).pre_tokenizer
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        names = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.surfaces = [names.get(i, "").encode() for i in range(max(names) + 1)]
        bytes_of = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        self.raw = [names[i].encode() if i in self.special.values() else b"".join(bytes_of[c] for c in names[i].removesuffix(self.suffix))
                    + b" " * names[i].endswith(self.suffix) if i in names else b"" for i in range(max(names) + 1)]
        self.known = _Known(self._encode_words)

    def forget(self) -> None:
        """Give back the memory of all that was learned from texts; it is learned again when needed."""
        self.known.clear()
        self.transducer.fits.clear()

    def _encode_words(self, chunk: str) -> bytes:
        """The ids of a run of text without spaces."""
        if chunk.isalpha():
            words = [chunk]
        elif chunk[-1:] in _CLOSING and chunk[:-1].isalpha():  # most others in prose
            words = [chunk[:-1], chunk[-1]]
        elif not chunk.isascii() and _NEWER.search(chunk):
            words = [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]
        else:
            words = self.words.findall(chunk)
        if len(words) > 1:  # each is its own only word, and known from elsewhere more often than the chunk
            return b"".join(map(self.known.__getitem__, words))
        return b"".join([array("I", ids).tobytes() for word in words for ids in self.transducer.encode(word.encode())])

    def _chunks(self, text: str) -> list[str]:
        """The normalised text cut at its white space."""
        if _UNUSUAL.search(text) or not unicodedata.is_normalized("NFC", text):
            return self.normalizer.normalize_str(text).split(" ")
        return text.lower().split()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text. Names of special tokens in the text become those tokens."""
        pieces = self.special_split.split(text) if self.special_split and "<|" in text else [text]
        found = []
        for i, piece in enumerate(pieces):
            if i % 2:
                found.append(np.array([self.special[piece]], "<u4").tobytes())
            elif piece:
                found += map(self.known.__getitem__, self._chunks(piece))
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray, surfaces: bool = False) -> Iterator[str]:
        """The text of token ids, piece by piece.

        Bytes of a character that a token leaves unfinished wait for the next one; bytes that
        form no character become U+FFFD. With surfaces the tokens' own spellings
        are given, parted by spaces.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        table, between = (self.surfaces, b" ") if surfaces else (self.raw, b"")
        for at in range(0, len(ids), _DECODE_BLOCK):
            block = between.join(map(table.__getitem__, ids[at:at + _DECODE_BLOCK].tolist()))
            yield machine.decode(between + block if at else block)
        yield machine.decode(b"", True)


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """The codec of a tokenizer file, read once in each Python process."""
    return Codec(path)


def _sent(spark, path: str) -> str:
    """Send the tokenizer file to all workers; its name there."""
    name = os.path.basename(path)
    if not any(f.endswith("/" + name) for f in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(path)
    return name


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256 to every row.

    The digests are those of the ids as little-endian 32-bit integers and of the decoded tokens'
    spellings. NULL and empty texts have no tokens and the digests of nothing. Rows are encoded one by one.
    Columns of docs with these three names are replaced.
    """
    prepare(docs.sparkSession)
    name = _sent(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        own, rows = codec(SparkFiles.get(name)), []
        for text in texts:
            ids = own.encode(text.as_py() or "")
            decoded = hashlib.sha256()
            for piece in own.decode(ids, surfaces=True):
                decoded.update(piece.encode())
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    kept = [c for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")]
    return docs.withColumn("_digest", digest.asNondeterministic()(F.col("text"))).select(*kept, "_digest.*")


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add tokens (the ids of the whole text) and decoded (the text they stand for) to every row; empty for NULL."""
    prepare(docs.sparkSession)
    name = _sent(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("struct<tokens:array<int>,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(SparkFiles.get(name))
        try:
            for texts in batches:
                for at in range(0, len(texts), SLICE):
                    ids = [own.encode(text.as_py() or "") for text in texts.slice(at, SLICE)]
                    yield pa.StructArray.from_arrays([pa.array([i.view(np.int32) for i in ids], pa.list_(pa.int32())),
                                                      pa.array(["".join(own.decode(i)) for i in ids], pa.string())], ["tokens", "decoded"])
        finally:  # the worker lives on for other stages, which need the memory
            own.forget()
            pa.default_memory_pool().release_unused()

    def named(column: Column) -> DataFrame:
        kept = [c for c in docs.columns if c not in ("tokens", "decoded")]
        return docs.withColumn("_encoded", column).select(*kept, "_encoded.*")

    return named(encode.asNondeterministic()(F.col("text")))
