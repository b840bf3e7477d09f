"""Byte-pair encoding of whole texts with a compiled lexicon of frequent words.

Most words of a corpus are among its most frequent ones, whose ids never need
computing twice. They are counted over all texts and compiled into a minimal
acyclic transducer: an automaton that shares common prefixes and suffixes and
whose arcs carry numbers that add up to a word's place in a table of ids. The
result is one flat file that executors memory-map, so worker processes on a
machine share its pages. Words outside the lexicon are merged exactly, in the
order of the tokenizer's merge list.

The ids are those of the ``tokenizers`` library for the same file with
``add_special_tokens=False``: special tokens that a text spells out are
recognised, the rest is composed (NFC), lower-cased and split into letters,
single digits and other signs. Decoding joins the tokens' strings with spaces,
as the library does for a file without a decoder.

Defined results: null and empty texts have no ids and decode to an empty text;
repeated rows are encoded separately; an empty table gives no rows; a column of
the input named like a new one is replaced.
"""

from __future__ import annotations

import bisect
import hashlib
import heapq
import json
import mmap
import os
import re
import struct
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playstats.llm.chunks import text_chunks
from playstats.llm.rows import whole_row, with_row
from playstats.llm.storage import share_file, stored

TOKENIZER_FILE = "word_bpe_49k.json"
LEXICON_WORDS = 100_000
_REMEMBERED_RUNS = 300_000
_LONG_BYTES = 64
_SIDE_BY_SIDE = 20_000
_COUNTED_WORDS = 300_000
_ENCODED_BYTES = 1 << 22

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# str.split() also breaks at these four, which are not white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Token strings, merges and special tokens of a tokenizer file, and exact merging."""

    def __init__(self, content: str):
        self._file = content
        self._library: Tokenizer | None = None
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = {i: token for token, i in (ids | self.special).items()}
        letters = byte_letters()
        self._inner = np.array([ids[c] for c in letters])
        self._final = np.array([ids[c + end] for c in letters])
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]], dtype=np.int64)
        self._merged = merges[:, 2]  # by rank, the place in the merge list
        keys = merges[:, 0] << 32 | merges[:, 1]
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair, or the number of merges where the two do not merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (right >= 0), self._ranks[at], len(self._keys))

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers.

        The earliest merge in the list comes first, leftmost first, until none
        applies. Pieces of similar length are merged side by side.
        """
        coded = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        found = [b""] * len(coded)
        order = sorted(range(len(coded)), key=lambda k: len(coded[k]))
        usual = bisect.bisect_right(order, _LONG_BYTES, key=lambda k: len(coded[k]))
        for start in range(0, usual, _SIDE_BY_SIDE):
            block = order[start : min(start + _SIDE_BY_SIDE, usual)]
            for k, ids in zip(block, self._merge_block([coded[k] for k in block]), strict=True):
                found[k] = ids
        for k in order[usual:]:
            found[k] = self._merge_long(coded[k])
        return found

    def _symbols(self, data: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.where(last, self._final[data], self._inner[data])

    def _merge_block(self, coded: list[bytes]) -> list[bytes]:
        width = max(map(len, coded))
        data = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in coded), np.uint8).reshape(-1, width)
        lengths, columns = np.array([len(piece) for piece in coded])[:, None], np.arange(width)
        ids = np.where(columns < lengths, self._symbols(data, columns == lengths - 1), -1)
        ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
        ranks = np.pad(self._rank(ids[:, :-1], ids[:, 1:]), ((0, 0), (0, 1)), constant_values=len(self._keys))
        rows = np.arange(len(coded))  # of the pieces that still merge
        result = ids.copy()
        while len(rows):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), best]
            going = rank < len(self._keys)
            result[rows[~going]] = ids[~going]
            rows, ids, ranks, best, rank = rows[going], ids[going], ranks[going], best[going], rank[going]
            if not len(rows):
                break
            # Drop the right one of the two, then look up the pairs on both sides of the new symbol.
            each, places = np.arange(len(rows)), np.arange(width + 1)
            source = np.minimum(places + (places > best[:, None]), width)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[each, best] = self._merged[rank]
            ranks[each, best] = self._rank(ids[each, best], ids[each, best + 1])
            inner = np.flatnonzero(best)
            left = best[inner] - 1
            ranks[inner, left] = self._rank(ids[inner, left], ids[inner, left + 1])
        kept = result >= 0
        flat = result[kept].astype("<u4").tobytes()
        ends = (4 * kept.sum(axis=1).cumsum()).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_as_text(self, run: str) -> bytes:
        """Ids as found by the tokenizers library, which knows characters that Python's tables don't have yet."""
        if self._library is None:
            self._library = Tokenizer.from_str(self._file)
            self._library.no_truncation()
            self._library.encode_special_tokens = True
        return np.array(self._library.encode(run, add_special_tokens=False).ids, "<u4").tobytes()

    def _merge_long(self, piece: bytes) -> bytes:
        """Keeps the possible merges of one very long piece in a queue, which costs n log n."""
        data = np.frombuffer(piece, np.uint8)
        ids = self._symbols(data, np.arange(len(data)) == len(data) - 1).tolist()
        n, merges = len(ids), dict(zip(self._keys.tolist(), self._ranks.tolist(), strict=True))
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        keys = [a << 32 | b for a, b in zip(ids, ids[1:], strict=False)]
        queue = [(merges[key], i, key) for i, key in enumerate(keys) if key in merges]
        heapq.heapify(queue)
        while queue:
            rank, i, key = heapq.heappop(queue)
            j = after[i]
            if j >= n or ids[i] < 0 or ids[i] << 32 | ids[j] != key:
                continue  # one of the two has been merged since
            ids[i], ids[j] = int(self._merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else n
                if right < n and (key := ids[left] << 32 | ids[right]) in merges:
                    heapq.heappush(queue, (merges[key], left, key))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


def normalized(text: str) -> str:
    """Composed and lower-cased character by character, so a final sigma is no special case."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """A minimal acyclic transducer from words to their ids, as one flat file.

    Words are added in byte order. Once no later word can pass a state, it is
    replaced by an equal one if there is any, which shares suffixes.
    """
    words = sorted((word.encode("utf-8", "surrogatepass"), ids) for word, ids in entries.items() if word)
    known: dict[tuple, list] = {}
    root: list = [False, {}]  # accepts here, arcs by byte
    path = [root]  # states of the latest word

    def share(down_to: int, word: bytes) -> None:
        while len(path) > down_to + 1:
            state = path.pop()
            key = (state[0], *((label, id(to)) for label, to in state[1].items()))
            path[-1][1][word[len(path) - 1]] = known.setdefault(key, state)

    last = b""
    for word, _ in words:
        common = len(os.path.commonprefix([word, last]))
        share(common, last)
        for byte in word[common:]:
            state = [False, {}]
            path[-1][1][byte] = state
            path.append(state)
        path[-1][0] = True
        last = word
    share(0, last)

    order, places, stack = [], {id(root): 0}, [root]
    while stack:  # number the states, each once
        state = stack.pop()
        order.append(state)
        for to in state[1].values():
            if id(to) not in places:
                places[id(to)] = -1
                stack.append(to)
    places = {id(state): place for place, state in enumerate(order)}
    sizes: dict[int, int] = {}

    def size(state: list) -> int:
        """Number of words that end at or below a state; words are short, so the recursion is too."""
        if id(state) not in sizes:
            sizes[id(state)] = state[0] + sum(size(to) for to in state[1].values())
        return sizes[id(state)]

    first, accepts, targets, skips, labels = array("I", [0]), bytearray(), array("I"), array("I"), bytearray()
    for state in order:
        skip = int(state[0])
        for label, to in state[1].items():
            labels.append(label)
            targets.append(places[id(to)])
            skips.append(skip)
            skip += size(to)
        first.append(len(labels))
        accepts.append(state[0])
    starts = np.cumsum([0, *(len(ids) for _, ids in words)], dtype="<u4")
    parts = [starts.tobytes(), first.tobytes(), targets.tobytes(), skips.tobytes(), bytes(accepts), bytes(labels)]
    parts.append(b"".join(ids for _, ids in words))
    return struct.pack("<7I", *map(len, parts)) + b"".join(parts)


class Lexicon:
    """A compiled lexicon, read from a buffer such as a memory-mapped file."""

    def __init__(self, data: mmap.mmap | bytes):
        self._data, at, parts = data, 28, []
        for length in struct.unpack_from("<7I", data):
            parts.append((at, at + length))
            at += length
        view = memoryview(data)
        self._starts, self._first, self._targets, self._skips = (view[a:b].cast("I") for a, b in parts[:4])
        self._accepts = view[slice(*parts[4])]
        self._labels, self._ids = parts[5][0], parts[6][0]

    def get(self, word: bytes) -> bytes | None:
        """The ids of ``word``, or None where it is not in the lexicon."""
        state, number, labels, first = 0, 0, self._labels, self._first
        for i in range(len(word)):
            arc = self._data.find(word[i : i + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            number += self._skips[arc]
            state = self._targets[arc]
        if not self._accepts[state]:
            return None
        return self._data[self._ids + self._starts[number] : self._ids + self._starts[number + 1]]


class Encoder:
    """Encodes and decodes texts, remembering the ids of recently seen runs without white space."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self._vocabulary, self._lexicon = vocabulary, lexicon
        self._special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        # A leading space tells special tokens from runs that look like them once lower-cased.
        self._tokens = {f" {token}": struct.pack("<I", i) for token, i in vocabulary.special.items()}
        self._known: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        """Special tokens as they stand, and normalised runs without white space."""
        runs = []
        for part in self._special.split(text):
            if part in self._vocabulary.special:
                runs.append(f" {part}")
            else:
                plain = normalized(part)
                runs += filter(None, _SPACE.split(plain)) if _SEPARATORS.search(plain) else plain.split()
        return runs

    def _learn(self, runs: set[str]) -> None:
        """Find the ids of new runs: their pieces come from the lexicon or are merged."""
        unknown = {run for run in runs if not run.isascii() and any(unicodedata.category(c) == "Cn" for c in run)}
        self._known.update((run, self._vocabulary.encode_as_text(run)) for run in unknown)
        runs -= unknown
        pieces = {run: (run,) if run.isalpha() else _PIECES.findall(run) for run in runs}
        ids = {piece: self._lexicon.get(piece.encode("utf-8", "surrogatepass")) for piece in set().union(*pieces.values())}
        unseen = [piece for piece, found in ids.items() if found is None]
        ids.update(zip(unseen, self._vocabulary.merge(unseen), strict=True))
        self._known.update((run, b"".join(map(ids.__getitem__, found))) for run, found in pieces.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, as little-endian unsigned 32-bit integers."""
        split = [self._split(text or "") for text in texts]
        if len(self._known) > _REMEMBERED_RUNS:
            self._known = {}
        self._known.update(self._tokens)
        self._learn(set().union(*split) - self._known.keys())
        return [b"".join(map(self._known.__getitem__, runs)) for runs in split]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids."""
        return " ".join(map(self._vocabulary.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def close() -> pa.RecordBatch:
        words, numbers = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
        counts.clear()
        return pa.RecordBatch.from_arrays([words, numbers], ["word", "count"])

    for batch in batches:
        for chunk in text_chunks(batch):
            for text in chunk.column("text").to_pylist():
                counts.update(normalized(text or "").split())
            if len(counts) >= _COUNTED_WORDS:
                yield close()
    yield close()


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS) -> list[str]:
    """The most frequent runs without white space of all texts, at most ``n``.

    Words as frequent as the next one would be are all left out, so the least
    count is known before any word is sent.
    """
    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_words, "word string, count long")
    total = stored(words.groupBy("word").agg(F.sum("count").alias("count")).where("count > 1 and length(word) <= 100"))
    upwards = Window.orderBy(F.desc("count"))
    enough = (
        total.groupBy("count").agg(F.count("*").alias("words"))
        .withColumn("reached", F.sum("words").over(upwards)).where(F.col("reached") <= n).agg(F.min("count").alias("least")).first()
    )
    return [row.word for row in total.where(F.col("count") >= enough.least).select("word").collect()] if enough.least else []


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, lexicon: str, digests: bool
) -> Iterator[pa.RecordBatch]:
    with open(SparkFiles.get(lexicon), "rb") as file:
        encoder = Encoder(Vocabulary(tokenizer.value), Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)))
    for batch in (chunk for whole in batches for chunk in text_chunks(whole, _ENCODED_BYTES)):
        encoded = encoder.encode(batch.column("text").to_pylist())
        if digests:
            decoded = [encoder.decode(ids).encode("utf-8", "surrogatepass") for ids in encoded]
            new = {
                "n_tokens": pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(text).hexdigest() for text in decoded], pa.string()),
            }
        else:
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
            ids = np.frombuffer(b"".join(encoded), "<i4")
            new = {"token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))}
        yield pa.RecordBatch.from_arrays([batch.column("row"), *new.values()], ["row", *new])


def _encoded(docs: DataFrame, tokenizer: str, row: Column, digests: bool) -> DataFrame:
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    vocabulary = Vocabulary(content)
    words = sorted({piece for run in frequent_words(docs) for piece in _PIECES.findall(run)})
    lexicon = compile_lexicon(dict(zip(words, vocabulary.merge(words), strict=True)))
    rows = docs.select(row, F.col("text").cast("string").alias("text"))
    new = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "token_ids array<int>"
    task = partial(
        _encode_batches,
        tokenizer=spark.sparkContext.broadcast(content), lexicon=share_file(spark, lexicon), digests=digests,
    )
    encoded = rows.mapInArrow(task, with_row(new, rows))
    return encoded.select("row.*", *encoded.columns[1:])


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of every whole text under the tokenizer file ``tokenizer``."""
    return _encoded(docs, tokenizer, whole_row(docs, without=("token_ids",)), digests=False)


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per row: ``doc_id``, the number of ids, and hashes of the ids and of the text decoded from them."""
    return _encoded(docs, tokenizer, F.struct("doc_id").alias("row"), digests=True)


def document_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the tokenizer file in ``$TOKENIZER_DIR`` and decoded again, as digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encoding_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
