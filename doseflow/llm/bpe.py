"""Byte-level BPE encoding and decoding of text columns.

A word's merges are found with a segment tree over the ranks of its adjacent pairs: the
root holds the leftmost pair of lowest rank, and each merge updates three leaves, so a
word of n bytes takes O(n log n) however long it is.  The trees of many short words are
kept side by side in arrays and merge at the same time.  Workers keep the ids of recent
words, because most words of a corpus recur.

The ids equal those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same pattern for texts of Latin letters, for the faster standard matcher.
L, N, S = r"A-Za-zªµºÀ-ÖØ-öø-ʯ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")
LATIN = re.compile("[\0-ʯ]*")
# Characters whose Unicode class has been stable; other texts are split by the tokenizer
# library itself, whose Unicode tables may be older or newer than those of ``regex``.
STABLE = re.compile("[\0-՗֐-߿ऀ-౛ -⁰₠-₿"
                    "℀-↋←-⏿─-⟿　-ヿ㐀-鿿"
                    "가-힣！-ﾟ\U0001f300-\U0001f64f]*")
CACHED_WORDS = 1 << 18
TEXTS_AT_ONCE = 256
SHORT_WORD = 64
NO_PAIR = 1 << 62


def byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies spell the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of words, computed when first asked for; long words are not kept."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word)
        if len(word) <= SHORT_WORD:
            self[word] = ids
        return ids


class BytePairTokenizer:
    """Encoder and decoder of one byte-level BPE vocabulary (the JSON text of its file)."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model, as_byte = parts["model"], byte_characters()
        vocab: dict[str, int] = model["vocab"]
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in parts["added_tokens"])])
        self.byte_ids = [0] * 256
        self.pieces = [b""] * self.size
        for token, i in vocab.items():
            self.pieces[i] = bytes(as_byte[c] for c in token)
            if len(token) == 1:
                self.byte_ids[as_byte[token]] = i
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[left] * self.size + vocab[right]] = len(self.merged)
            self.merged.append(vocab[left + right])
        self.pairs = np.array(sorted(self.rank), dtype=np.int64)
        self.pair_ranks = np.array([self.rank[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.merged_ids = np.array(self.merged, dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        for content, i in self.special.items():
            self.pieces[i] = content.encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.words = WordIds(self.encode_word)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Merge the bytes of one word, leftmost lowest-rank pair first."""
        ids = list(map(self.byte_ids.__getitem__, word.encode()))
        n = len(ids)
        if n == 1:
            return tuple(ids)
        rank, size = self.rank.get, self.size
        # Leaf n + i holds rank * n + i of the pair that starts at symbol i; a node holds
        # the smaller of its two children, so the root tells which pair to merge next.
        tree = [NO_PAIR] * (2 * n)
        for i in range(n - 1):
            found = rank(ids[i] * size + ids[i + 1])
            if found is not None:
                tree[n + i] = found * n + i
        for i in range(n - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (root := tree[1]) != NO_PAIR:
            i = root % n
            gone = after[i]
            ids[i] = merged = self.merged[root // n]
            ids[gone] = -1
            after[i] = right = after[gone]
            left = before[i]
            changed = [(gone, NO_PAIR)] if tree[n + gone] != NO_PAIR else []
            found = None
            if right < n:
                before[right] = i
                found = rank(merged * size + ids[right])
            changed.append((i, NO_PAIR if found is None else found * n + i))
            if left >= 0:
                found = rank(ids[left] * size + merged)
                if found is not None or tree[n + left] != NO_PAIR:
                    changed.append((left, NO_PAIR if found is None else found * n + left))
            for at, value in changed:
                at += n
                tree[at] = value
                while at > 1:
                    other = tree[at ^ 1]
                    if other < value:
                        value = other
                    at >>= 1
                    if tree[at] == value:
                        break
                    tree[at] = value
        return tuple([x for x in ids if x >= 0])

    def encode_words(self, words: list[str]) -> None:
        """Encode many short words at once and keep their ids."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            if (n := len(data := word.encode())) <= SHORT_WORD:
                by_width.setdefault(max(2, 1 << (n - 1).bit_length()), []).append((word, data))
        for width, group in by_width.items():
            ids = self._merge_side_by_side([data for _, data in group], width)
            flat, at = ids[ids >= 0].tolist(), 0
            for (word, _), n in zip(group, (ids >= 0).sum(axis=1).tolist()):
                self.words[word] = tuple(flat[at:at + n])
                at += n

    def _merge_side_by_side(self, words: list[bytes], width: int) -> np.ndarray:
        """Ids of words of at most ``width`` bytes, one row each; -1 where a symbol was merged away.

        The trees are those of :meth:`encode_word`, one per row.  Column ``width`` stands
        for "no symbol", also when it is reached as -1.
        """
        count, lengths = len(words), np.array([len(w) for w in words])
        rows = np.arange(count)
        ids = np.full((count, width + 1), -1, dtype=np.int64)
        ids[:, :width][np.arange(width) < lengths[:, None]] = np.array(self.byte_ids)[
            np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        after[rows, lengths - 1] = width
        before = np.tile(np.arange(-1, width), (count, 1))

        def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
            key = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            return np.where(self.pairs[at] == key, self.pair_ranks[at] * width + place, NO_PAIR)

        tree = np.full((count, 2 * width), NO_PAIR, dtype=np.int64)
        tree[:, width:] = leaf(ids[:, :-1], ids[:, 1:], np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] != NO_PAIR]):
            found, i = np.divmod(tree[rows, 1], width)
            gone, left, merged = after[rows, i], before[rows, i], self.merged_ids[found]
            right = after[rows, gone]
            ids[rows, i], ids[rows, gone] = merged, -1
            after[rows, i], before[rows, right] = right, i
            tree[rows, width + gone] = NO_PAIR
            tree[rows, width + i] = leaf(merged, ids[rows, right], i)
            # Without a left neighbour, the first leaf is written again as it is.
            ahead = np.where(left >= 0, left, i)
            tree[rows, width + ahead] = np.where(left >= 0, leaf(ids[rows, left], merged, left), tree[rows, width + i])
            nodes = [width + gone, width + i, width + ahead]
            for _ in range(width.bit_length() - 1):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        return ids[:, :width]

    def encode_texts(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of several texts; their new words are encoded together."""
        plain = [None if self.special_pattern.search(t) else self.split(t) for t in texts]
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        self.encode_words(list(set().union(*(p for p in plain if p)).difference(self.words)))
        for text, words in zip(texts, plain):
            if words is None:
                yield self.encode(text)
            else:
                yield list(chain.from_iterable(map(self.words.__getitem__, words)))

    def split(self, text: str) -> list[str]:
        if LATIN.fullmatch(text):
            return LATIN_PATTERN.findall(text)
        if STABLE.fullmatch(text):
            return PATTERN.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; strings of special tokens become those tokens."""
        ids: list[int] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                ids.extend(chain.from_iterable(map(self.words.__getitem__, self.split(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer_of(spec: str) -> BytePairTokenizer:
    """One tokenizer per worker process and vocabulary."""
    return BytePairTokenizer(spec)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_bpe(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, as ``array<int>``.

    ``vocabulary`` is the path of a tokenizer JSON file on the driver, which is sent to
    the executors once.  A null text counts as empty and gives an empty array.
    """
    spec = spark.sparkContext.broadcast(read_spec(vocabulary))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_of(spec.value)
        for texts in batches:
            parts = (texts.slice(i, TEXTS_AT_ONCE) for i in range(0, len(texts), TEXTS_AT_ONCE))
            ids = chain.from_iterable(tokenizer.encode_texts([t or "" for t in part.to_pylist()])
                                      for part in parts)
            yield pa.array(ids, pa.list_(pa.int32()), size=len(texts))

    return encode(text)


def decode_bpe(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """Text of an id column; null ids give an empty text.

    Ids that do not form valid UTF-8 decode with replacement characters.
    """
    spec = spark.sparkContext.broadcast(read_spec(vocabulary))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_of(spec.value)
        for rows in batches:
            flat = rows.flatten().to_numpy(zero_copy_only=False)
            lengths = rows.value_lengths().fill_null(0).to_pylist()
            texts, at = [], 0
            for n in lengths:
                texts.append(tokenizer.decode(flat[at:at + n].tolist()))
                at += n
            yield pa.array(texts, pa.string())

    return decode(ids)


def encode_and_decode(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, decoded): each text's ids, and the text that these ids decode to.

    Both steps run in one worker, which returns a few hundred documents at a time.
    """
    spec = spark.sparkContext.broadcast(read_spec(vocabulary))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(spec.value)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                ids = list(tokenizer.encode_texts([t or "" for t in part["text"].to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.list_(pa.int32())),
                     pa.array(map(tokenizer.decode, ids), pa.string(), size=len(ids))],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(convert, "doc_id long, ids array<int>, decoded string")


def run_bpe_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_and_decode(spark, docs, vocabulary or default_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
