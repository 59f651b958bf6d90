"""Byte-level BPE encoding of whole columns: a depth-first walk over shared prefixes.

In byte-pair encoding the tokens of a prefix are those of a shorter prefix plus one last
token, and a token may follow another exactly if the two, written together, are encoded
as these two.  So one number per prefix, its last token, describes its encoding.  The
distinct words of a batch of texts are walked in sorted order, which is the depth-first
order of their trie: the last tokens along the path to the previous word stay on a
stack, and only bytes after the common prefix are worked out.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.arrow import add_columns

# How byte-level BPE vocabularies split texts into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes that a task's memory for encoded words may take; then it starts anew.  An entry takes
# about ENTRY_BYTES besides its text.
REMEMBERED_BYTES = 1 << 26
ENTRY_BYTES = 200


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others, in
    order, as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _tokens(parsed: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of the plain and of the special tokens of a ``tokenizers`` BPE file."""
    to_byte = _byte_of_character()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    return {bytes(map(to_byte.__getitem__, token)): i
            for token, i in parsed["model"]["vocab"].items() if token not in special}, special


class Vocabulary:
    """Tokens, merge ranks and special tokens of a ``tokenizers`` BPE file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        to_byte = _byte_of_character()
        self.ids, self.special = _tokens(parsed)
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.ranks, self.halves = {}, {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            pair = tuple(bytes(map(to_byte.__getitem__, x)) for x in pair)
            self.ranks[pair] = rank
            self.halves.setdefault(pair[0] + pair[1], pair)
        # All ends of tokens, and whether they are tokens themselves.
        self.endings = {token[i:]: False for token in self.ids for i in range(1, len(token))} \
            | dict.fromkeys(self.ids, True)
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at the token's first (0) or last (1) byte while it is put
        together, from that byte to the token, each with the rank of the merge that ends it."""
        found = [(token, math.inf)]
        while token in self.halves:
            pair = self.halves[token]
            token = pair[side]
            found.append((token, self.ranks[pair]))
        return found[::-1]

    def follows(self, first: bytes, second: bytes) -> bool:
        """Whether the second token may come right after the first: while both are put
        together, no merge across their border comes before the next one inside."""
        if len(self.pairs) * ENTRY_BYTES > REMEMBERED_BYTES:
            self.pairs.clear()
        left, right = iter(self.edge(first, 1)), iter(self.edge(second, 0))
        (before, ends), (after, begins) = next(left), next(right)
        while True:
            across = self.ranks.get((before, after), math.inf)
            if across < ends and across <= begins:
                possible = False
                break
            if ends == begins == math.inf:
                possible = True
                break
            if ends <= begins:
                before, ends = next(left)
            else:
                after, begins = next(right)
        self.pairs[first, second] = possible
        return possible

    def encoded(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each distinct word with its token ids, packed as 32-bit numbers."""
        ending, fitting, packed = self.endings.get, self.pairs.get, self.packed
        path, last = b"", [b""]
        for word in sorted(words):
            shared = len(commonprefix((path, word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                longest = start = end - 1
                while start and (whole := ending(word[start - 1:end])) is not None:
                    start -= 1
                    if whole:
                        longest = start
                start, token = longest, word[longest:end]  # the longest mostly fits
                while start:
                    fits = fitting((last[start], token))
                    if fits or fits is None and self.follows(last[start], token):
                        break
                    start += 1
                    while not ending(word[start:end]):
                        start += 1
                    token = word[start:end]
                last.append(token)
            path, end, ids = word, len(word), []
            while end:
                ids.append(packed[last[end]])
                end -= len(last[end])
            yield word, b"".join(reversed(ids))


def _encoder(vocabulary: Vocabulary):
    """A function from texts to their token ids, with a memory for words."""
    split = regex.compile(WORD_PATTERN).findall
    specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") \
        if vocabulary.special else None
    unsafe = regex.compile(r" (?!\S)").search
    # Ids of words and of chunks; a chunk is what stands between two spaces, and is encoded
    # with the first of them. Words end there, unless white space follows a space.
    known: dict[str, bytes] = {}
    chunks: dict[str, bytes] = {}
    held = 0

    def pieces(text: str) -> list[str]:
        if specials is None or not specials.search(text):
            return split(text)
        parts = specials.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else split(part))]

    def joined(texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are split into words."""
        words = set(chain.from_iterable(texts)).difference(known)
        special = words & vocabulary.special.keys()
        known.update((s, vocabulary.special[s].to_bytes(4, "little")) for s in special)
        encoded = vocabulary.encoded([word.encode() for word in words - special])
        known.update((word.decode(), ids) for word, ids in encoded)
        return [b"".join(map(known.__getitem__, text)) for text in texts]

    def encode(texts: list[str | None]) -> tuple[list[np.ndarray]]:
        nonlocal held
        if held > REMEMBERED_BYTES:
            known.clear()
            chunks.clear()
            held = 0
        # A text's head is what stands before its first space, or all of an unsafe text.
        heads = [text or "" for text in texts]
        safe = ["" if unsafe(text) else text for text in heads]
        heads = [text.partition(" ")[0] if text else head for text, head in zip(safe, heads)]
        parts = pc.split_pattern(pa.array(safe, pa.large_string()), " ")
        coded, ends = parts.values.dictionary_encode(), parts.offsets.to_numpy()
        distinct = coded.dictionary.to_pylist()
        new = [chunk for chunk in distinct if chunk not in chunks]
        held += sum(2 * (ENTRY_BYTES + len(text)) for text in chain(new, heads))
        found = joined([pieces(" " + chunk) for chunk in new] + list(map(pieces, heads)))
        chunks.update(zip(new, found))
        packed = [*map(chunks.__getitem__, distinct), *found[len(new):]]

        # Lay the ids of the chunks out text by text, which holds no places for all texts at once.
        places = coded.indices.to_numpy().copy()
        places[ends[:-1]] = np.arange(len(distinct), len(packed))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        starts, ids = sizes.cumsum() - sizes, np.frombuffer(b"".join(packed), "<i4")

        def laid_out(own: np.ndarray) -> np.ndarray:
            lengths = sizes[own]
            after = lengths.cumsum()
            return ids[np.repeat(starts[own] - after + lengths, lengths) + np.arange(after[-1])]
        return [laid_out(places[a:b]) for a, b in pairwise(ends.tolist())],
    return encode


def read_definition(spark, path: str) -> str:
    """The text of a vocabulary file (a few MB); a plain path is a file of this machine."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str, text_column: str = "text",
           ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, special tokens recognised.

    A null or empty text has no tokens.  The new column replaces one of its name; all
    others stay.  ``definition`` is the content of a byte-level BPE file of the
    ``tokenizers`` library.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return add_columns(docs, [text_column], lambda: _encoder(Vocabulary(shared.value)),
                       f"`{ids_column}` array<int>", whole_batches=True)


def _decoder(tokens: dict[bytes, int], special: dict[str, int]):
    """A function from token ids to their text."""
    bytes_of = {i: token for token, i in tokens.items()} | {i: text.encode() for text, i in special.items()}
    return lambda ids: b"".join([bytes_of.get(i, b"") for i in ids]).decode(errors="replace")


def encode_and_decode(docs: DataFrame, definition: str, text_column: str = "text",
                      ids_column: str = "token_ids", decoded_column: str = "decoded") -> DataFrame:
    """What ``encode`` and then ``decode`` give, in one pass with one vocabulary per task."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        vocabulary = Vocabulary(shared.value)
        encoded, decoded = _encoder(vocabulary), _decoder(vocabulary.ids, vocabulary.special)

        def both(texts):
            ids, = encoded(texts)
            return ids, [decoded(own.tolist()) for own in ids]
        return both

    return add_columns(docs, [text_column], make,
                       f"`{ids_column}` array<int>, `{decoded_column}` string", whole_batches=True)


def decode(tokens: DataFrame, definition: str, ids_column: str = "token_ids",
           text_column: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each list of token ids, special tokens included.

    Null and empty lists give an empty text; bytes that are not UTF-8 become U+FFFD, and ids
    that the vocabulary lacks give nothing.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def make():
        decoded = _decoder(*_tokens(json.loads(shared.value)))
        return lambda ids: (decoded(ids or ()),)

    return add_columns(tokens, [F.col(ids_column)], make, f"`{text_column}` string")
