"""Byte-level BPE encoding and decoding with a public tokenizer file.

A text is cut into words by the tokenizer's pattern.  The distinct words are
walked in the order of a trie: each prefix has one last token, found from the
states of its own prefixes, so words that begin alike share that work and no
merge loop runs over whole words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KNOWN_WORDS = 600_000  # kept between batches by one Python worker


def _char_class(category: str, most: int) -> str:
    """Code point ranges of a general category up to ``most``, for use in [...]."""
    out, start = [], None
    for c in range(most + 2):
        inside = c <= most and unicodedata.category(chr(c))[0] == category
        if inside and start is None:
            start = c
        elif not inside and start is not None:
            out.append(f"\\U{start:08x}-\\U{c - 1:08x}")
            start = None
    return "".join(out)


def word_pattern(most: int = sys.maxunicode) -> re.Pattern:
    """The byte-level tokenizer's split: contractions, letters, numbers, other
    characters (each with one space before it), and white space.  It is right
    for texts without code points above ``most``."""
    letter, number = _char_class("L", most), _char_class("N", most)
    # Unicode White_Space
    space = r"\t-\r \x85\xa0  -     　"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: printable
    Latin-1 bytes as themselves, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A tokenizer read from its JSON description."""

    def __init__(self, description: str):
        spec = json.loads(description)
        byte = _byte_of_char()
        to_bytes = lambda token: bytes(byte[c] for c in token)
        model = spec["model"]
        self.id_of = {to_bytes(t): i for t, i in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(self.id_of[to_bytes(a)], self.id_of[to_bytes(b)]): (r, self.id_of[to_bytes(a + b)]) for r, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max(*self.id_of.values(), *self.special.values())
        self.token = [b""] * size
        for t, i in chain(self.id_of.items(), ((s.encode(), i) for s, i in self.special.items())):
            self.token[i] = t
        self.name = [str(i) for i in range(size)]
        self.longest = max(map(len, self.id_of))
        # Python matches classes within the basic plane several times faster.
        self.basic_words, self.all_words = word_pattern(0xFFFF).findall, word_pattern().findall
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.fits: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _merge(self, data: bytes) -> list[int]:
        """Tokens of a short byte string by its merges in rank order."""
        ids = [self.id_of[data[i : i + 1]] for i in range(len(data))]
        none = (len(self.rank), -1)
        while len(ids) > 1:
            (_, new), at = min((self.rank.get(p, none), i) for i, p in enumerate(zip(ids, ids[1:])))
            if new < 0:
                break
            ids[at : at + 2] = [new]
        return ids

    def _follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand after ``left`` (-1: at the start)."""
        key = (left + 1) * len(self.token) + right
        found = self.fits.get(key)
        if found is None:
            data = self.token[right] if left < 0 else self.token[left] + self.token[right]
            found = self.fits[key] = self._merge(data) == ([right] if left < 0 else [left, right])
        return found

    def split(self, text: str) -> list[str]:
        basic = text.isascii() or len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return self.basic_words(text) if basic else self.all_words(text)

    def learn(self, words: set[str]) -> None:
        """Encode new words.  Sorted, they are the leaves of their trie in
        depth-first order; ``last`` and ``length`` hold the states on the path
        from the root, and a word goes on from the path it shares."""
        id_of, fits, width, follows = self.id_of.get, self.fits.get, len(self.token), self._follows
        last, length, previous = [-1], [0], b""
        for data, word in sorted((w.encode("utf-8", "surrogatepass"), w) for w in words):
            shared, most = 0, min(len(data), len(previous))
            while shared < most and data[shared] == previous[shared]:
                shared += 1
            del last[shared + 1 :], length[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                for start in range(end - 1, max(-1, end - self.longest - 1), -1):
                    token = id_of(data[start:end])
                    if token is not None:
                        fit = fits((last[start] + 1) * width + token)
                        if fit or fit is None and follows(last[start], token):
                            break
                last.append(token)
                length.append(end - start)
            previous, ids, end = data, [], len(data)
            while end:
                ids.append(last[end])
                end -= length[end]
            self.known[word] = tuple(reversed(ids))

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text.  Special tokens written in a text count as such."""
        cut = []
        for text in texts:
            parts = self.specials.split(text) if self.specials else [text]
            cut.append([self.split(p) if i % 2 == 0 else p for i, p in enumerate(parts)])
        words = {w for parts in cut for p in parts[::2] for w in p}
        if len(self.known) + len(words) > MAX_KNOWN_WORDS:
            self.known.clear()
        self.learn(words - self.known.keys())
        for parts in cut:
            ids: list[int] = []
            for i, p in enumerate(parts):
                if i % 2:
                    ids.append(self.special[p])
                else:
                    ids.extend(chain.from_iterable(map(self.known.__getitem__, p)))
            yield ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, ByteBpe] = {}


def _tokenizer(description: str) -> ByteBpe:
    """One tokenizer for each Python worker."""
    if description not in _LOADED:
        _LOADED.clear()
        _LOADED[description] = ByteBpe(description)
    return _LOADED[description]


def _texts(column: pa.Array, size: int = 1 << 21) -> Iterator[list[str]]:
    """The column's texts in lists of about ``size`` characters; null is empty."""
    part, n = [], 0
    for text in column:
        part.append(text.as_py() or "")
        n += len(part[-1])
        if n >= size:
            yield part
            part, n = [], 0
    if part:
        yield part


def encode_documents(documents: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by commas), decoded_sha256 (of the
    text decoded from the ids) and, with ``with_ids``, token_ids.

    ``tokenizer`` is the path of a byte-level BPE description in JSON that the
    driver can read; its content goes to the tasks.  A null text is empty and
    has no tokens.
    """
    with open(tokenizer, encoding="utf-8") as f:
        description = documents.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file, of fixed size
    kind = documents.schema["doc_id"].dataType.simpleString()
    sha = lambda s: hashlib.sha256(s).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(description.value)
        for batch in batches:
            at = 0
            for texts in _texts(batch.column(1)):
                rows = [
                    (len(ids), sha(",".join(map(bpe.name.__getitem__, ids)).encode()), sha(bpe.decode(ids).encode()), ids if with_ids else None)
                    for ids in bpe.encode_batch(texts)
                ]
                n, a, b, ids = zip(*rows)
                columns = [batch.column(0).slice(at, len(texts)), pa.array(n, pa.int64()), pa.array(a), pa.array(b)]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names)
                at += len(texts)

    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, schema + ", token_ids array<int>" * with_ids)


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, by the tokenizer file
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)
