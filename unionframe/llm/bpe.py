"""Exact byte-pair encoding by dynamic programming over prefixes.

For every prefix of a byte string, its encoding ends in exactly one token.
That token is found from left to right: an automaton over the vocabulary gives
all tokens that the prefix ends with, and of those only one leaves a shorter
prefix whose own last token may stand beside it.  Two tokens may stand side by
side if no merge would ever have joined bytes across their border.  Following
the stored tokens back from the end gives the ids, without replaying merges.

The vocabulary's split pattern never joins white space to what stands before
it, so a text is cut into short chunks first; a chunk that occurs again is not
encoded again.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from unionframe.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# Recent chunks that a worker remembers; as many older ones stay until it is full.
REMEMBERED_CHUNKS = 350_000

# The published split pattern of the vocabulary.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space as the vocabulary's pattern counts it; Python adds four separators.
_SPACE = r"[^\S\x1c-\x1f]"
CHUNKS = re.compile(rf" ?(?:\S|[\x1c-\x1f])+|{_SPACE}+(?!\S|[\x1c-\x1f])|{_SPACE}+")


def byte_letters() -> list[str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BytePairEncoder:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.token_bytes = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        # For each merge its place in the list; for each joined token the place and the parts.
        self._merge_place: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        for place, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self._merge_place[pair] = place
            self._made.setdefault(ids[left + right], (place, *pair))
        self._beside: dict[tuple[int, int], bool] = {}
        # Merges were learnt from text, so the bytes of a joined token merge into that token.
        # Strings hold one letter for each byte here.
        joined = ((self.token_bytes[i].decode("latin-1"), i) for i in ids.values())
        self._tokens = {t: i for t, i in joined if len(t) == 1 or i in self._made}
        self._endings = ahocorasick.Automaton()
        for token, i in self._tokens.items():
            self._endings.add_word(token, (len(token), i))
        self._endings.make_automaton()
        self._chunks: dict[str, tuple[str, bytes]] = {}
        self._older_chunks: dict[str, tuple[str, bytes]] = {}

    def _may_stand_beside(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens would leave exactly these two.

        Both tokens are taken apart in reverse order of their merges.  At each
        step the two parts that touch the border existed together until the
        merge just undone; an earlier merge of these parts would have come first.
        """
        pair, before, answer = left << 32 | right, len(self._merge_place), True
        while True:
            if self._merge_place.get((left, right), before) < before:
                answer = False
                break
            made_left, made_right = self._made.get(left), self._made.get(right)
            if made_left is None and made_right is None:
                break
            if made_right is None or (made_left is not None and made_left[0] > made_right[0]):
                before, _, left = made_left
            else:  # of equal merges the leftmost comes first, so one across the border would have won
                before, right = made_right[0] + 1, made_right[1]
        if len(self._beside) > 2_000_000:
            self._beside.clear()
        self._beside[pair] = answer
        return answer

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of the split pattern."""
        text = piece.encode().decode("latin-1")
        whole = self._tokens.get(text)
        if whole is not None:
            return [whole]
        last: list[int | None] = [None] * (len(text) + 1)
        length = [0] * (len(text) + 1)
        beside = self._beside
        for end, (size, token) in self._endings.iter(text):
            end += 1
            if last[end] is None:
                if end > size:
                    before = last[end - size]
                    fits = beside.get(before << 32 | token)
                    if fits is None:
                        fits = self._may_stand_beside(before, token)
                    if not fits:
                        continue
                last[end], length[end] = token, size
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= length[end]
        return ids[::-1]

    def _chunk(self, chunk: str) -> tuple[str, bytes]:
        """Ids and decoded bytes of a chunk that is not among the recent ones."""
        found = self._older_chunks.get(chunk)
        if found is None:
            pieces = PIECES.findall(chunk)
            if len(pieces) == 1:
                ids = self.encode_piece(chunk)
                found = ",".join(map(str, ids)), b"".join(map(self.token_bytes.__getitem__, ids))
            else:
                parts = [self._chunks.get(piece) or self._chunk(piece) for piece in pieces]
                found = ",".join([ids for ids, _ in parts]), b"".join([decoded for _, decoded in parts])
        if len(self._chunks) >= REMEMBERED_CHUNKS:
            self._older_chunks, self._chunks = self._chunks, {}
        if len(chunk) <= 64:
            self._chunks[chunk] = found
        return found

    def encode_decode(self, text: str) -> tuple[str, str]:
        """Ids as decimal numbers joined by commas, and the text decoded from them."""
        ids, decoded, at = [], [], 0
        for special in [*self._special_pattern.finditer(text), None]:
            for chunk in CHUNKS.findall(text, at, special.start() if special else len(text)):
                found = self._chunks.get(chunk) or self._chunk(chunk)
                ids.append(found[0])
                decoded.append(found[1])
            if special:
                i, at = self.special[special[0]], special.end()
                ids.append(str(i))
                decoded.append(self.token_bytes[i])
        return ",".join(ids), b"".join(decoded).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> BytePairEncoder:
    """One encoder per worker process, kept between tasks."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        encoder = BytePairEncoder(json.load(f))
    gc.freeze()  # the vocabulary stays for good, so the collector need not visit it again
    return encoder


def encode_round_trip(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text and decode it again.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library, readable on the driver; Spark sends it to the executors.  Returns
    ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every input row; NULL
    text counts as empty, other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            counts, id_hashes, text_hashes = [], [], []
            for value in batch.column(1):
                ids, decoded = encoder.encode_decode(value.as_py() or "")
                counts.append(ids.count(",") + 1 if ids else 0)
                id_hashes.append(hashlib.sha256(ids.encode()).hexdigest())
                text_hashes.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_hashes), pa.array(text_hashes)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_encode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all ``documents``; the vocabulary's folder is in ``TOKENIZER_DIR``."""
    docs = read_table(spark, tables_dir, "documents")
    return encode_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
