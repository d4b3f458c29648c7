"""Byte-pair encoding of whole texts as a stream, and decoding back to text.

The encoder reads a word symbol by symbol and never revisits what it has read.
For each position it keeps the one token that ends there in the encoding of
everything before it. Two neighbouring tokens belong to an encoding exactly if
no merge across their border comes before the merges that built them, which a
few lookups decide. A later token can start at most one token length back, so
once all chains of tokens from the last ``lookahead`` positions meet, the
tokens before that point are final and leave the buffer. Memory therefore
doesn't grow with the length of a word or text.

Tokenizer files are JSON files of the tokenizers library with a BPE model that
marks word ends, such as ``word_bpe_49k.json``. Ids equal that library's with
``add_special_tokens=False``. A NULL text is encoded as an empty one.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType

from glint.llm.tables import read_text_table

DEFAULT_FILE = "word_bpe_49k.json"
#: Words whose tokens are remembered by each Python worker.
REMEMBERED_WORDS = 400_000
#: Symbols of an unfinished word that are buffered before final tokens are given out.
BUFFERED_SYMBOLS = 1024


class TokenizerFile(NamedTuple):
    """What a tokenizer file says, small enough to send to every task."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    added: dict[str, int]
    word_end: str
    pattern: str


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_tokenizer(path: str) -> TokenizerFile:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
    split = spec["pre_tokenizer"]["pretokenizers"][0]
    if spec["model"]["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or not split.get("invert") or spec["decoder"]:
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    added = {x["content"]: x["id"] for x in spec["added_tokens"]}
    # In this format \s means Unicode white space, which excludes the separators U+001C to U+001F.
    pattern = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
    return TokenizerFile(spec["model"]["vocab"], merges, added, spec["model"]["end_of_word_suffix"] or "", pattern)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Encoder:
    """Turns texts into token ids."""

    def __init__(self, file: TokenizerFile):
        self.file = file
        ids = file.ids
        self._pairs = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(file.merges)}
        # How a token looks at its left and at its right edge while it is being
        # built: (token, rank of the merge that ends it), the whole token first.
        never = len(file.merges)
        self._left_edge: dict[int, list[tuple[int, int]]] = {}
        self._right_edge: dict[int, list[tuple[int, int]]] = {}
        # Tokens that encoding can make, and the lengths of those with the same last three symbols.
        self._usable: dict[str, int] = {}
        lengths: dict[str, set[int]] = {}
        for token in (t for t in ids if t not in file.added):
            self._left_edge[ids[token]] = self._right_edge[ids[token]] = [(ids[token], never)]
            if len(token.removesuffix(file.word_end)) == 1:
                self._keep(token, lengths)
        for rank, (a, b) in enumerate(file.merges):
            x, y, new = ids[a], ids[b], ids[a + b]
            # A merge that another one always forestalls never makes its token.
            if not self._merges_across(x, y, rank):
                self._keep(a + b, lengths)
            self._left_edge[new] = [(new, never), (x, rank), *self._left_edge[x][1:]]
            self._right_edge[new] = [(new, never), (y, rank), *self._right_edge[y][1:]]
        #: Symbols after which a token can no longer change: the longest token's length.
        self.lookahead = max(map(max, lengths.values()))
        self._lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        self._bytes = byte_characters()
        self._words = regex.compile(file.pattern)
        self._added = re.compile("|".join(f"({re.escape(x)})" for x in file.added)) if file.added else None
        self._fits: dict[tuple[int, int], bool] = {}
        self._known = _Remembered(self._encode_word)

    def _keep(self, token: str, lengths: dict[str, set[int]]) -> None:
        self._usable[token] = self.file.ids[token]
        plain = token.removesuffix(self.file.word_end)
        lengths.setdefault(plain[-3:] + token[len(plain) :], set()).add(len(plain))

    def _merges_across(self, left: int, right: int, before: int) -> bool:
        """Whether a merge ranked below ``before`` would join the two tokens' edges while they are built."""
        for a, end_a in self._right_edge[left]:
            for b, end_b in self._left_edge[right]:
                rank = self._pairs.get((a, b), before)
                # Of equal merges the leftmost goes first: the one that ends a, but not the one that ends b.
                if rank < before and rank < end_a and rank <= end_b:
                    return True
        return False

    def _last_token(self, text: str, end: int, tail: str, ends: dict[int, tuple[int, int]]) -> tuple[int, int]:
        """The token that ends at ``end`` in the encoding of the text before, and its length.

        ``ends`` has what is known of other positions. At position 0 it has the
        token before the text, or -1 at the start of a word.
        """
        # Tokens of one or two symbols are listed under their own, shorter endings.
        for known in (3, 2, 1):
            for size in self._lengths.get(text[end - known : end] + tail, ()) if known <= end else ():
                start = end - size
                token = self._usable.get(text[start:end] + tail) if start >= 0 else None
                if token is None:
                    continue
                before = ends.get(start)
                if before is None:
                    before = ends[start] = self._last_token(text, start, "", ends)
                pair = before[0], token
                fits = self._fits.get(pair)
                if fits is None:
                    fits = self._fits[pair] = pair[0] < 0 or not self._merges_across(*pair, len(self._pairs))
                if fits:
                    return token, size
        raise ValueError("the vocabulary lacks a symbol")

    def stream_word(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one word given as byte characters, each soon after it is final."""
        source = iter(symbols)
        text, ends = "", {0: (-1, 0)}
        held = next(source, "")
        while held:
            text += held + "".join(islice(source, BUFFERED_SYMBOLS - 1))
            held = next(source, "")
            # Position by position, so that each search finds the earlier positions known.
            for end in range(max(ends) + 1, len(text) + bool(held)):
                ends[end] = self._last_token(text, end, "", ends)
            if not held:
                ends[len(text)] = self._last_token(text, len(text), self.file.word_end, ends)
                break
            live = set(range(max(0, len(text) - self.lookahead + 1), len(text) + 1))
            while len(live) > 1:
                last = max(live)
                live.remove(last)
                live.add(last - ends[last][1])
            final = live.pop()
            yield from self._chain(ends, final)
            text, ends = text[final:], {end - final: found for end, found in ends.items() if end >= final}
            ends[0] = (ends[0][0], 0)
        yield from self._chain(ends, len(text))

    @staticmethod
    def _chain(ends: dict[int, tuple[int, int]], end: int) -> list[int]:
        found = []
        while end:
            token, size = ends[end]
            found.append(token)
            end -= size
        return found[::-1]

    def _encode_word(self, word: str) -> list[int]:
        text = "".join([self._bytes[b] for b in word.encode()])
        if len(text) > 64:
            return list(self.stream_word(text))
        ends = {0: (-1, 0)}
        ends[len(text)] = self._last_token(text, len(text), self.file.word_end, ends)
        return self._chain(ends, len(text))

    def _encode_plain(self, text: str) -> Iterable[int]:
        # Each capital sigma becomes the same small letter, wherever it stands in its word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return chain.from_iterable(map(self._known.__getitem__, self._words.findall(text)))

    def encode(self, text: str) -> list[int]:
        if self._added is None or not self._added.search(text):
            ids = list(self._encode_plain(text))
        else:
            ids, at = [], 0
            for found in self._added.finditer(text):
                ids += [*self._encode_plain(text[at : found.start()]), self.file.added[found[0]]]
                at = found.end()
            ids += self._encode_plain(text[at:])
        for memory in (self._known, self._fits):
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        return ids


class _Remembered(dict):
    """Tokens of words seen before; long words are encoded anew each time."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> list[int]:
        found = self._encode(text)
        if len(text) <= 64:
            self[text] = found
        return found


class Decoder:
    """Turns token ids back into text, piece by piece.

    ``vocabulary_text`` gives the tokens as the tokenizers library prints them
    for files without a decoder: as they stand in the vocabulary, separated by
    single spaces. ``stream`` gives the words they spell.
    """

    def __init__(self, file: TokenizerFile):
        self._tokens = {i: t for t, i in {**file.ids, **file.added}.items()}
        self._values = {c: b for b, c in enumerate(byte_characters())}
        self._end = file.word_end
        self._added = set(file.added.values())

    def vocabulary_text(self, ids: Iterable[int]) -> str:
        return " ".join(map(self._tokens.__getitem__, ids))

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Whole characters as soon as their last byte is known, and a space after each word."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self._tokens[i]
            if i in self._added:
                yield machine.decode(b"", True) + token + " "
                continue
            ends = bool(self._end) and token.endswith(self._end)
            spelled = bytes(self._values[c] for c in (token[: -len(self._end)] if ends else token))
            yield machine.decode(spelled, ends) + " " * ends
        yield machine.decode(b"", True)


_coders: dict[str, tuple[Encoder, Decoder]] = {}


def _coder(path: str, file) -> tuple[Encoder, Decoder]:
    """The coder of a broadcast file, built once for each Python worker."""
    if path not in _coders:
        # The content comes as a plain tuple, which workers can read without this package on their path.
        content = TokenizerFile(*file.value)
        _coders[path] = Encoder(content), Decoder(content)
    return _coders[path]


def encode_documents(docs: DataFrame, tokenizer: str | None = None, column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` in place of any column of that name."""
    path = tokenizer or default_tokenizer()
    file = docs.sparkSession.sparkContext.broadcast(tuple(read_tokenizer(path)))
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _coder(path, file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = pa.array([encoder.encode(x.as_py() or "") for x in rows[column]], pa.list_(pa.int32()))
                yield pa.record_batch([*rows.columns, ids], names=[*batch.schema.names, "token_ids"])

    return docs.mapInArrow(encode, StructType(list(docs.schema)).add("token_ids", ArrayType(IntegerType())))


def digest_round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """For each document the number of tokens and digests of its ids and of the text decoded from them."""
    path = tokenizer or default_tokenizer()
    file = docs.sparkSession.sparkContext.broadcast(tuple(read_tokenizer(path)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coder(path, file)
        written = {i: str(i) for i in encoder.file.ids.values()} | {i: str(i) for i in encoder.file.added.values()}
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for x in batch["text"]:
                ids = encoder.encode(x.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(sha(" ".join(map(written.__getitem__, ids))))
                text_sha.append(sha(decoder.vocabulary_text(ids)))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = StructType([docs.schema["doc_id"]]).add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def token_digests_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document under the default tokenizer."""
    return digest_round_trip(read_text_table(spark, root, "documents"))


def encode_kept_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as token ids, ready for training."""
    return encode_documents(docs).select("doc_id", "source", "lang", "token_ids")
