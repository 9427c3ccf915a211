"""Byte-pair encoding of whole texts as a bounded-lookahead transducer, and its decoder.

A merge can only change what stands to its left through a chain of merges
that compete for the same symbols, and ranks fall along such a chain. The
merge list therefore fixes how many characters behind a token can still
change it: :func:`lookahead`. A word is read through a window a few times
that long; tokens that end far enough before the window's end are final and
leave it, so memory stays constant however long a run of letters is.

Vocabulary files are those of the ``tokenizers`` library whose words carry an
end mark. Ids equal the library's, which also encodes the rare words with
characters newer than Python's tables. Words recur, so their ids are kept in a
bounded cache. Null texts count as empty: no tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from trackwise.llm.common import map_batches, read_table, utf8_view

END = "</w>"
#: Behaviour of the vocabulary's word splitter: contractions, letter runs, digits, the rest.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_NEVER = 1 << 60


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for their own byte, the others follow
    in order from code point 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


SYMBOLS = byte_symbols()
BYTES = {s: b for b, s in SYMBOLS.items()}


def symbols_of(piece: str) -> str:
    """A piece of text as byte symbols."""
    return piece.encode().decode("latin-1").translate(SYMBOLS)


def has_new_characters(chunk: bytes) -> bool:
    """Whether a chunk holds characters newer than Python's tables, whose case and class it lacks."""
    return not chunk.isascii() and any(
        unicodedata.category(c) == "Cn" for c in chunk.decode("utf-8", "replace"))


def split_pieces(chunk: bytes) -> list[str]:
    """The pieces of a chunk without blanks, normalized, in small letters, as byte symbols.

    Small letters are taken character by character, so a capital sigma gives
    the same letter anywhere in a word.
    """
    text = chunk.decode("utf-8", "replace")
    if text.isascii() and text.isprintable():  # such characters stand for themselves
        return [text.lower()] if text.isalpha() else PIECES.findall(text.lower())
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return [symbols_of(p) for p in PIECES.findall(text.lower())]


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many characters behind a token can still change it, at most.

    For each symbol, ``far`` holds how far behind its end the text matters for
    whether it is there after the merges so far. A merge of (a, b) makes a's
    fate depend on b, the new symbol's on both and b's on a.
    """
    far: dict[str, int] = {}
    for a, b in merges:
        size = len(b.removesuffix(END))
        of_a, of_b = far.get(a, 0), far.get(b, 0)
        far[a + b] = max(far.get(a + b, 0), of_b, of_a - size)
        far[a] = max(of_a, size + of_b)
        far[b] = max(of_b, of_a - size)
    return max(far.values(), default=0)


class Transducer:
    """Turns words into token ids with the merge list of a vocabulary file."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.ids: dict[str, int] = dict(spec["model"]["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.lookahead = lookahead(merges)
        self.window = 2 * self.lookahead + 4 * max(map(len, self.ids))
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None

    def _merged(self, parts: list[str]) -> list[str]:
        """Apply the merges to a short list of symbols, best rank first, leftmost first."""
        rank = self.ranks.get
        ranks = [rank(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), _NEVER)
        return parts

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, read symbol by symbol and emitted once nothing can change them."""
        held: list[str] = []
        for symbol in symbols:
            if len(held) == self.window:
                stable, used = self.window - self.lookahead, 0
                for token in self._merged(held.copy()):
                    if used + len(token) > stable:
                        break
                    yield token
                    used += len(token)
                del held[:used]
            held.append(symbol)
        if held:
            held[-1] += END
            yield from self._merged(held)

    def encode_chunk(self, chunk: bytes) -> list[int]:
        """Ids of a stretch of text without blanks."""
        if has_new_characters(chunk):
            return library_ids(self.path, chunk.decode("utf-8", "replace"))
        found: list[int] = []
        parts = [chunk]
        if self._split and b"<" in chunk:
            parts = [p.encode() for p in self._split.split(chunk.decode("utf-8", "replace"))]
        for part in parts:
            special = self.special.get(part.decode("utf-8", "replace")) if len(parts) > 1 else None
            if special is not None:
                found.append(special)
            else:
                found += [self.ids[t] for word in split_pieces(part) for t in self.word(word)]
        return found

    def word(self, word: str) -> Iterable[str]:
        """Tokens of a word; one that fits the window needs no streaming."""
        if len(word) > self.window:
            return self.tokens(word)
        return self._merged([*word[:-1], word[-1] + END])

    def encode(self, text: str) -> list[int]:
        return [i for chunk in text.encode().split() for i in self.encode_chunk(chunk)]


class Decoder:
    """Byte-to-text state machine: feed token ids, get the text that is complete so far.

    Its state is the bytes of an unfinished character. ``spelled`` gives every
    token as it stands in the vocabulary, parted by blanks, which is what the
    library prints for vocabularies without a decoder of their own; otherwise
    the text itself comes back, in small letters and with single blanks.
    """

    def __init__(self, names: dict[int, str], spelled: bool = False):
        self.names, self.spelled, self.started = names, spelled, False
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, token: int) -> str:
        name = self.names[token]
        if self.spelled:
            raw = (" " * self.started + name).encode()
        else:
            body = name.removesuffix(END)
            raw = bytes(BYTES[s] for s in body) + b" " * (body != name)
        self.started = True
        return self.state.decode(raw)

    def finish(self) -> str:
        """What is left of the text; the machine is then ready for another one."""
        self.started = False
        return self.state.decode(b"", final=True)


class ChunkCache(dict):
    """Values of text chunks, computed on first use.

    Holds ``limit`` chunks and as many from before them: when it is full, it
    starts anew, but chunks that turn up again come back without being
    computed, so frequent words stay.
    """

    def __init__(self, compute: Callable[[bytes], object], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit, self.before = compute, limit, {}

    def __missing__(self, chunk: bytes):
        value = self.before.get(chunk)
        if value is None:
            value = self.compute(chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.before = dict(self)
                self.clear()
            self[chunk] = value
        return value


_PER_PROCESS: dict[tuple[str, str], object] = {}


def kept(kind: str, path: str, build: Callable[[], object]):
    """What ``build`` returns, made once in each executor process."""
    if (kind, path) not in _PER_PROCESS:
        _PER_PROCESS[kind, path] = build()
    return _PER_PROCESS[kind, path]


def library_ids(path: str, text: str) -> list[int]:
    """Ids of a text by the ``tokenizers`` library itself, for what needs its own splitter."""
    def load():
        from tokenizers import Tokenizer
        whole = Tokenizer.from_file(path)
        whole.no_padding()
        whole.no_truncation()
        return whole

    return kept("whole library", path, load).encode(text, add_special_tokens=False).ids


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _digest_cache(path: str) -> ChunkCache:
    """Per chunk: how many tokens, their ids in decimal and their text, both blank-separated."""
    coder = Transducer(path)
    decoder = Decoder(coder.names, spelled=True)

    def digest(chunk: bytes) -> tuple[int, bytes, bytes]:
        ids = coder.encode_chunk(chunk)
        text = "".join(map(decoder.feed, ids)) + decoder.finish()
        return len(ids), " ".join(map(str, ids)).encode(), text.encode()

    return ChunkCache(digest)


def encode_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 sums of its ids and of the decoded text."""
    def digests(batches):
        cache = kept("digests", path, lambda: _digest_cache(path))
        for b in batches:
            data, starts, ends = utf8_view(b.column("text"))
            counts, of_ids, of_text = [], [], []
            for start, end in zip(starts.tolist(), ends.tolist()):
                found = [x for x in map(cache.__getitem__, data[start:end].tobytes().split())
                         if x[0]]
                number, ids, text = zip(*found) if found else ((), (), ())
                counts.append(sum(number))
                of_ids.append(hashlib.sha256(b" ".join(ids)).hexdigest())
                of_text.append(hashlib.sha256(b" ".join(text)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), digests,
                       f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str, folder: str | None = None
                           ) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary."""
    return encode_digests(read_table(spark, data_dir, "documents"),
                          vocabulary_path("word_bpe_49k.json", folder))
