"""BPE encoding and decoding as streaming transducers with constant memory.

Merging reads a word as a stream. Whether a token is final depends on what
follows, but only so far: the merge list sets how many symbols to the right can
still change it (``MergeList.lookahead``). Tokens that end earlier than that are
emitted and forgotten, so a word may be of any length. Decoding turns each token
into bytes and the bytes into text through a state machine that holds at most one
unfinished character.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trestle.llm.columns import WHITE_SPACE, texts

#: Characters of text looked at together, words of which the ids are remembered,
#: and ids that are returned to Spark in one batch.
SEGMENT_CHARS, REMEMBERED_WORDS, BATCH_IDS = 1 << 16, 600_000, 1 << 20


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


@lru_cache
def character_class(name: str) -> str:
    """All characters of a Unicode class such as ``L``, as ranges for a regular expression.

    The ``tokenizers`` library is asked, since each version of Unicode adds letters
    and other packages may know more or fewer of them.
    """
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    # Of all characters in order, what remains are the unbroken ranges of the class.
    everything = "".join(chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000)
    ranges = Split(Regex(rf"\p{{{name}}}+"), "removed", invert=True).pre_tokenize_str(everything)
    return "".join(f"\\U{ord(held[0]):08x}-\\U{ord(held[-1]):08x}" for held, _ in ranges)


def word_pattern(tokenizer_json: str) -> str:
    """The regular expression by which a ``tokenizers`` file cuts text into words.

    Its Unicode classes, which stand inside brackets, are spelled out.
    """
    split = next(part for part in json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"] if part["type"] == "Split")
    cut = split["pattern"]["Regex"].replace(r"\s", WHITE_SPACE)
    for name in "LN":
        cut = cut.replace(rf"\p{{{name}}}", character_class(name))
    return cut


class MergeList:
    """The merges of a vocabulary, as pairs of token ids in order of priority."""

    def __init__(self, merges: list[tuple[int, int, int]], lengths: dict[int, int]):
        """``merges`` has (left, right, merged) ids; ``lengths`` the symbols in each token."""
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        self.merged = [merged for _, _, merged in merges]
        self.lengths = lengths
        self.lookahead = self._sufficient_lookahead(merges)

    def _sufficient_lookahead(self, merges: list[tuple[int, int, int]]) -> int:
        """How many symbols after its end can decide whether a token stands.

        A token t = ab stands once b stood when the two were merged, and until t
        is the left part of a merge with some y. Whether y stands can in turn
        depend on what follows y, but only through merges of higher priority, so
        one pass in order of priority finds the longest chain.
        """
        reach: dict[int, int] = {}
        for left, right, merged in merges:
            after = reach.get(right, 0)
            reach[left] = max(reach.get(left, 0), self.lengths[right] + after)
            reach[merged] = max(reach.get(merged, 0), after)
        return max(reach.values(), default=0)

    def merge(self, symbols: Iterable[int]) -> list[int]:
        """Apply all merges: always the one of highest priority, the leftmost first."""
        tokens = list(symbols)
        if len(tokens) > 64:
            return self._merge_long(tokens)
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            tokens[at : at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], tokens[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((tokens[at], tokens[at + 1]), none)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same with a queue of pairs, for time near-linear in the length."""
        n = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(self.ranks[pair], at, *pair) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, at, left, right = heapq.heappop(queue)
            other = after[at]
            if tokens[at] != left or other >= n or tokens[other] != right:
                continue
            tokens[at], tokens[other] = self.merged[rank], -1
            after[at] = after[other]
            if after[at] < n:
                before[after[at]] = at
            for one in (before[at], at):
                if one >= 0 and after[one] < n and (pair := (tokens[one], tokens[after[one]])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], one, *pair))
        return [token for token in tokens if token >= 0]

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a stream of symbols, emitted once no later symbol can change them.

        What is held grows to twice the lookahead, so each look settles about half of it.
        """
        symbols = iter(symbols)
        window = 2 * self.lookahead + 1
        held = list(islice(symbols, window))
        while len(held) == window:
            end = 0
            for token in self.merge(held):
                if end + self.lengths[token] + self.lookahead > len(held):
                    break
                end += self.lengths[token]
                yield token
            if not end:
                window += self.lookahead + 1
            held = held[end:]
            held += islice(symbols, window - len(held))
        yield from self.merge(held)


class WordBpe:
    """A word-level BPE tokenizer read from a ``tokenizers`` JSON file.

    Text is composed (NFC) and put in lower case, white space is dropped, and the
    last symbol of each word carries the end-of-word mark. Special tokens are
    recognized where their strings occur in the text.
    """

    def __init__(self, tokenizer_json: str, words: str | None = None):
        """``words`` is what ``word_pattern`` gives for the file, if that is known already."""
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.normalize = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.names = {number: name for name, number in vocab.items()} | {n: s for s, n in self.special.items()}
        alphabet = byte_alphabet()
        self.inner = [vocab[char] for char in alphabet]
        self.final = [vocab[char + suffix] for char in alphabet]
        self.suffix = suffix
        lengths = {number: len(name.removesuffix(suffix)) for name, number in vocab.items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = MergeList([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], lengths)
        self.word = re.compile(words or word_pattern(tokenizer_json))
        self.blank, self.unbroken = re.compile(f"[{WHITE_SPACE}]"), re.compile(f"[^{WHITE_SPACE}]+")
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.known = _Words(self)

    def _segments(self, text: str) -> Iterator[str]:
        """The text in pieces that end before white space, where no word is cut."""
        start = 0
        while len(text) - start > SEGMENT_CHARS:
            found = self.blank.search(text, start + SEGMENT_CHARS)
            if not found:
                break
            yield text[start : found.start()]
            start = found.start()
        yield text[start:]

    def encode(self, text: str) -> Iterator[Iterable[int]]:
        """The ids of a text, a run at a time."""
        for part in self.specials.split(text) if self.special else [text]:
            if part in self.special:
                yield (self.special[part],)
                continue
            for segment in self._segments(part):
                plain = segment.lower() if segment.isascii() else self.normalize(segment)
                yield chain.from_iterable(map(self.known.__getitem__, self.unbroken.findall(plain)))

    def encode_unbroken(self, text: str) -> tuple[int, ...]:
        """Ids of lower-case text without white space: of a word and the marks around it."""
        return tuple(chain.from_iterable(map(self.encode_word, self.word.findall(text))))

    def encode_word(self, word: str) -> tuple[int, ...]:
        data = word.encode("utf-8", "replace")
        symbols = chain(map(self.inner.__getitem__, data[:-1]), (self.final[data[-1]],))
        return tuple(self.merges.stream(symbols))

    def decoder(self, as_symbols: bool = False) -> Decoder:
        """A decoder to text, or to the vocabulary's own symbols with a blank between tokens.

        The second is what the ``tokenizers`` library gives for a file that
        declares no decoder.
        """
        if as_symbols:
            return Decoder({number: name.encode() for number, name in self.names.items()}, b" ")
        byte_of = {char: byte for byte, char in enumerate(byte_alphabet())}
        special = set(self.special.values())
        spelled = {}
        for number, name in self.names.items():
            word = name.removesuffix(self.suffix)
            ends = b" " if name.endswith(self.suffix) else b""
            spelled[number] = name.encode() if number in special else bytes(map(byte_of.__getitem__, word)) + ends
        return Decoder(spelled, b"")


class _Words(dict):
    """Ids of unbroken text seen before; forgotten when there is too much."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.bpe.encode_unbroken(word)
        if len(word) <= 64:
            self[word] = ids
        return ids


class Decoder:
    """Bytes of tokens to text, a run of ids at a time.

    Between calls it keeps only the first bytes of a character that is not
    complete. Bytes that form no character become U+FFFD.
    """

    def __init__(self, spelled: dict[int, bytes], between: bytes):
        self.spelled, self.between = spelled, between
        self.reset()

    def reset(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def push(self, ids: Iterable[int]) -> str:
        """The text that is certain once these ids have come."""
        data = self.between.join(map(self.spelled.__getitem__, ids))
        if not data:
            return ""
        if self.begun:
            data = self.between + data
        self.begun = True
        return self.state.decode(data)

    def finish(self) -> str:
        """What is left at the end of the stream; the decoder is then ready for another."""
        rest = self.state.decode(b"", final=True)
        self.reset()
        return rest


@lru_cache(maxsize=1)
def _worker_bpe(tokenizer_json: str, words: str) -> WordBpe:
    """The tokenizer of a worker, kept from one task to the next with the words it knows."""
    return WordBpe(tokenizer_json, words)


def encode_documents(docs: DataFrame, tokenizer_json: str, as_symbols: bool = False) -> DataFrame:
    """Token ids of every document and the text that they decode to.

    ``tokenizer_json`` is the content of a word-level BPE file; ``as_symbols`` is
    that of ``WordBpe.decoder``. A NULL text is empty and gives no ids. One row
    per row of ``docs``, none for an empty table. Columns: doc_id, token_ids, decoded.
    """

    words = word_pattern(tokenizer_json)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker_bpe(tokenizer_json, words)
        decoder = bpe.decoder(as_symbols)
        for batch in batches:
            start, ends, runs, decoded = 0, [0], [], []
            for at, text in enumerate(batch.column("text"), 1):
                count = ends[-1]
                pieces = []
                for run in bpe.encode(text.as_py()):
                    ids = list(run)
                    runs.append(np.array(ids, np.int32))
                    pieces.append(decoder.push(ids))
                    count += len(ids)
                pieces.append(decoder.finish())
                decoded.append("".join(pieces))
                ends.append(count)
                if count >= BATCH_IDS or at == batch.num_rows:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(runs)))
                    ids_of = batch.column("doc_id").slice(start, at - start)
                    yield pa.RecordBatch.from_arrays([ids_of, lists, pa.array(decoded, pa.string())], names=["doc_id", "token_ids", "decoded"])
                    start, ends, runs, decoded = at, [0], [], []

    return texts(docs).mapInArrow(each, "doc_id bigint, token_ids array<int>, decoded string")
