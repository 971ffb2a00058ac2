"""Byte-pair encoding as a streaming transducer, and its inverse.

A word is encoded from left to right. The merge list bounds how many symbols to the
right can still change a token (its *sufficient lookahead*); tokens further back are
stable and leave the transducer at once, so memory does not grow with the word. Words
are independent of each other, so short ones are remembered in a table of fixed size.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words remembered by each Python worker; the table starts anew when it is full.
REMEMBERED_WORDS = 200_000
#: Longer words are not remembered.
REMEMBERED_LENGTH = 64
#: Decoded tokens that are hashed at once.
PIECE_TOKENS = 4_096


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, get the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary file of the byte-level kind with word ends: the text form it expects, its merges and its ids.

    ``definition`` is the JSON text of the file. Texts are brought to Unicode form NFC and
    lower case; white space only separates words.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes_of = {c: b for b, c in enumerate(byte_symbols())}
        self.symbols = str.maketrans(dict(enumerate(byte_symbols())))
        self.lookahead = self.sufficient_lookahead(pairs)
        self.longest = max(map(len, self.ids))
        self.remembered: dict[str, tuple[int, str, str]] = {}
        self.most_remembered = remembered

    def sufficient_lookahead(self, pairs: Iterable[tuple[str, str]]) -> int:
        """Symbols after a token's end that can decide whether the token stands.

        A token is taken from the left only by a later merge with a right neighbour. That
        neighbour must exist by then, which its own right neighbours may prevent by earlier
        merges, and so on; every step goes to an earlier merge, so one pass in merge order
        adds up the longest such chain.
        """
        taken: dict[str, int] = {}  # by token: reach of what can take it from its right, so far
        made: dict[str, int] = {}  # by token: reach beyond its end of what can prevent it
        for left, right in pairs:
            reach = max(made.get(right, 0), taken.get(right, 0))
            token = left + right
            made[token] = max(made.get(token, 0), reach)
            length = len(right.removesuffix(self.end) if self.end else right) or 1
            taken[left] = max(taken.get(left, 0), length + reach)
        return max([1, *taken.values(), *made.values()])

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges in order of rank, the leftmost first."""
        ranks, last = self.ranks, len(self.ranks)
        while len(symbols) > 1:
            found = [ranks.get(pair, last) for pair in zip(symbols, symbols[1:], strict=False)]
            low = min(found)
            if low == last:
                break
            left, right = symbols[at := found.index(low)], symbols[at + 1]
            out = symbols[:at]
            while at < len(symbols):
                if symbols[at] == left and at + 1 < len(symbols) and symbols[at + 1] == right:
                    out.append(left + right)
                    at += 2
                else:
                    out.append(symbols[at])
                    at += 1
            symbols = out
        return symbols

    def word_tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, given its symbols one by one; each token leaves as soon as it is stable."""
        window: list[str] = []
        most = 2 * self.lookahead + 4 * self.longest
        for symbol in symbols:
            # The last symbol is held back, for it carries the mark of the word's end.
            if len(window) > most:
                held = 0
                settled = len(window) - 1 - self.lookahead
                for token in self._merged(window[:-1]):
                    if held + len(token) > settled:
                        break
                    held += len(token)
                    yield token
                window = window[held:]
            window.append(symbol)
        if window:
            window[-1] += self.end
            yield from self._merged(window)

    def _word(self, word: str) -> tuple[int, str, str]:
        """Count, ids and tokens of a word, both joined by spaces."""
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        tokens = [t for t in self.word_tokens(symbols) if t in self.ids]
        found = len(tokens), " ".join([str(self.ids[t]) for t in tokens]), " ".join(tokens)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.remembered) >= self.most_remembered:
                self.remembered.clear()
            self.remembered[word] = found
        return found

    def pieces(self, text: str) -> Iterator[tuple[int, str, str]]:
        """For every word or special token of a text: the number of tokens, their ids and the tokens themselves."""
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                yield 1, str(self.special[part]), part
                continue
            # Sigma has one lower-case form here, whatever its place in a word.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            remembered = self.remembered
            for word in self.words.findall(plain):
                yield remembered.get(word) or self._word(word)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return [int(i) for _, ids, _ in self.pieces(text) for i in ids.split()]

    def spaced(self, ids: Sequence[int]) -> Iterator[str]:
        """The tokens of ``ids`` with a space between them, some thousand at a time."""
        for start in range(0, len(ids), PIECE_TOKENS):
            yield " " * (start > 0) + " ".join(map(self.tokens.__getitem__, ids[start : start + PIECE_TOKENS]))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text of ``ids``, in pieces: word ends become spaces.

        Bytes go through an incremental UTF-8 reader, which holds back an unfinished
        character until its last byte arrives and puts U+FFFD for bytes that form none.
        """
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.tokens[i]
            if token in self.special:
                yield reader.decode(b"", True) + token
                reader.reset()
                continue
            ended = bool(self.end) and token.endswith(self.end)
            body = token.removesuffix(self.end) if ended else token
            yield reader.decode(bytes(self.bytes_of[c] for c in body) + b" " * ended)
        yield reader.decode(b"", True)


@lru_cache(maxsize=2)
def _loaded(definition: str) -> WordBpe:
    return WordBpe(definition)


def encode_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Encode every text and decode it again.

    ``vocabulary`` is the path of the vocabulary file on the machine that starts the job;
    its content, a few megabytes, travels with the tasks. Returns ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by spaces) and ``decoded_sha256`` (of the
    tokens that the ids stand for, joined by spaces), and with ``keep_ids`` the ids themselves as ``token_ids``.

    A null text counts as empty, and an empty text has no tokens. Repeated rows give
    repeated results; other columns of ``docs`` are ignored, whatever their names.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for batch in batches:
            counts, ids_digests, text_digests, all_ids = [], [], [], []
            for text in batch.column(1):
                found = list(bpe.pieces(text.as_py()))
                ids = " ".join([piece[1] for piece in found])
                counts.append(sum([piece[0] for piece in found]))
                ids_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                numbers = list(map(int, ids.split()))
                decoded = hashlib.sha256()
                for piece in bpe.spaced(numbers):
                    decoded.update(piece.encode())
                text_digests.append(decoded.hexdigest())
                if keep_ids:
                    all_ids.append(numbers)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string())]
            columns.append(pa.array(text_digests, pa.string()))
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(encoded, schema + ", token_ids array<int>" * keep_ids)
