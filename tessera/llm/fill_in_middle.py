"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two token boundaries into prefix, middle and suffix, and the middle is
moved to the end, behind markers. The offsets of all boundaries are held in a learned rank
index: straight segments predict the offset of the k-th boundary to within a fixed error,
and one stored byte for each boundary makes the prediction exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Furthest that a segment may lie from an offset, so that what is left over fits into a signed byte.
MOST_ERROR = 120
#: Boundaries that a segment is first tried on; each further step is twice as long.
FIRST_STEP = 256
#: Characters of output collected before they leave the task.
BATCH_CHARS = 1 << 24


def token_boundaries(text: str) -> np.ndarray:
    """Offsets, in code points, of the starts of all tokens and of the text's end.

    A token is a run of the letters A-Z and a-z, or any other single character.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (points | 32) - np.uint32(97) < 26
    inside = np.zeros(len(points) + 1, bool)
    inside[1:-1] = letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


@dataclass(frozen=True)
class RankIndex:
    """Straight segments over the ranks of ascending offsets, with what each prediction lacks."""

    first_ranks: np.ndarray
    first_offsets: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @staticmethod
    def fit(offsets: np.ndarray, most_error: int = MOST_ERROR) -> RankIndex:
        """Cover all offsets with segments, each as long as its error bound allows.

        A segment starts at an offset and goes on while one slope stays within
        ``most_error`` of every offset passed.
        """
        starts, slopes = [], []
        at = 0
        while at < len(offsets):
            low, high, end, step = -np.inf, np.inf, at + 1, FIRST_STEP
            while end < len(offsets):
                ranks = np.arange(end, min(end + step, len(offsets))) - at
                rises = offsets[end : end + step] - offsets[at]
                lows = np.maximum(np.maximum.accumulate((rises - most_error) / ranks), low)
                highs = np.minimum(np.minimum.accumulate((rises + most_error) / ranks), high)
                fits = int(np.searchsorted(lows > highs, True))
                if fits:
                    low, high = lows[fits - 1], highs[fits - 1]
                end += fits
                if fits < len(ranks):
                    break
                step *= 2
            starts.append(at)
            slopes.append((low + high) / 2 if end > at + 1 else 0.0)
            at = end
        first_ranks = np.array(starts, np.int64)
        index = RankIndex(first_ranks, offsets[first_ranks], np.array(slopes), np.zeros(len(offsets), np.int8))
        # Worked out with the same arithmetic as a prediction, so that the two always add up.
        left_over = offsets - index._predict(np.arange(len(offsets)))
        return RankIndex(first_ranks, index.first_offsets, index.slopes, left_over.astype(np.int8))

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        rise = np.rint(self.slopes[segment] * (ranks - self.first_ranks[segment]))
        return self.first_offsets[segment] + rise.astype(np.int64)

    def offset(self, rank: int) -> int:
        """The offset of that rank, exactly."""
        return int(self._predict(np.array([rank]))[0]) + int(self.residuals[rank])


@dataclass(frozen=True)
class Rearranged:
    """A text in its new form; the lengths, in code points, are None for a plain one."""

    tokens: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def rearrange(
    text: str, draws: tuple[int, int, int, int], percent: int = 90, suffix_first_percent: int = 20
) -> Rearranged:
    """Cut ``text`` where the first two draws say, and move its middle to the end.

    The third draw decides whether the text is rearranged at all (``percent`` of all texts
    are), the fourth whether the suffix comes first (``spm``) or the prefix (``psm``). An
    empty text and one that holds a marker stay ``plain``.
    """
    offsets = token_boundaries(text)
    n = len(offsets) - 1
    if not text or draws[2] % 100 >= percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return Rearranged(n, "plain", None, None, text)
    index = RankIndex.fit(offsets)
    first, second = (index.offset(rank) for rank in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return Rearranged(n, form, first, second - first, output)


def restore(output: str, form: str) -> str:
    """The text from which :func:`rearrange` made ``output``."""
    if form == "plain":
        return output
    between = SUFFIX if form == "psm" else PREFIX
    first, rest = output[len(PREFIX) :].split(between, 1)
    second, middle = rest.split(MIDDLE, 1)
    return first + middle + second if form == "psm" else second + middle + first


def draws_of(doc_id: int, seed: int) -> tuple[int, int, int, int]:
    """Four numbers of 32 bits that depend on nothing but the id and the seed."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return tuple(int(digest[at : at + 8], 16) for at in range(0, 32, 8))


SCHEMA = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, restored_sha256 string"


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Rearrange every text for training on its middle.

    Returns one row per input row: ``doc_id``, ``n`` (tokens), ``form`` (``plain``, ``psm`` or
    ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain), ``output``, and
    ``restored_sha256``, the digest of the text rebuilt from the output and its form.

    The cuts depend on the id and ``seed`` alone, so a task that runs again makes the same
    ones, and rows that repeat an id and text give equal results. A null text counts as empty,
    and an empty text stays plain; a null id draws like the text ``None``. A text is worked on
    as a whole, however long, with a few bytes of memory for each of its characters. An empty
    table gives an empty result; other columns are ignored, whatever their names.
    """
    names = ["doc_id", *[field.split()[0] for field in SCHEMA.split(", ")]]

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size = 0, 0
            columns: list[list] = [[] for _ in names[1:]]
            for row, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1), strict=True)):
                done = rearrange(text.as_py(), draws_of(doc_id.as_py(), seed), percent, suffix_first_percent)
                restored = hashlib.sha256(restore(done.output, done.form).encode()).hexdigest()
                values = done.tokens, done.form, done.prefix_chars, done.middle_chars, done.output, restored
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
                size += len(done.output)
                if size < BATCH_CHARS and row < batch.num_rows - 1:
                    continue
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, row + 1 - start), *arrays], names)
                start, size = row + 1, 0
                columns = [[] for _ in names[1:]]

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(moved, f"doc_id {kind}, {SCHEMA}")
