"""Documents that contain benchmark passages, found by greedy string tiling.

Tiling marks the longest passages two texts share, whatever their order, so a
benchmark text is also found when its sentences were rearranged. Only documents that
share seeds (runs of a few words) with the benchmark are tiled, and of these only the
stretches around the seeds leave the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.filters import hash_filter, may_contain
from tessera.session import cut_lineage

WORD = re.compile(r"\w+")
#: Multiplier of the rolling hash over word hashes, modulo 2**64.
ROLL = 0x9FB21C651E98DF25


def words(text: str) -> list[str]:
    """The words of a text without case and punctuation."""
    return WORD.findall(text.lower())


def seeds(tokens: list[str], width: int, known: dict[str, int]) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``width`` words. ``known`` remembers the hashes of words."""
    if len(tokens) < width:
        return np.zeros(0, np.uint64)
    for token in set(tokens).difference(known):
        known[token] = xxhash.xxh64_intdigest(token)
    hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    n = len(tokens) - width + 1
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(ROLL) + hashes[k : k + n]
    return rolled


def _longest_shared(item: list, text: list, least: int) -> tuple[int, list[tuple[int, int]]]:
    """Length and places of the longest runs that both lists share. A None never matches."""

    def shared(width: int) -> list[tuple[int, int]]:
        base, modulus = 1_000_003, (1 << 61) - 1
        top = pow(base, width - 1, modulus)

        def rolled(tokens: list) -> Iterator[tuple[int, int]]:
            value = filled = 0
            for at, token in enumerate(tokens):
                if token is None:
                    value = filled = 0
                    continue
                if filled == width:
                    value -= hash(tokens[at - width]) * top
                    filled -= 1
                value = (value * base + hash(token)) % modulus
                filled += 1
                if filled == width:
                    yield value, at - width + 1

        places: dict[int, list[int]] = {}
        for value, at in rolled(item):
            places.setdefault(value, []).append(at)
        return [
            (a, b)
            for value, b in rolled(text)
            for a in places.get(value, ())
            if item[a : a + width] == text[b : b + width]
        ]

    found, low, high = [], least, len(item)
    while low <= high:
        width = (low + high) // 2
        if matches := shared(width):
            found, low = matches, width + 1
        else:
            high = width - 1
    return low - 1, found


def tiled_words(item: list[str], fragments: list[list[str]], least: int) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``least`` or more words of a text.

    Again and again, the longest runs that both sides share are marked, and no word is
    marked twice on either side.
    """
    rest: list = list(item)
    text: list = [word for fragment in fragments for word in [*fragment, None]]
    covered = 0
    while True:
        width, matches = _longest_shared(rest, text, least)
        if not matches:
            return covered
        for a, b in matches:
            if None not in rest[a : a + width] and None not in text[b : b + width]:
                rest[a : a + width] = text[b : b + width] = [None] * width
                covered += width


def _stretches(texts: DataFrame, width: int, known_bits: np.ndarray | None) -> DataFrame:
    """For every text with a seed in the filter: its ``seeds`` and the ``fragments`` they span.

    ``texts`` has the columns id and text; without a filter, every seed counts,
    as often as the text has it.
    """
    shared = None if known_bits is None else texts.sparkSession.sparkContext.broadcast(known_bits)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            ids, hashes, fragments = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = words(text.as_py())
                if len(known) > 500_000:
                    known.clear()
                rolled = seeds(tokens, width, known)
                if shared is not None:
                    at = np.flatnonzero(may_contain(shared.value, rolled))
                else:
                    at = np.arange(len(rolled))
                if not len(at):
                    continue
                # Seeds that overlap or touch belong to one fragment.
                breaks = np.flatnonzero(np.diff(at) > width) + 1
                starts, ends = at[np.append(0, breaks)], at[np.append(breaks - 1, len(at) - 1)] + width
                ids.append(row)
                hashes.append((rolled if shared is None else np.unique(rolled[at])).view(np.int64))
                fragments.append([tokens[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
            columns = [
                pa.array(ids, batch.column(0).type),
                pa.array(hashes, pa.list_(pa.int64())),
                pa.array(fragments, pa.list_(pa.list_(pa.string()))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "seeds", "fragments"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scanned, f"id {kind}, seeds array<bigint>, fragments array<array<string>>")


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    least_words: int = 5,
    coverage: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark text of which it holds at least the share ``coverage``.

    Returns ``doc_id``, ``item_id``, ``n_words`` (of the benchmark text), ``n_covered`` (those
    in shared runs of ``least_words`` or more words) and ``coverage``. Case and punctuation
    do not matter.

    Null texts count as empty. Benchmark texts shorter than ``least_words`` cannot be found.
    Every row of either table is a text of its own; repeated rows give one result for each
    different pair of ids. Other columns are ignored, whatever their names. If either table
    is empty, so is the result.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    items = _stretches(items, least_words, None).select(
        F.col("id").alias("item_id"), "seeds", F.element_at("fragments", 1).alias("item")
    )
    items = cut_lineage(items.dropDuplicates(["item_id", "item"]).withColumn("item_key", F.monotonically_increasing_id()))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hits = _stretches(texts, least_words, hash_filter(items.select(F.explode("seeds")))).withColumn("key", F.monotonically_increasing_id())
    hits = cut_lineage(hits)

    wanted = items.select("item_key", F.size("item").alias("n_words"), F.explode("seeds").alias("seed"))
    wanted = wanted.groupBy("item_key", "n_words", "seed").agg(F.count("*").alias("places"))
    # A seed covers as many words as it is long at each of its places, so pairs with too few shared seeds need no tiling.
    pairs = (
        hits.select("key", F.explode("seeds").alias("seed"))
        .join(wanted, "seed")
        .groupBy("key", "item_key")
        .agg(F.sum("places").alias("shared"), F.first("n_words").alias("n_words"))
        .where(F.col("shared") * least_words >= F.col("n_words") * coverage)
        .select("key", "item_key")
    )

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            sizes = [(len(item), tiled_words(item, fragments, least_words)) for item, fragments in rows]
            columns = [pa.array([s[k] for s in sizes], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns], ["doc_id", "item_id", "n_words", "n_covered"]
            )

    compared = (
        pairs.join(hits.select("key", F.col("id").alias("doc_id"), "fragments"), "key")
        .join(items.select("item_key", "item_id", "item"), "item_key")
        .select("doc_id", "item_id", "item", "fragments")
    )
    kinds = {name: kind for name, kind in compared.dtypes}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, n_words bigint, n_covered bigint"
    share = (F.col("n_covered") / F.col("n_words")).alias("coverage")
    return (
        compared.mapInArrow(tiled, schema)
        .where(F.col("n_covered") >= F.col("n_words") * coverage)
        .groupBy("doc_id", "item_id", "n_words")
        .agg(F.max("n_covered").alias("n_covered"))
        .select("*", share)
    )


def drop_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", coverage: float = 0.8
) -> DataFrame:
    """Keep the documents without benchmark texts, with all their columns.

    Rows without an id stay only if no other row without one holds a benchmark text.
    """
    leaks = find_benchmark_leaks(docs, benchmark, id_col, text_col, coverage=coverage)
    # Null ids are compared as equal, unlike in an ordinary anti-join.
    leaks = leaks.select(F.col("doc_id").alias("leaked_id")).distinct().alias("leaks")
    kept = docs.alias("docs")
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("leaks.leaked_id"))
    return kept.join(leaks, same, "left_anti").select("docs.*")
