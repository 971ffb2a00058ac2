"""Passages that occur more than once in a corpus, found with suffix arrays and removed.

A passage counts as repeated if a string of ``length`` bytes starts at two or more places
of any texts. No task could sort the suffixes of a whole corpus, so equal strings are first
brought together. Every string of that length is named by the smallest hash among the
64-byte grams in it, its *anchor*, which equal strings share. Neighbouring strings mostly
have the same anchor and travel as one *run* of text. Runs whose anchor occurs once cannot
repeat. The others are sorted in blocks, each by one suffix array, where equal strings are
neighbours.

An anchor in very many different runs, such as a phrase that thousands of texts have in
common, is too much for one block. Its strings are grouped by more than the anchor: by most
of the bytes around it, then, where even these are very common, by all of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.filters import hash_filter, may_contain
from tessera.llm.suffix_array import suffix_array
from tessera.session import cut_lineage

#: Bytes of a gram, a power of two.
GRAM = 64
#: Bytes that a suffix array sorts at once, about, if they come from several groups.
BLOCK = 100_000
#: Bytes of the largest group that is sorted as a whole.
LARGEST_GROUP = 1_000_000
#: How much further apart from their anchor than others the strings of a group may start, once an anchor is divided.
NEARBY = 16


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash for every 64-byte gram of a text, given as bytes."""
    hashes = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    width, base = 1, np.uint64(0x9FB21C651E98DF25)
    with np.errstate(over="ignore"):
        while width < GRAM:
            hashes = hashes[:-width] * base + hashes[width:]
            base, width = base * base, 2 * width
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(32)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest value of every stretch of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = best(values[:-done], values[done:]), 2 * done
    return best(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of a text: first start, number of starts, anchor, and whether the anchor is in the run twice.

    Only in a run of the last kind can two of its own strings be equal.
    """
    width = length - GRAM + 1
    hashes = _gram_hashes(np.frombuffer(text, np.uint8))
    anchors = _sliding(hashes, width, np.minimum)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(np.append(starts, len(anchors)))
    # A gram is an anchor if it is as small as the largest anchor of the strings that hold it.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), anchors, np.zeros(width - 1, np.uint64)])
    grams = hashes[hashes == _sliding(padded, width, np.maximum)]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    places = np.diff(np.append(first, len(grams)))
    twice = places > 1 if len(places) == len(starts) else np.ones(len(starts), bool)
    return starts, counts, anchors[starts], twice


def _runs(texts: DataFrame, length: int, what: str, wanted: np.ndarray | None = None) -> DataFrame:
    """The runs of all texts: their ``anchor`` and ``twice``, and more by ``what`` is asked for.

    ``"anchors"`` gives no more; ``"places"`` adds ``digest``, ``key``, ``start`` and ``count`` for
    runs whose anchor passes the filter; ``"strings"`` adds ``digest`` and ``string`` for runs
    whose digest does.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1), strict=True):
                text = value.as_py()
                starts, counts, anchors, twice = anchored_runs(text, length)
                if what == "places":
                    kept = np.flatnonzero(may_contain(shared.value, anchors))
                    starts, counts, anchors, twice = starts[kept], counts[kept], anchors[kept], twice[kept]
                columns = {"anchor": anchors.view(np.int64), "twice": twice}
                if what != "anchors":
                    strings = [text[a : a + n + length - 1] for a, n in zip(starts.tolist(), counts.tolist(), strict=True)]
                    digests = np.array([xxhash.xxh64_intdigest(s) for s in strings], np.uint64)
                    columns["digest"] = digests.view(np.int64)
                if what == "places":
                    columns |= {"key": pa.array([key.as_py()] * len(starts), pa.binary()), "start": starts, "count": counts}
                if what == "strings":
                    kept = np.flatnonzero(may_contain(shared.value, digests))
                    columns = {name: values[kept] for name, values in columns.items()}
                    columns["string"] = pa.array([strings[k] for k in kept], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "anchor bigint, twice boolean"
    schema += {
        "anchors": "",
        "places": ", digest bigint, key binary, start bigint, count bigint",
        "strings": ", digest bigint, string binary",
    }[what]
    return texts.mapInArrow(cut, schema)


def equal_strings(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """All strings of ``length`` bytes in ``texts``, each group of equal ones as pairs of text number and offset."""
    sizes = np.array([len(text) + 1 for text in texts])
    firsts = np.cumsum(sizes) - sizes
    flat = b"\0".join(texts) + b"\0"
    symbols = np.frombuffer(flat, np.uint8).astype(int) + 2
    symbols[firsts + sizes - 1] = 1  # between texts; the end of all is lowest
    order = np.array(suffix_array([*symbols.tolist(), 0]))[1:]
    owner = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(flat)) - firsts[owner]
    order = order[offset[order] + length < sizes[owner[order]]]
    groups, before = [], b""
    for at, text, place in zip(order.tolist(), owner[order].tolist(), offset[order].tolist(), strict=True):
        string = flat[at : at + length]
        if string != before:
            groups.append([])
            before = string
        groups[-1].append((text, place))
    return groups


def _hopeful_pieces(strings: list[bytes], length: int) -> Iterator[tuple[int, int, bytes]]:
    """The parts of ``strings`` that could repeat among them, as number, offset and bytes.

    A string of ``length`` bytes can only repeat if the grams that cover it do.
    """
    hashes = [_gram_hashes(np.frombuffer(string, np.uint8)) for string in strings]
    ordered = np.sort(np.concatenate(hashes))
    repeated = np.append(np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), np.uint64(2**64 - 1))
    covering = [*range(0, length - GRAM, GRAM), length - GRAM]
    for number, string in enumerate(strings):
        own = repeated[np.searchsorted(repeated, hashes[number])] == hashes[number]
        starts = len(string) - length + 1
        hopeful = np.logical_and.reduce([own[k : k + starts] for k in covering])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hopeful.view(np.int8), [0]])))
        for a, b in edges.reshape(-1, 2).tolist():
            yield number, a, string[a : b + length - 1]


def nearby_strings(run: bytes, anchor: int, length: int, nearby: int) -> Iterator[tuple[int, int, bytes]]:
    """Divide the strings of a run by how far before their anchor they start, in steps of ``nearby``.

    Gives the first start and the number of starts of each part, and a name that equal strings share:
    a digest of the bytes that all strings starting so far from this anchor have in common.
    """
    anchors = np.flatnonzero(_gram_hashes(np.frombuffer(run, np.uint8)) == np.uint64(anchor % 2**64))
    starts = np.arange(len(run) - length + 1)
    places = anchors[np.searchsorted(anchors, starts)]
    steps = (places - starts) // nearby
    firsts = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 0) | (np.diff(steps) != 0)]))
    ends = np.append(firsts[1:], len(starts))
    for first, end, place, step in zip(*(a.tolist() for a in (firsts, ends, places[firsts], steps[firsts])), strict=True):
        farthest = min((step + 1) * nearby - 1, length - GRAM)
        common = run[place - step * nearby : place - farthest + length]
        yield first, end - first, xxhash.xxh3_128_digest(common, seed=step)


def _divided(runs: DataFrame, length: int, nearby: int) -> DataFrame:
    """The parts of runs (see :func:`nearby_strings`) with their ``name``, and their bytes unless each is a single string.

    ``runs`` and the result have anchor, digest, copies, at (where the part starts in the run) and string.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for anchor, digest, copies, at, run in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for first, count, name in nearby_strings(run, anchor, length, nearby):
                    part = run[first : first + count + length - 1] if nearby > 1 else None
                    rows.append((anchor, digest, copies, at + first, part, name))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*RUN, "name"])

    return runs.select(*RUN).mapInArrow(cut, "anchor bigint, digest bigint, copies bigint, at bigint, string binary, name binary")


#: Columns of runs whose strings are compared.
RUN = ["anchor", "digest", "copies", "at", "string"]


def _repeats_of_common_anchors(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Compare the strings of anchors with too much text for one block.

    Returns the parts of runs that are left to sort, with the ``name`` of their group, and the
    repeated strings found: ``anchor, digest, start, count``.
    """
    parts = cut_lineage(_divided(runs, length, NEARBY).withColumn("content", F.sha2("string", 256)))
    # Parts that occur again as a whole are settled; one of each kind is compared with the others of its name.
    kinds = cut_lineage(
        parts.groupBy("name", "content").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("anchor", "digest", "at")).alias("one"), F.any_value("string").alias("string")
        )
    )
    whole = parts.join(kinds.where("copies > 1").select("name", "content"), ["name", "content"]).where("copies = 1")
    groups = kinds.groupBy("name").agg(
        F.count("*").alias("kinds"), F.min("copies").alias("fewest"), F.sum(F.octet_length("string")).alias("size")
    )
    unsettled = kinds.join(groups.where("kinds > 1 and fewest = 1").select("name", "size"), "name")
    unsettled = cut_lineage(unsettled.select("one.*", "copies", "string", "name", "size"))
    single = cut_lineage(_divided(unsettled.where(F.col("size") > LARGEST_GROUP), length, 1).drop("string"))
    again = single.groupBy("name").agg(F.sum("copies").alias("total")).where("total > 1").select("name")
    strings = single.where("copies = 1").join(again, "name").select("anchor", "digest", "at", F.lit(1).cast("bigint").alias("count"))
    found = whole.select("anchor", "digest", "at", (F.octet_length("string") - length + 1).cast("bigint").alias("count"))
    return unsettled.where(F.col("size") <= LARGEST_GROUP).select(*RUN, "name"), found.unionByName(strings).withColumnRenamed("at", "start")


def _sorted_blocks(runs: DataFrame, length: int) -> DataFrame:
    """Sort runs in blocks: the ``start`` and ``count`` of repeated strings in each run, by ``anchor`` and ``digest``.

    ``runs`` has ``name`` and the columns ``RUN``. Rows with one name are neighbours and compared with each other.
    """

    def settled(block: list[tuple]) -> Iterator[tuple]:
        pieces: dict[bytes, list[tuple[int, int]]] = {}
        for number, at, piece in _hopeful_pieces([row[5] for row in block], length):
            pieces.setdefault(piece, []).append((number, at))
        if not pieces:
            return
        copies = [sum(block[number][3] for number, _ in places) for places in pieces.values()]
        again = [np.zeros(len(piece) - length + 1, np.int8) for piece in pieces]
        for group in equal_strings(list(pieces), length):
            if sum(copies[piece] for piece, _ in group) > 1:
                for piece, at in group:
                    again[piece][at] = 1
        for piece, places in enumerate(pieces.values()):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], again[piece], [0]]))).reshape(-1, 2).tolist()
            for number, first in places:
                _, anchor, digest, _, at, _ = block[number]
                for a, b in edges:
                    yield anchor, digest, at + first + a, b - a

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(block: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*settled(block), strict=True)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "digest", "start", "count"])

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        block: list[tuple] = []
        size = 0
        for _, group in groupby(rows, lambda row: row[0]):
            members = list(group)
            added = sum(len(row[5]) for row in members)
            if block and size + added > BLOCK:
                yield told(block)
                block, size = [], 0
            block += members
            size += added
        if block:
            yield told(block)

    ordered = runs.select("name", *RUN).repartition("name").sortWithinPartitions("name")
    return ordered.mapInArrow(read, "anchor bigint, digest bigint, start bigint, count bigint")


def find_repeated_passages(texts: DataFrame, length: int = 200) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: ``key``, ``start`` and ``count``.

    ``texts`` has a binary ``key`` that equal texts share, and the UTF-8 bytes ``text``. Equal texts
    repeat each other, and their places are listed for each of them.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    texts = texts.select("key", "text").where(F.octet_length("text") >= length)
    anchors = _runs(texts, length, "anchors").groupBy("anchor").agg(F.count("*").alias("n"), F.bool_or("twice").alias("twice"))
    wanted = hash_filter(anchors.where("n > 1 or twice").select("anchor"))
    runs = cut_lineage(_runs(texts, length, "places", wanted))

    one = F.min(F.struct("key", "start", "count")).alias("one")
    kinds = cut_lineage(runs.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.bool_or("twice").alias("twice"), one))
    # Runs that occur again as a whole are settled; single ones are sorted with all others of their anchor.
    whole = runs.join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select("key", "start", "count")
    groups = (
        kinds.groupBy("anchor")
        .agg(
            F.count("*").alias("kinds"),
            F.count_if(F.col("copies") == 1).alias("single"),
            F.bool_or(F.col("twice") & (F.col("copies") == 1)).alias("own"),
            F.sum(F.col("one.count") + length).alias("size"),
        )
        .where("single > 0 and (kinds > 1 or own)")
        .select("anchor", (F.col("size") > LARGEST_GROUP).alias("common"))
    )
    unsettled = cut_lineage(kinds.join(groups, "anchor"))
    strings = _runs(texts, length, "strings", hash_filter(unsettled.select("digest"))).dropDuplicates(["anchor", "digest"])
    compared = unsettled.join(strings.select("anchor", "digest", "string"), ["anchor", "digest"]).withColumn("at", F.lit(0).cast("bigint"))
    by_anchor = F.unhex(F.hex("anchor")).alias("name")
    if unsettled.where("common").isEmpty():
        places = cut_lineage(_sorted_blocks(compared.select(*RUN, by_anchor), length))
    else:
        compared = cut_lineage(compared)
        divided, found = _repeats_of_common_anchors(compared.where("common"), length)
        blocks = compared.where("not common").select(*RUN, by_anchor).unionByName(divided)
        places = cut_lineage(_sorted_blocks(blocks, length)).unionByName(found)
    sorted_out = places.join(unsettled.where("copies = 1").select("anchor", "digest", "one"), ["anchor", "digest"]).select(
        F.col("one.key").alias("key"), (F.col("one.start") + F.col("start")).alias("start"), places["count"]
    )
    return whole.unionByName(sorted_out)


def drop_repeated_passages(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True
) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers, from all its places.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches), ``kept_sha256`` and, with ``keep_text``, the remaining bytes as ``kept``, which may
    cut through a character. Strings are judged on the texts as they came.

    A null text counts as empty, and texts shorter than ``length`` stay whole. Rows that repeat a
    text repeat each other. Other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))
    rows = rows.select("doc_id", "text", F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("key"))
    spans = find_repeated_passages(rows, length).groupBy("key").agg(F.collect_set(F.struct("start", "count")).alias("spans"))
    # Stored, so that adaptive execution can split the copies of a very common text.
    spans = cut_lineage(spans)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, stretches, digests, kept = [], [], [], [], []
            for value, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                text, parts, end, n = value.as_py(), [], 0, 0
                for start, last in sorted((s["start"], s["start"] + s["count"] + length - 1) for s in found or ()):
                    if start > end or not n:
                        parts.append(text[end:start])
                        n += 1
                    end = max(end, last)
                parts.append(text[end:])
                rest = b"".join(parts)
                sizes.append(len(text))
                gone.append(len(text) - len(rest))
                stretches.append(n)
                digests.append(hashlib.sha256(rest).hexdigest())
                kept.append(rest)
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, gone, stretches)), pa.array(digests, pa.string())]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            if keep_text:
                columns.append(pa.array(kept, pa.binary()))
                names.append("kept")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * keep_text
    return rows.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(removed, schema)
