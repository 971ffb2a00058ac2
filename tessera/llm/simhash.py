"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import cut_lineage

#: Hashes whose bits are counted at once, which bounds the memory for a very long text.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is set if
    more than half of the hashes of all shingles, repeats included, have it. A text
    with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {kind}, fingerprint bigint")


def _close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of ``node`` ids whose fingerprints differ in at most ``max_bits`` bits.

    Of two fingerprints within the radius, one 32-bit half differs in at most half the
    radius. So every fingerprint emits, for either half, all variants of that half within
    half the radius; they meet the unchanged halves of the others in a shuffle, and the
    pairs that collide are verified over all 64 bits. Fingerprints are distinct here, so
    one of them has at most as many partners as its ball has points, however large a
    group of near copies is.
    """
    masks = [sum(1 << b for b in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(32), k)]
    low = F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("fingerprint", 32)
    # Bit 32 of the key tells the halves apart.
    halves = F.explode(F.array(low, high.bitwiseOR(F.lit(1 << 32)))).alias("key")
    centres = prints.select("node", "fingerprint", halves)
    variants = centres.select(
        F.col("node").alias("other"),
        F.col("fingerprint").alias("other_print"),
        "key",
        F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("mask"),
    ).select("other", "other_print", F.col("key").bitwiseXOR(F.col("mask")).alias("key"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_print")))
    return (
        centres.join(variants, "key")
        .where((F.col("fingerprint") < F.col("other_print")) & (distance <= max_bits))
        .select("node", "other")
    )


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex digits)
    and ``component_id``, the smallest id that can be reached, the row's own included.
    Other columns of ``docs`` are ignored, whatever their names.

    A null text counts as empty; all texts without words have fingerprint zero and are
    linked like any others. Rows without an id link nothing and have no component. Rows
    that repeat an id get equal results if their texts are equal. An empty table gives an
    empty result.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(_close_pairs(cut_lineage(nodes), max_bits))
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Keep of every group of near copies the document with the smallest id, with all its columns.

    Rows without an id stay, as do rows that repeat the id of the document that stays.
    """
    groups = near_copy_groups(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
