"""Link documents whose word n-grams overlap, by token-combination prefixes.

Two sets of shingles that are similar enough share tokens among their first ones in any
common order. Rare tokens come first here and are looked up one by one. Where that leaves
frequent tokens to look up, as in documents made up of common passages, the prefix is
extended and pairs of frequent tokens are looked up instead, which far fewer documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.operators.joins import spread_join
from tessera.session import cut_lineage

#: Tokens in more documents than this are looked up in pairs.
FREQUENT = 50
#: Frequent tokens of a set that form pairs with each other, about: it bounds the pairs of a long text.
GROUP_TOKENS = 64
#: One of so many hashes is counted to find the sets that can have a similar one at all.
SAMPLED = 4
#: Tables of ids with so many rows, about 20 MB, are sent to all tasks instead of shuffling token lists to them.
SENT_ROWS = 1 << 20
#: Words of 64 bits in the mark of a set: each token flips one of their bits.
MARK_WORDS = 8
#: Columns of a set, and their names for the one that it is compared with.
OTHER = {"node": "other", "size": "other_size", "before": "other_before"}
#: An odd number that spreads hashes over all bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct word n-grams of a UTF-8 text.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words than ``words`` is one shingle; a text without words has none.
    """
    found = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    shingles = np.zeros(len(found) - width + 1 if found else 0, np.uint64)
    for k in range(width):
        shingles = (shingles ^ hashes[k : k + len(shingles)]) * SPREAD
        shingles ^= shingles >> np.uint64(32)
    return np.unique(shingles)


def _spare(size: int, percent: int) -> int:
    """Most elements that a set of that size can lack in a similar one."""
    return size * (100 - percent) // 100


def lookup_keys(
    size: int, counts: np.ndarray, tokens: np.ndarray, percent: int, frequent: int = FREQUENT
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar sets have at least one in common, and how many tokens come before each.

    ``tokens`` are the unsigned hashes of a set of ``size`` that other sets have too, and
    ``counts`` the number of sets with each. Similar sets miss few of each other's tokens, so
    one more token than that, by itself, must be common to both. A group of frequent tokens
    of which all pairs are keys counts for one token less than it has. Which group a token
    is in depends on the size of the set; near a border, the keys of both sides are given.

    Two sets first meet in a key before which neither has a token of the other. So what comes
    before it limits how much they can have in common. Pairs only count the set's own tokens.
    """
    # Tokens of no other set come first in the order and take up the prefix without a key.
    own = size - len(tokens)
    need = _spare(size, percent) + 1 - own
    if need <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    order = np.lexsort((tokens, counts))
    tokens = tokens[order]
    rare = int(np.searchsorted(counts[order], frequent, side="right"))
    keys = [tokens[: min(rare, need)]]
    need -= len(keys[0])
    if need > 0:
        smallest, largest = size * percent // 100, -(-size * 100 // percent)
        for level in range((smallest // GROUP_TOKENS).bit_length(), (largest // GROUP_TOKENS).bit_length() + 1):
            keys.append(_pair_keys(tokens[rare:], need, level))
    before = np.full(sum(map(len, keys)), own)
    before[: len(keys[0])] += np.arange(len(keys[0]))
    return np.concatenate(keys), before


def _pair_keys(tokens: np.ndarray, need: int, level: int) -> np.ndarray:
    """Keys for pairs of the first tokens, as many as count for ``need``, in ``2**level / 2`` groups."""
    groups = (tokens * SPREAD) >> np.uint64(40)
    groups %= np.uint64(max(1, 1 << level >> 1))
    counted = np.ones(len(tokens), np.int64)
    counted[np.unique(groups, return_index=True)[1]] = 0
    taken = int(np.searchsorted(np.cumsum(counted), need)) + 1
    order = np.argsort(groups[:taken], kind="stable")
    tokens, groups = tokens[:taken][order], groups[:taken][order]
    keys = []
    for apart in range(1, len(tokens)):
        same = groups[apart:] == groups[:-apart]
        if not same.any():
            break
        first, second = tokens[:-apart][same], tokens[apart:][same]
        keys.append(((first * SPREAD) ^ (second >> np.uint64(7))) * SPREAD + second + np.uint64(level))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _sets(texts: DataFrame, words: int, whole: bool) -> DataFrame:
    """``doc_id``, ``size``, ``digest``, ``tokens`` and ``mark`` of every text's set.

    The tokens are the set, or without ``whole`` those with the lowest hashes, one in
    ``SAMPLED``. The digest, of 128 bits, is null for an empty set. The marks of two sets differ
    in at most as many bits as there are tokens in only one of the sets.
    """

    lowest = np.uint64((1 << 64) // SAMPLED)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held = 0, 0
            sizes, digests, tokens, marks = [], [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                tokens.append(found if whole else found[: np.searchsorted(found, lowest)].copy())
                flips = np.bincount((tokens[-1] % np.uint64(64 * MARK_WORDS)).astype(np.int64), minlength=64 * MARK_WORDS)
                marks.append(np.packbits(flips.astype(np.uint8) & 1).view(np.uint64))
                held += len(tokens[-1])
                if held < 1 << 20 and row < batch.num_rows - 1:
                    continue
                ids = batch.column(0).slice(start, row + 1 - start)
                columns = [ids, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(tokens), _lists(marks)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "digest", "tokens", "mark"])
                start, held = row + 1, 0
                sizes, digests, tokens, marks = [], [], [], []

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(read, f"doc_id {kind}, size bigint, digest binary, tokens array<bigint>, mark array<bigint>")


def _keyed(sets: DataFrame, percent: int, frequent: int) -> DataFrame:
    """``key``, ``node``, ``size`` and ``before`` (tokens before the key) for every lookup key of a set."""
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    held = tokens.join(counts, "token").groupBy("node").agg(F.collect_list("n").alias("counts"), F.collect_list("token").alias("tokens"))
    rows = held.join(sets.select("node", "size"), "node").select("node", "size", "counts", "tokens")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch.column(1)[row].as_py()
                counts = batch.column(2)[row].values.to_numpy()
                tokens = batch.column(3)[row].values.to_numpy().view(np.uint64)
                keys, before = lookup_keys(size, counts, tokens, percent, frequent)
                if len(keys):
                    keys, first = np.unique(keys, return_index=True)
                    same = pa.array(np.full(len(keys), row))
                    columns = [pa.array(keys.view(np.int64)), batch.column(0).take(same), batch.column(1).take(same)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(before[first])], ["key", "node", "size", "before"])

    kind = sets.schema["node"].dataType.simpleString()
    return rows.mapInArrow(keyed, f"key bigint, node {kind}, size bigint, before bigint")


def _sent_if_small(ids: DataFrame) -> DataFrame:
    """The stored table ``ids``, to be broadcast if it is small."""
    return F.broadcast(ids) if ids.limit(SENT_ROWS + 1).count() <= SENT_ROWS else ids


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``node`` and ``other`` whose whole sets are similar enough."""
    pairs = cut_lineage(pairs.distinct())
    first = sets.select("node", "size", "tokens").join(_sent_if_small(pairs), "node")
    second = sets.select(F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("tokens").alias("other_tokens"))
    second = second.join(_sent_if_small(cut_lineage(pairs.select("other").distinct())), "other", "left_semi")
    common = F.size(F.array_intersect("tokens", "other_tokens"))
    similar = 100 * common >= percent * (F.col("size") + F.col("other_size") - common)
    return first.join(second, "other").where(similar).select("node", "other")


def _linked(keyed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets that connect all sets which similarity connects.

    Every key first compares its sets with one of them, the one with the fewest tokens
    before the key, which is the likeliest original of a group of copies. Then the sets outside
    the largest component of a key are compared with all others that they are not connected
    to. So every pair is either compared or connected already, and a group of
    copies costs little more than its size.
    """
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = cut_lineage(keyed.join(shared.select("key"), "key", "left_semi"))
    most = F.least(F.col("size") - F.col("before"), F.col("other_size") - F.col("other_before"))
    close = (100 * most >= percent * (F.col("size") + F.col("other_size") - most)) & (F.col("node") != F.col("other"))
    best = members.groupBy("key").agg(F.min(F.struct("before", "node", "size")).alias("best"))
    hubs = best.select("key", *[F.col(f"best.{c}").alias(n) for c, n in OTHER.items()])
    links = _similar(members.join(hubs, "key").where(close).select("node", "other"), sets, percent)
    components = cut_lineage(connected_components(links))
    members = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = cut_lineage(members.join(apart.select("key"), "key", "left_semi"))
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"))
    dealt = members.join(largest, "key").withColumn("outside", F.col("component") != F.col("most.component"))
    marks = [F.col("mark")[k].alias(f"mark{k}") for k in range(MARK_WORDS)]
    dealt = cut_lineage(dealt.select("key", "component", "outside", *OTHER).join(sets.select("node", *marks), "node"))
    outside = dealt.where("outside").drop("outside")
    others = dealt.select("key", *[F.col(c).alias(OTHER.get(c, f"other_{c}")) for c in dealt.columns if c != "key"])
    apart = (F.col("component") != F.col("other_component")) & (~F.col("other_outside") | (F.col("node") < F.col("other")))
    # Marks that differ in many bits rule a pair out before it leaves the join.
    differing = sum((F.bit_count(F.col(f"mark{k}").bitwiseXOR(F.col(f"other_mark{k}"))) for k in range(MARK_WORDS)), F.lit(0))
    marked = differing * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)
    pairs = spread_join(outside, others, "key").where(close & apart & marked).select("node", "other")
    return components.withColumnRenamed("component", "other").unionByName(_similar(pairs, sets, percent))


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 4,
    percent: int = 85,
    frequent: int = FREQUENT,
) -> DataFrame:
    """Group documents that are linked by similar sets of word n-grams.

    Two documents are linked if the shingles common to both make up at least ``percent``
    per cent of those in either (their Jaccard similarity). Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links can reach,
    the row's own included. Shingles in more than ``frequent`` distinct sets are looked up in
    pairs; that changes the work, not the result.

    A null text counts as empty; texts without words have no shingles and are linked with
    nothing. Rows without an id link nothing and have no component. Rows that repeat an id
    and text give equal results. Texts are read whole, however long; the set of one text
    must fit into memory. An empty table gives an empty result; other columns are ignored,
    whatever their names. Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    samples = cut_lineage(_sets(texts, words, whole=False))
    with_words = samples.where("doc_id is not null and digest is not null")
    # Equal sets are one node, named by its smallest id.
    nodes = cut_lineage(with_words.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min("size").alias("size")))
    # A set with more tokens of its own than a similar one can lack has no partner. Most drop
    # out here, before whole sets are shuffled.
    tokens = with_words.select(F.xxhash64("digest").alias("name"), F.explode("tokens").alias("token"))
    single = tokens.groupBy("token").agg(F.min("name").alias("name"), F.max("name").alias("last")).where("name = last")
    own = single.groupBy("name").agg(F.count("*").alias("own"))
    spare = F.floor(F.col("size") * (100 - percent) / 100)
    hopeful = nodes.withColumn("name", F.xxhash64("digest")).join(own, "name", "left").where(F.coalesce("own", F.lit(0)) <= spare)
    hopeful = cut_lineage(hopeful.select(F.col("node").alias("doc_id")))
    again = texts.join(_sent_if_small(hopeful), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = cut_lineage(_sets(again, words, whole=True).withColumnRenamed("doc_id", "node"))
    components = connected_components(_linked(_keyed(sets, percent, frequent), sets, percent))
    labels = nodes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return samples.join(labels, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
