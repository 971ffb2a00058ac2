"""Find phrases: runs of words that stand together more often than their parts would by chance.

Texts are turned into word ids in shards. For each length, every shard counts its n-grams in
counting quotient filters, one for each range of permuted n-grams, and filters of the same
range are merged across shards. A phrase can only be frequent if the shorter ones in it are,
so every shard is told which of its n-grams are, and goes on with those alone. No task
needs the whole vocabulary or all phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.phrase_filter import Filter, Packing, ascending
from tessera.operators.text import dense_rank_by
from tessera.session import scratch_path

#: Words of a shard, about: a shard ends with the text that reaches it.
SHARD_WORDS = 1 << 21
#: Words of the corpus for each range of merged n-grams, which bounds the memory of a merge.
RANGE_WORDS = 1 << 22
#: Frequent words of so many bytes are sent to all tasks; more are joined with the words of each shard.
SENT_BYTES = 1 << 25
#: Marks a position at which a frequent n-gram of the last length starts.
STARTS = np.uint32(1 << 31)
#: Ends a piece. No UTF-8 text has this byte.
BREAK = b"\xff"
#: A-Z in lower case, and the characters that end a piece.
CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to shared storage and read from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _packed(codes: np.ndarray) -> bytes:
    """Compressed, with the low bytes of all codes first, then the next ones."""
    return pa.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(row: dict) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(row["codes"], 4 * row["size"], "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


SHARD = "shard bigint, size bigint, codes binary"


def _shards(texts: DataFrame) -> DataFrame:
    """Texts as numbers: the k-th entry of a shard's ``words`` is number k, from 1; 0 ends a piece."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        parts, size, fresh = [], 0, count(1)
        known: dict[str, defaultdict[bytes, int]] = {}

        def shard() -> pa.RecordBatch:
            codes = np.concatenate(parts)
            times = np.bincount(codes)
            entries = sorted((code, lang, word) for lang, words in known.items() for word, code in words.items() if code)
            words = [{"lang": lang, "word": word.decode(), "n": int(times[code])} for code, lang, word in entries]
            row = {"shard": next(numbers), "size": len(codes), "codes": _packed(codes), "words": words}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                if lang not in known:
                    known[lang] = defaultdict(fresh.__next__, {BREAK: 0})
                words = text.as_py().translate(CHARACTERS).replace(BREAK, b" \xff ").split()
                words.append(BREAK)
                parts.append(np.fromiter(map(known[lang].__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield shard()
                    parts, size, fresh, known = [], 0, count(1), {}
        if parts:
            yield shard()

    word = pa.struct([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
    schema = pa.schema([("shard", pa.int64()), ("size", pa.int64()), ("codes", pa.binary()), ("words", pa.list_(word))])
    return texts.mapInArrow(read, f"{SHARD}, words array<struct<lang: string, word: string, n: bigint>>")


def _shard_row(shard: int, codes: np.ndarray) -> pa.RecordBatch:
    row = {"shard": [shard], "size": [len(codes)], "codes": [_packed(codes)]}
    return pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int64()), ("size", pa.int64()), ("codes", pa.binary())]))


def _with_word_ids(shards: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Shards with the ids of frequent words; all others end a piece, for no frequent phrase has them."""
    word = F.concat_ws("\t", "lang", "word")
    size = vocabulary.agg(F.sum(F.octet_length(word) + 16)).first()[0]
    if size <= SENT_BYTES:
        # Sent in order of their ids, which are then their places.
        known = vocabulary.orderBy("id").select(word.alias("word")).toArrow()["word"].combine_chunks()
        sent = shards.sparkSession.sparkContext.broadcast(known)
        words = F.transform("words", lambda w: F.concat_ws("\t", w["lang"], w["word"]))
        rows = shards.select("shard", "size", "codes", words.alias("words"))
    else:
        sent = None
        entries = shards.select("shard", F.posexplode("words").alias("number", "entry")).select("shard", "number", "entry.lang", "entry.word")
        ids = entries.join(vocabulary, ["lang", "word"]).groupBy("shard").agg(F.collect_list(F.struct("number", "id")))
        rows = shards.select("shard", "size", "codes").join(ids, "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row, words = batch.slice(k, 1).select([0, 1, 2]).to_pylist()[0], batch.column(3)[k].values
                codes = _unpacked(row)
                ids = np.zeros(int(codes.max()) + 1, np.uint32)
                if sent is None:
                    ids[words.field(0).to_numpy() + 1] = words.field(1).to_numpy().astype(np.uint32) | STARTS
                else:
                    places = pc.fill_null(pc.index_in(words, value_set=sent.value), -1).to_numpy()
                    ids[1:] = np.where(places < 0, 0, places + 1).astype(np.uint32) | np.where(places < 0, np.uint32(0), STARTS)
                yield _shard_row(row["shard"], ids[codes])

    return rows.mapInArrow(read, SHARD)


def _windows(codes: np.ndarray, packing: Packing) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where the n-grams start that may be frequent, and their packed columns."""
    starts = codes >= STARTS
    at = np.flatnonzero(starts[:-1] & starts[1:])
    return at, packing.pack([codes[at + k] & ~STARTS for k in range(packing.length)])


MERGED = "shard bigint, range bigint, entries bigint, marks binary, ids array<array<bigint>>, totals array<bigint>"


def _merged_filters(shards: DataFrame, packing: Packing, range_bits: int, min_count: int) -> DataFrame:
    """Count the n-grams of all shards.

    Gives the frequent ones of every range, with their word ids and totals, and a row for
    every shard and range, whose ``marks`` tell for each entry of its filter whether it is frequent.
    """
    range_bits = min(range_bits, packing.widths[0])
    shift = np.uint64(packing.widths[0] - range_bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, columns = _windows(_unpacked(row), packing)
                order, first = ascending(columns)
                if not len(order):
                    continue
                columns = [column[order[first]] for column in columns]
                counts = np.diff(np.append(first, len(order)))
                ranges = columns[0] >> shift if range_bits else np.zeros(len(first), np.uint64)
                bounds = [*np.flatnonzero(np.diff(ranges, prepend=ranges[0] + np.uint64(1))), len(ranges)]
                made = [
                    (row["shard"], int(ranges[a]), *Filter.build(packing, range_bits, [c[a:b] for c in columns], counts[a:b]))
                    for a, b in zip(bounds, bounds[1:], strict=False)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made, strict=True)], ["shard", "range", *Filter._fields])

    def merged(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        number = rows[0]["range"]
        found = [Filter(*[row[name] for name in Filter._fields]).entries(packing, range_bits, number) for row in rows]
        columns = [np.concatenate(parts) for parts in zip(*[entry[0] for entry in found], strict=True)]
        order, first = ascending(columns)
        totals = np.add.reduceat(np.concatenate([entry[1] for entry in found])[order], first)
        frequent = totals >= min_count
        marks = np.zeros(len(order), bool)
        marks[order] = np.repeat(frequent, np.diff(np.append(first, len(order))))
        ends = np.cumsum([len(entry[1]) for entry in found])
        parts = np.split(marks, ends[:-1])
        ids = np.stack(packing.unpack([column[order[first[frequent]]] for column in columns]), axis=1).astype(np.int64)
        out = [
            {"shard": row["shard"], "range": number, "entries": len(part), "marks": np.packbits(part).tobytes()}
            for row, part in zip(rows, parts, strict=True)
        ]
        out.append({"range": number, "ids": ids.tolist(), "totals": totals[frequent].tolist()})
        return pa.Table.from_pylist(out, schema)

    schema = pa.schema(
        [("shard", pa.int64()), ("range", pa.int64()), ("entries", pa.int64()), ("marks", pa.binary())]
        + [("ids", pa.list_(pa.list_(pa.int64()))), ("totals", pa.list_(pa.int64()))]
    )
    blocks = "".join(f", {name} binary" for name in Filter._fields)
    filters = shards.mapInArrow(counted, f"shard bigint, range bigint{blocks}")
    return filters.groupBy("range").applyInArrow(merged, MERGED)


def _narrowed(shards: DataFrame, merged: DataFrame, packing: Packing) -> DataFrame:
    """Shards with only the words of frequent n-grams, and marks where those start."""
    marks = merged.where("marks is not null").groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("range", "entries", "marks"))).alias("marks"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = _unpacked(row)
                at, columns = _windows(codes, packing)
                order, first = ascending(columns)
                repeats = np.diff(np.append(first, len(order)))
                bits = [np.unpackbits(np.frombuffer(m["marks"], np.uint8), count=m["entries"]) for m in row["marks"]]
                starts = at[order[np.repeat(np.concatenate(bits).astype(bool), repeats)]]
                held = np.zeros(len(codes) + 1, bool)
                for k in range(packing.length):
                    held[starts + k] = True
                fresh = np.append(codes & ~STARTS, np.uint32(0))
                fresh[~held] = 0
                fresh[starts] |= STARTS
                # One end is enough between the pieces that are left.
                kept = held | np.append(False, held[:-1])
                if len(starts):
                    yield _shard_row(row["shard"], fresh[kept])

    return shards.join(marks, "shard").mapInArrow(read, SHARD)


def frequent_phrases(texts: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count all words, and the phrases of up to ``longest`` words that occur ``min_count`` times.

    ``texts`` has ``lang`` and ``text``. Returns the number of words of each language (``lang``,
    ``n``), the frequent words (``id``, ``lang``, ``word``, ``n``), and the frequent phrases of two
    words and more (``ids``, ``n``).
    """
    shards = _stored(_shards(texts), "phrase-shards")
    entries = shards.select(F.explode("words").alias("entry")).select("entry.*")
    totals = entries.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = entries.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    vocabulary = _stored(
        dense_rank_by(counts.select(F.struct("lang", "word").alias("entry"), "n"), "entry", name="id").select("id", "entry.*", "n"),
        "phrase-words",
    )
    words, size = vocabulary.agg(F.sum("n"), F.max("id")).first()
    phrases = texts.sparkSession.createDataFrame([], "ids array<bigint>, n bigint")
    if not words:
        return totals, vocabulary, phrases
    range_bits = (words // RANGE_WORDS).bit_length()
    state = _stored(_with_word_ids(shards, vocabulary.select("id", "lang", "word")), "phrase-codes")
    for length in range(2, longest + 1):
        packing = Packing(length, int(size).bit_length())
        merged = _stored(_merged_filters(state, packing, range_bits, min_count), "phrase-counts")
        found = merged.where("ids is not null").select(F.explode(F.arrays_zip("ids", "totals")).alias("phrase"))
        phrases = phrases.unionByName(found.select("phrase.ids", F.col("phrase.totals").alias("n")))
        if length < longest:
            state = _stored(_narrowed(state, merged, packing), "phrase-codes")
    return totals, vocabulary, phrases


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = 5,
    min_count: int = 100,
    covered_percent: int = 100,
    most: int = 2000,
) -> DataFrame:
    """The phrases of every language whose words belong together.

    Words are runs without spaces and tabs, with A-Z in lower case; ``. , ; : ! ?`` and line
    ends part the pieces that phrases lie in. A phrase of 2 to ``longest`` words that occurs
    ``min_count`` times is cut in two where that gives the lowest score, ``1000 a n / (l r)``
    rounded down, with ``a``, ``l`` and ``r`` the occurrences of the phrase and of its parts and
    ``n`` all words of the language. So 1000 is what chance would give. Phrases are left out if a
    longer one around them occurs at least ``covered_percent`` per cent as often.

    Returns the first ``most`` of each language by score, then occurrences, then bytes of the
    phrase: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A null text counts as empty, a null language as ``und``. Repeated rows count each time. Other
    columns are ignored, whatever their names. Without frequent phrases the result is empty. A
    text is read whole, however long, and belongs to one shard.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    totals, vocabulary, phrases = frequent_phrases(texts, longest, min_count)
    counts = phrases.unionByName(vocabulary.select(F.array("id").alias("ids"), "n"))

    # Every way to cut a phrase in two.
    length = F.size("ids")
    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("ids", "a", "k", F.slice("ids", 1, F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, length - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")

    # Phrases inside a longer one that is about as frequent.
    starts = F.sequence(F.lit(1), length - 1)
    inner = phrases.where(length > 2).select("ids", "n", F.explode(starts).alias("start"))
    inner = inner.select("ids", "n", "start", F.explode(F.sequence(F.lit(2), F.least(length - 1, length - F.col("start") + 1))).alias("size"))
    around = inner.groupBy(F.slice("ids", F.col("start"), F.col("size")).alias("ids")).agg(F.max("n").alias("around"))

    words = vocabulary.select("id", "lang", "word")
    spelled = (
        phrases.select("ids", F.posexplode("ids").alias("at", "id"))
        .join(words, "id")
        .groupBy("ids", "lang")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    exact = "cast(cast(a as decimal(18, 0)) * cast(n as decimal(17, 0)) * 1000 as decimal(38, 0))"
    scored = cuts.join(spelled, "ids").join(totals, "lang").withColumn(
        "score", F.expr(f"{exact} div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    )
    lowest = scored.groupBy("lang", "phrase", "ids", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = lowest.join(around, "ids", "left").where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
