"""Licence texts and notices, found by the digest of their canonical form.

Two copies of a licence rarely agree to the letter. Their canonical forms do: without
case, punctuation, spacing and copyright lines, and with one spelling for equivalent
words. Whole texts are then looked up by digest in one hash join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.licence_texts import LICENCES, long_licences

WORD = re.compile(r"[^\W_]+")
COPYRIGHT = re.compile(r"\W*(?:copyright\b|\(c\)|©)[\s:]*", re.IGNORECASE)
#: What follows in a copyright line: the mark again, a year or a place for one, or "by".
MARKED = re.compile(r"copyright\b|\(c\)|©|\d{4}|[<\[{]|by\b", re.IGNORECASE)
#: Words that follow where a sentence about copyright was wrapped; else a capital begins a holder.
SENTENCE = re.compile(
    r"(?:and|or|notices?|holders?|owners?|licen[sc]es?|laws?|statements?|interests?|treaty|treaties|rights?|protection|"
    r"in|is|to|of|on|for|as|disclaimers?|permission|infringement|status)\b",
    re.IGNORECASE,
)
RESERVED = "all rights reserved"
#: Spellings that count as one, as in the public matching guidelines for licence lists.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}


def is_copyright_line(line: str) -> bool:
    """Whether a line names a holder or year of copyright, and is not part of a sentence about it."""
    found = COPYRIGHT.match(line)
    if not found:
        return False
    rest = line[found.end() :]
    if "©" in found[0] or MARKED.match(rest):
        return True
    # Without a year, (c) is an item of a list; in a line of capitals only, they do not show a holder.
    return "copyright" in found[0].lower() and rest[:1].isupper() and not line.isupper() and not SENTENCE.match(rest)


def canonical_lines(text: str) -> list[str]:
    """The canonical form of every line of a text; lines without words and copyright lines are empty."""
    return [
        "" if is_copyright_line(line) else " ".join([EQUIVALENT.get(w, w) for w in WORD.findall(line.lower())])
        for line in text.split("\n")
    ]


def canonical_text(text: str, lines: list[str]) -> str:
    """The canonical form of a whole text, given that of its lines: without "All rights reserved" below a copyright line."""
    if RESERVED in lines:
        raw = text.split("\n")
        kept = [line for k, line in enumerate(lines) if line != RESERVED or k == 0 or not is_copyright_line(raw[k - 1])]
        lines = kept if any(kept) else lines
    return " ".join([line for line in lines if line])


def _digests(texts: DataFrame) -> DataFrame:
    """``id``, ``digest`` (128 bits, as text) and ``whole`` of every text and of each of its lines."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, whole = [], [], []
            for row, text in enumerate(batch.column(1)):
                canonical = canonical_lines(text.as_py())
                lines = [line for line in canonical if line]
                if lines:
                    parts = [canonical_text(text.as_py(), canonical), *lines]
                    digests += map(xxhash.xxh3_128_hexdigest, parts)
                    rows += [row] * len(parts)
                    whole += [True] + [False] * len(lines)
            columns = [pa.array(digests, pa.string()), pa.array(whole, pa.bool_())]
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "digest", "whole"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(read, f"id {kind}, digest string, whole boolean")


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences that come with the library."""
    return spark.createDataFrame([*LICENCES, *long_licences()], "licence string, text string")


def find_licences(
    docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents that are a known licence as a whole, or have a line that is a known notice.

    ``known`` has the columns ``licence`` and ``text``; without it, the library's own texts
    are used. Returns ``doc_id``, ``licence``, ``whole_text`` (the entire document is the
    licence) and ``n_lines`` (lines that are one of its notices), one row per document and licence.

    Null and empty texts match nothing. Repeated rows of one id are counted together, as are
    rows without an id; other columns are ignored, whatever their names.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    listed = known.select(F.col("licence").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    listed = _digests(listed).where("whole").select(F.col("id").alias("licence"), "digest").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (
        _digests(texts)
        .join(listed, "digest")
        .groupBy(F.col("id").alias("doc_id"), "licence")
        .agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
    )
