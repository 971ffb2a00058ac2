"""Personal data replaced by made-up data of the same kind.

E-mail addresses, phone and card numbers, network addresses and names after a title get
surrogates that a secret key determines, and a name also where the same text repeats it
without a title. The same person or number gets the same
surrogate everywhere, different ones never share one, and script, gender, length and
punctuation stay as they were. All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Titles by the gender of the names that follow.
MALE_TITLES = "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин|Κύριος"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
NAME = r"\p{Lu}[\p{L}'’-]{1,40}"

#: Kinds in the order in which they are tried at a place, with their patterns. A name is a
#: given name if another name follows it; a family name has no gender.
PATTERNS: dict[str, str] = {
    "email": r"[\w.+-]{1,64}+@[\w-]++(?:\.[\w-]++)+",
    "address": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d|[.-]\d)",
    "card": r"[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?!\w)",
    "male": rf"(?=\p{{Lu}})(?<=\b(?:{MALE_TITLES})\.? ){NAME}(?= {NAME})",
    "female": rf"(?=\p{{Lu}})(?<=\b(?:{FEMALE_TITLES})\.? ){NAME}(?= {NAME})",
    "family": rf"(?=\p{{Lu}})(?<=\b(?:{MALE_TITLES}|{FEMALE_TITLES})\.? (?:{NAME} )?){NAME}",
}
#: Nothing begins within a word or number, which most places in a text rule out at once.
ANY = r"(?<![\p{L}\p{N}_.+-])(?:" + "|".join(f"({pattern})" for pattern in PATTERNS.values()) + ")"
#: The same, and last any capitalised word, which may repeat a name of the text.
ANY_OR_WORD = f"{ANY[:-1]}|({NAME}))"
NAMES = ("male", "female", "family")
#: What may follow a name within its pattern.
ENDING = "(?:['’]s|['’-]+)$"

#: Letters for made-up names by script: consonants, vowels, and the endings of male and female given names.
SCRIPTS = {
    "latin": ("bdfgklmnprstv", "aeiou", "o", "a"),
    "cyrillic": ("бвгдклмнпрст", "аеиоу", "ий", "ия"),
    "greek": ("βγδκλμνπρστφ", "αειου", "ος", "α"),
}

#: Attempts at a name before it gets another syllable.
ATTEMPTS = 3


def _draw(seed: Column, at: Column, size: Column) -> Column:
    """A number below ``size`` from the hex digits of ``seed`` and a position."""
    return F.pmod(F.conv(F.substring(F.sha2(F.concat_ws(":", seed, at.cast("string")), 256), 1, 12), 16, 10).cast("bigint"), size)


def _one_of(letters: str, seed: Column, at: Column) -> Column:
    return F.substring(F.lit(letters), (_draw(seed, at, F.lit(len(letters))) + 1).cast("int"), F.lit(1))


def _scrambled(text: Column, seed: Column) -> Column:
    """``text`` with every letter and digit replaced by another of its class."""

    def other(char: Column, at: Column) -> Column:
        return (
            F.when(char.rlike("[0-9]"), _one_of("0123456789", seed, at))
            .when(char.rlike(r"\p{Lu}"), _one_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ", seed, at))
            .when(char.rlike(r"\p{L}"), _one_of("abcdefghijklmnopqrstuvwxyz", seed, at))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _name(value: Column, kind: Column, seed: Column) -> Column:
    """A name of the same script and about the same length, with the ending of its gender.

    It gets a syllable longer with every few attempts, so that free names never run out.
    """

    def of(script: str) -> Column:
        consonants, vowels, male, female = SCRIPTS[script]
        syllables = F.transform(
            F.sequence(F.lit(1), F.greatest(F.lit(2), F.floor(F.length(value) / 2).cast("int")) + F.floor(F.col("attempt") / ATTEMPTS).cast("int")),
            lambda at: F.concat(_one_of(consonants, seed, at), _one_of(vowels, seed, at + 1000)),
        )
        stem = F.initcap(F.array_join(syllables, ""))
        gendered = F.regexp_replace(stem, ".$", "")
        return (
            F.when(kind == "male", F.concat(gendered, F.lit(male)))
            .when(kind == "female", F.concat(gendered, F.lit(female)))
            .otherwise(stem)
        )

    return (
        F.when(value.rlike(r"\p{IsCyrillic}"), of("cyrillic"))
        .when(value.rlike(r"\p{IsGreek}"), of("greek"))
        .otherwise(of("latin"))
    )


def _card(value: Column, seed: Column) -> Column:
    """Digits with the same first digit and length, and a valid last one."""
    body = F.concat(F.substring(value, 1, 1), _scrambled(F.expr("substring(value, 2, length(value) - 2)"), seed))
    digits = F.array(*[F.lit(str(d)) for d in range(10)])
    return F.concat(body, F.filter(digits, lambda d: F.call_function("luhn_check", F.concat(body, d)))[0])


def _phone(value: Column, seed: Column, attempt: Column) -> Column:
    """Digits of the same number, with the same first one.

    Where such numbers run out, the first digit is free after a few attempts, and the number gets longer.
    """
    longer = F.concat(value, F.repeat(F.lit("0"), F.floor(attempt / ATTEMPTS).cast("int")))
    kept = F.when(attempt < ATTEMPTS, F.substring(value, 1, 1)).otherwise(F.lit(""))
    return F.concat(kept, _scrambled(F.substring(longer, F.length(kept) + 1, F.length(longer)), seed))


def _surrogate(key: str) -> Column:
    """The surrogate of the columns ``kind``, ``value`` and ``attempt`` under a secret key."""
    kind, value = F.col("kind"), F.col("value")
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.col("attempt").cast("string")), 256)
    # Addresses of one provider keep a provider in common.
    domain = F.substring_index(value, "@", -1)
    provider = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("domain"), domain), 256), 1, 8)
    octets = [(_draw(seed, F.lit(k), F.lit(254)) + 1).cast("string") for k in range(4)]
    return (
        F.when(kind == "email", F.concat(_scrambled(F.substring_index(value, "@", 1), seed), F.lit("@"), provider, F.lit(".example")))
        .when(kind == "address", F.concat_ws(".", *octets))
        .when(kind == "card", _card(value, seed))
        .when(kind == "phone", _phone(value, seed, F.col("attempt")))
        .otherwise(_name(value, kind, seed))
    )


def _distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` of distinct values, no surrogate given twice nor equal to a real value.

    Of the values that draw the same surrogate, one keeps it and the others draw again.
    Only a count reaches the driver.
    """
    real = values.select("kind", F.col("value").alias("surrogate"))
    settled, waiting, attempt = None, values, 0
    while True:
        drawn = cut_lineage(waiting.withColumn("attempt", F.lit(attempt)).withColumn("surrogate", _surrogate(key)))
        free = drawn.join(real, ["kind", "surrogate"], "left_anti")
        if settled is not None:
            free = free.join(settled, ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        settled = cut_lineage(won if settled is None else settled.unionByName(won))
        waiting = drawn.join(settled, ["kind", "value"], "left_anti").select("kind", "value")
        if waiting.isEmpty():
            return settled
        attempt += 1


def _in_format(original: Column, digits: Column) -> Column:
    """``digits`` with the punctuation of ``original``; what it has no place for follows at the end."""
    place = F.aggregate(
        F.split(original, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, char: F.when(
            char.rlike("[0-9]"),
            F.struct(F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["next"].alias("next"))),
    )
    return F.concat(place["text"], F.substring(digits, place["next"], F.length(digits)))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the personal data in every text by surrogates.

    Returns one row per input row: ``doc_id``, ``text`` and ``n_replaced``. The same value gets
    the same surrogate in all documents, however it is punctuated; the same ``key`` gives the
    same surrogates again unless new values collide with old ones.

    A name after a title is replaced wherever the text has it as a capitalised word.

    A null text stays null with nothing replaced. Repeated rows are treated alike, ids may be
    null, and other columns are ignored, whatever their names. An empty table stays empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    affected = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    dirty = rows.where(affected).withColumn("digest", F.sha2("text", 256))

    kinds = [*PATTERNS, "word"]
    groups = F.arrays_zip(*[F.regexp_extract_all("text", F.lit(ANY_OR_WORD), F.lit(k + 1)).alias(kind) for k, kind in enumerate(kinds)])

    def recognised(found: Column) -> Column:
        kind = F.coalesce(*[F.when(found[name] != "", F.lit(name)) for name in kinds])
        return F.struct(kind.alias("kind"), F.concat(*[found[name] for name in kinds]).alias("original"))

    entities = (
        dirty.dropDuplicates(["digest"])
        .select("digest", F.posexplode(F.transform(groups, recognised)).alias("at", "entity"))
        .select("digest", "at", "entity.*")
    )
    plain = (
        F.when(F.col("kind").isin("phone", "card"), F.regexp_replace("original", "[^0-9]", ""))
        .when(F.col("kind") == "email", F.lower("original"))
        .when(F.col("kind").isin(*NAMES, "word"), F.regexp_replace("original", ENDING, ""))
        .otherwise(F.col("original"))
    )
    entities = cut_lineage(entities.withColumn("value", plain))
    words, entities = entities.where("kind = 'word'").drop("kind"), entities.where("kind <> 'word'")
    # A word that is both is taken for the family name.
    names = entities.where(F.col("kind").isin(*NAMES)).groupBy("digest", "value").agg(F.min("kind").alias("kind"))
    words = words.join(names, ["digest", "value"], "left")
    surrogates = _distinct_surrogates(entities.select("kind", "value").distinct(), key)
    shown = (
        F.when(F.col("kind").isin("phone", "card"), _in_format(F.col("original"), F.col("surrogate")))
        .when(F.col("kind").isin(*NAMES), F.concat("surrogate", F.regexp_extract("original", ENDING, 0)))
        .otherwise(F.col("surrogate"))
    )
    replaced = entities.unionByName(words.where("kind is not null")).join(surrogates, ["kind", "value"])
    other = words.where("kind is null").select("digest", "at", F.col("original").alias("shown"), F.lit(0).alias("new"))
    by_text = (
        replaced.select("digest", "at", shown.alias("shown"), F.lit(1).alias("new"))
        .unionByName(other)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("at", "shown"))).alias("found"), F.sum("new").cast("int").alias("n_replaced"))
    )
    # Stored, so that adaptive execution can split the copies of a very common text.
    by_text = cut_lineage(by_text.select("digest", F.col("found.shown").alias("shown"), "n_replaced"))
    pieces = F.zip_with(F.split("text", ANY_OR_WORD, -1), "shown", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    replaced = dirty.join(by_text, "digest").select("doc_id", F.array_join(pieces, "").alias("text"), "n_replaced")
    return rows.where(~affected).select("doc_id", "text", F.lit(0).alias("n_replaced")).unionByName(replaced)
