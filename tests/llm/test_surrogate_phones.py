"""Surrogates of phone numbers of which there are more than free ones of the same length."""

from __future__ import annotations

from tessera.llm import surrogates


def test_scarce_phone_numbers_get_longer(spark):
    # Made-up numbers: all that begin with 1 and have two digits.
    values = [("phone", f"1{digit}") for digit in range(10)]
    found = surrogates._distinct_surrogates(spark.createDataFrame(values, "kind string, value string"), "key").collect()
    assert {row.value for row in found} == {value for _, value in values}
    drawn = {row.surrogate for row in found}
    assert len(drawn) == 10 and not drawn & {value for _, value in values}


def test_longer_surrogates_keep_the_punctuation(spark):
    table = spark.createDataFrame([("+1 (2)", "98765")], "original string, digits string")
    assert table.select(surrogates._in_format(table.original, table.digits)).first()[0] == "+9 (8)765"
