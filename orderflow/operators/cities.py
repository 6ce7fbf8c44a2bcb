"""One display name for all spellings of a city."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def plain_name(name: str) -> str:
    """A name without accents, invisible characters, capitals and extra spaces."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) not in ("Mn", "Cf"))
    return WHITE_SPACE.sub(" ", "".join(letters).lower()).strip(" ")


def city_names(fact: DataFrame) -> DataFrame:
    """Each spelling of a city with its number of orders and the most frequent spelling of the same city.

    Spark has no function for Unicode normal forms, so Python works them out,
    once for each distinct spelling. A name with nothing visible in it gets NULL.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    spellings = fact.filter("city IS NOT NULL").groupBy("city").agg(F.expr("count(1) AS orders"))
    plainly = spellings.withColumn("_plain", plain("city"))
    best = plainly.groupBy("_plain").agg(F.expr("min(struct(-orders AS fewer, city)).city AS city_name"))
    return plainly.join(best, "_plain").selectExpr(
        "city", "CASE WHEN _plain <> '' THEN city_name END AS city_name", "orders")
