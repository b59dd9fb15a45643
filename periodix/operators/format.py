"""Display rules of the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.functions.numbers import parse_percent, percent_sign_class


def percent_signs(df: DataFrame, text: str = "text") -> DataFrame:
    """Per distinct percentage text: its value as a fraction and its sign class.

    'negative' growth is shown in the warning colour, everything else is
    'non_negative'; text that does not parse gets NULL for both.
    """
    t = df.select(F.col(text).alias("text")).distinct()
    v = parse_percent("text")
    return t.select("text", v.alias("value"), percent_sign_class(v).alias("sign"))
