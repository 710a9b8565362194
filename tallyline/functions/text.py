"""Text helpers: Unicode name normalisation and invoice citations.

Spark has no Unicode normalisation (NFC/NFKC) or full case folding, so those
two steps run in a vectorised pandas UDF; everything else is built in.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space property, as a Java regex class.
WHITE = r"\p{IsWhite_Space}"


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """NFKC, case-folded, trimmed, white-space runs collapsed to one space."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    return names.map(one)


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """The Unicode NFC form."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def strip_white(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, f"^{WHITE}+|{WHITE}+$", "")


# A citation: upper-case "INV-" followed by ASCII digits (the whole digit run).
CITATION = r"INV-([0-9]+)"


def cited_ids(text: Column, pattern: str = CITATION) -> Column:
    """Distinct invoice ids cited in a text; runs too long for bigint are dropped."""
    ids = F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), lambda s: s.try_cast("bigint"))
    return F.array_distinct(F.array_compact(ids))


def quoted_amount(text: Column) -> Column:
    """The first amount in US dollars with cents, such as ``USD 12.50``; NULL if there is none or it doesn't fit."""
    return F.regexp_extract(text, r"USD ([0-9]+\.[0-9]{2})", 1).try_cast("decimal(12,2)")


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object. JSON functions ignore what
    follows the first value; wrapped into an array, it would break the array."""
    wrapped = F.concat(F.lit("["), text, F.lit(",0]"))
    return F.json_object_keys(text).isNotNull() & F.coalesce(F.json_array_length(wrapped) == 2, F.lit(False))
