"""Spellings of company names that stand for one employer."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.session import ship_package

# Characters that Unicode counts as white space.
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def spelling_key(name: str) -> str:
    """What spellings of one employer share: case, width, accent encoding, spaces and '&' don't count."""
    plain = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    return re.sub(WHITE_SPACE, "", plain.replace("&", "and"))


def employer_key(company: Column) -> Column:
    """:func:`spelling_key` of a column; meant for distinct spellings, which are few."""
    ship_package()

    def keys(names):
        import pyarrow as pa

        return pa.array([None if n is None else spelling_key(n) for n in names.to_pylist()], pa.string())

    return F.arrow_udf(keys, "string")(company)
