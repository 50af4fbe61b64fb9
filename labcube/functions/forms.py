"""The form in which texts are compared when only spelling details differ."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def form(text: str) -> str:
    """Unicode NFKC, then white space removed at both ends, then lower case."""
    return unicodedata.normalize("NFKC", text).strip().lower()


@F.pandas_udf(T.StringType())
def normal_form(texts: pd.Series) -> pd.Series:
    """``form`` of each text; NULL stays NULL."""
    return texts.map(form, na_action="ignore")
