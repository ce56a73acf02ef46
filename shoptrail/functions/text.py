"""Text normalisation that Spark's built-in functions do not offer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _normal_form(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().lower())


def normal_form(text: Column) -> Column:
    """NFKC composition, then trimmed white space, then full Unicode lower-casing.

    Vectorised over Arrow batches. Apply it after aggregating to distinct
    texts so it runs once per distinct value, not once per record.
    """
    return _normal_form(text)
