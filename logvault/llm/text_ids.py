"""Identity of texts, so that exact copies are worked on once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 96 bits that are equal for equal texts; NULL counts as an empty text.
TEXT_ID = ["_text_a", "_text_b"]


def with_text_id(docs: DataFrame, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(dict(zip(TEXT_ID, (F.xxhash64(body), F.hash(body)))))
