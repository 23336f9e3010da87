"""Parsing of paginated responses from feed B's platform, stored as one JSON array per file.

Metadata is encoded in the path, as in ``store=B2/feed=pos_sale/start=500/page.json`` or ``.../start=500.json``, where
``start`` is the offset of the first record. Pages may be overlapping, duplicated, out of order or truncated.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import first_matching_label, named

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_KEY = ["store_code", "feed"]

_PAGE_PATH_PATTERN = (
    r"/store=([^/]*)/feed=([^/]*)/start=(\d{1,12})(?!\d)[^/]*(?:/[^/]*)?\z"
)
_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_WHITESPACE = b" \t\r\n"


def split_page(page: bytes) -> list[bytes] | None:
    """Split a JSON array into its raw elements, or return None if the input is not a single complete array.

    Only quotes, brackets and commas are inspected, so numbers reach the raw log without losing precision. A record
    that is malformed or too deeply nested to parse is validated individually later instead of failing the whole page.
    """
    page = page.removeprefix(b"\xef\xbb\xbf").strip(_WHITESPACE)
    if not (page.startswith(b"[") and page.endswith(b"]")):
        return None
    data = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", page), np.uint8)
    offsets = np.flatnonzero(np.isin(data, list(b'"[]{},')))
    offsets = offsets[~np.logical_xor.accumulate(data[offsets] == ord('"'))]
    tokens = data[offsets]
    depths = np.cumsum(
        np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(tokens, list(b"]}"))
    )
    if offsets[depths <= 0].tolist() != [len(page) - 1]:
        return None
    boundaries = [
        0,
        *offsets[(tokens == ord(",")) & (depths == 1)].tolist(),
        len(page) - 1,
    ]
    records = [
        page[start + 1 : end].strip(_WHITESPACE) for start, end in pairwise(boundaries)
    ]
    return [] if records == [b""] else records


def _extract_path_field(group_index: int) -> Column:
    """Extract a path field and URL-decode it twice (folder name and URI escaping), preserving any literal '+'."""
    field = regexp_extract("file", _PAGE_PATH_PATTERN, group_index)
    for _ in range(2):
        field = coalesce(try_url_decode(replace(field, lit("+"), lit("%2B"))), field)
    return field


def split_pages(pages: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Parse each ``file`` into path metadata and ``records``. Rejected files get a ``reason`` and keep their ``page``."""

    @arrow_udf("array<binary>")
    def split_page_udf(raw_pages: pa.Array) -> pa.Array:
        return pa.array(map(split_page, raw_pages.to_pylist()), pa.list_(pa.binary()))

    path_columns = named(
        store_code=_extract_path_field(1),
        feed=_extract_path_field(2),
        start=_extract_path_field(3).try_cast("long"),
    )
    records = (
        split_page_udf.asNondeterministic()(col("page").cast("binary"))
        .cast("array<string>")
        .alias("records")
    )
    rejection_rules = {
        "unlabelled": isnull("start"),
        "unknown_feed": ~col("feed").isin(*feeds),
        "not_a_list": isnull("records") & ~col("page").rlike(r"\A\ufeff?\s*(\[|\z)"),
        "cut_off": isnull("records"),
    }
    validated = pages.select("file", *path_columns, records, "page").withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    return validated.withColumn("page", when(isnotnull("reason"), col("page")))


def deduplicate_records(pages: DataFrame) -> DataFrame:
    """Explode valid ``split_pages`` output and deduplicate by source and ``number``, keeping the max payload string."""
    exploded = pages.filter(isnull("reason")).select(
        *SOURCE_KEY, "start", posexplode("records").alias("place", "payload")
    )
    return exploded.groupBy(
        *SOURCE_KEY, (col("start") + col("place")).alias("number")
    ).agg(F.max("payload").alias("payload"))
