"""The category metadata document: which categories exist and which attributes each declares.

The document is one JSON object: category name -> object; each object-valued child
holds attribute names as its keys (values carry no meaning, scalar children are
ignored).  It is a single small configuration document, so the derived tables
are tiny and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())


def current_metadata(meta: DataFrame) -> DataFrame:
    """The newest metadata document (by published_at, then meta_id) as one ``body`` row."""
    return meta.agg(F.max_by("body", F.struct("published_at", "meta_id")).alias("body"))


def declared_categories(meta: DataFrame) -> DataFrame:
    """One row per declared category: the top-level keys of the metadata body."""
    doc = current_metadata(meta)
    return doc.select(F.explode(F.map_keys(F.from_json("body", _TEXT_MAP))).alias("category"))


def declared_attributes(meta: DataFrame) -> DataFrame:
    """One row per (category, attribute): keys of each object-valued child of a category."""
    doc = current_metadata(meta)
    cats = doc.select(F.explode(F.from_json("body", _TEXT_MAP)).alias("category", "spec"))
    children = cats.select("category", F.explode(F.from_json("spec", _TEXT_MAP)).alias("child", "value"))
    objects = children.where(F.ltrim("value").startswith("{"))
    attrs = objects.select("category", F.explode(F.map_keys(F.from_json("value", _TEXT_MAP))).alias("attribute"))
    return attrs.distinct()
