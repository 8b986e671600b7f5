"""Convert post tags between comma-separated strings, arrays and sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(tag_list: Column) -> Column:
    """Split on commas, preserving order, whitespace, duplicates and empty strings."""
    return F.split(tag_list, ",")


def join_tags(tags: Column) -> Column:
    """Join tags with commas, skipping null elements. The inverse of ``split_tags``."""
    return F.array_join(tags, ",")


def to_tag_set(tags: Column) -> Column:
    """Deduplicate tags and sort them by code point, matching the keyed table's storage format."""
    return F.sort_array(F.array_distinct(tags))


def normalize_tags(tags: Column) -> Column:
    """Trim and deduplicate tags for reporting, dropping null and empty values."""
    return F.array_distinct(
        F.filter(F.transform(tags, lambda tag: F.trim(tag)), lambda tag: tag != "")
    )
