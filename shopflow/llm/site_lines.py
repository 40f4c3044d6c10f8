"""Dropping lines that are boilerplate of the site a page came from.

A line is boilerplate when the share of its site's pages that contain it
exceeds a limit. What is typical of one site (menus, footers, licence notes)
goes, while a line common elsewhere stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import free_name, stored


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str, max_share: float, min_pages: int) -> DataFrame:
    """Per site, the keys of its boilerplate lines: (site, line_keys).

    A site's list is short however large the site is: lines that each fill
    more than `max_share` of its pages number less than the mean lines of a
    page divided by `max_share`.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    pages = docs.select(F.col(site).alias("site"), F.array_distinct(F.transform(lines, _line_key)).alias("keys"))
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    counts = (pages.select("site", F.explode("keys").alias("key"))
              .groupBy("site", "key").agg(F.count(F.lit(1)).alias("with_line"))
              .filter(F.col("with_line") >= min_pages))
    return (counts.join(totals, "site")
            .filter(F.col("with_line") > F.col("pages") * max_share)
            .groupBy("site").agg(F.collect_list("key").alias("line_keys")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_share: float = 0.1,
                     min_pages: int = 3) -> DataFrame:
    """Documents without their site's boilerplate lines; adds `n_dropped_lines`.

    Args:
        docs: has `text` and the site column; further columns are kept.
        max_share: largest share of a site's pages that a line may appear on.
        min_pages: a line on fewer pages is never boilerplate, so that a site of one or two pages keeps its text.

    A page counts once for a line that it repeats. Lines are compared without
    leading and trailing spaces, by 64-bit hash. Blank lines, rows without a
    site and rows without text stay as they are (0 lines dropped). Rows that
    are repeated count as further pages. A column that is already called
    `n_dropped_lines` is replaced.
    """
    common = stored(boilerplate_lines(docs, site, max_share, min_pages), "boilerplate-lines")
    site_key, keys, kept = (free_name(docs, c) for c in ("boilerplate_site", "boilerplate_keys", "kept_lines"))
    common = common.select(F.col("site").alias(site_key), F.col("line_keys").alias(keys))
    lines = F.split("text", "\n")
    stays = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(F.col(keys), _line_key(line)))
    return (docs.join(common, F.col(site) == F.col(site_key), "left")
            .withColumn(kept, F.when(F.col(keys).isNotNull(), stays))
            .withColumn("n_dropped_lines", F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("n_dropped_lines") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")))
            .drop(site_key, keys, kept))
