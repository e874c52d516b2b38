"""Where a pattern matches in a text, as column expressions that stay in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def located(text: Column, pattern: str, needs: Column | None = None) -> Column:
    """All leftmost, non-overlapping matches as an array of (start, end, match).

    Positions count code points; ``end`` is exclusive.  The pattern must not
    match an empty string.  A null text gives an empty array.  ``needs`` is a cheap
    test that every text with a match passes; the others aren't searched.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(done: Column, item: Column) -> Column:
        start = done["at"] + item["gap"]
        end = start + F.length(item["hit"])
        return F.when(item["hit"].isNull(), done).otherwise(F.struct(
            end.alias("at"),
            F.concat(done["found"], F.array(F.struct(
                start.alias("start"), end.alias("end"), item["hit"].alias("match")))).alias("found")))

    walked = F.aggregate(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")),
                         F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    found = text.rlike(pattern) if needs is None else needs & text.rlike(pattern)
    return F.when(found, walked).otherwise(none)


def replaced(text: Column, pattern: str, new) -> Column:
    """The text with every match replaced by ``new(match)``, a column expression."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    return F.when(text.rlike(pattern), F.array_join(F.transform(
        parts, lambda x: F.concat(x["gap"], F.when(x["hit"].isNull(), "").otherwise(new(x["hit"])))), "")
    ).otherwise(text)
