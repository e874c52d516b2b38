"""Running values per key over an ordered event log, safe for hot keys.

Many change-log questions need, for every event, a value accumulated over the
earlier events of the same key: the row a key held before the event, the
latest image of each input, the largest payment time so far.  A plain window
``partitionBy(key).orderBy(position)`` puts all events of a key in one task,
and one client may carry a third of all events.

``running`` is a prefix scan over ranges of positions instead:

1. the rows are sorted by key and position over all tasks, so that each
   partition holds one range; they are written with the number of their range;
2. a window computes the running value inside each key's share of a range;
3. an aggregation gives each share's value as a small summary, and a window
   over the summaries (one row per key and range) gives each share the value
   carried in from all earlier ranges;
4. the carry is joined back on key and range.

Ranges are cut by the number of rows alone.  A hot key spreads over as many
tasks as it fills ranges, even if all its events share one second.

Supported folds are associative: ``last`` (latest non-null value), ``max``,
``sum`` and ``xor`` (of all bits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.session import run_dir

_AGGREGATES = {"max": F.max, "sum": F.sum, "xor": F.bit_xor}


def _fold(how: str, c: Column, w: Window) -> Column:
    if how == "last":
        return F.last(c, ignorenulls=True).over(w)
    return _AGGREGATES[how](c).over(w)


def _whole(how: str, c: Column, order: list[str]) -> Column:
    """The fold over all rows of a group, as an aggregate."""
    return F.max_by(c, F.when(c.isNotNull(), F.struct(*order))) if how == "last" else _AGGREGATES[how](c)


def _combine(how: str, inside: Column, carried: Column) -> Column:
    if how == "max":
        return F.greatest(inside, carried)
    if how == "last":
        return F.coalesce(inside, carried)
    both = inside + carried if how == "sum" else inside.bitwiseXOR(carried)
    return F.coalesce(both, inside, carried)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    folds: dict[str, tuple[str, str]],
    inclusive: bool,
    drop_copies: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Add running folds per key.

    ``folds`` maps an output column to ``(how, input column)``; ``how`` is
    ``"last"``, ``"max"``, ``"sum"`` or ``"xor"``.  With ``inclusive`` the
    current row takes part, otherwise only strictly earlier rows do; a fold
    over no value is null.  With ``drop_copies`` rows that repeat a key and
    ``order`` (redelivered copies) count once.  Spark chooses the number of
    ``ranges`` from the size of the rows unless it is given.

    The sorted rows are stored in the shared work folder, so the input (often
    decoded JSON) is computed once for the rows and the summaries.
    """
    spark = df.sparkSession
    data = df
    if drop_copies:
        # Copies share key and position; the partial aggregation of the
        # de-duplication collapses them before any shuffle, so a record
        # delivered very many times cannot pile up in one task.
        data = data.dropDuplicates([*keys, *order])
    by = [*keys, *order]
    data = data.repartitionByRange(ranges, *by) if ranges else data.repartitionByRange(*by)
    data = data.withColumn("_range", F.spark_partition_id())
    path = run_dir(spark, "scan-input")
    data.write.parquet(path)
    data = spark.read.schema(data.schema).parquet(path)
    share = [*keys, "_range"]
    end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*share).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inside = data.select(
        "*", *[_fold(how, F.col(src), w_in).alias(f"_in_{out}") for out, (how, src) in folds.items()])
    # One summary row per key and range, partially aggregated before its shuffle.
    summary = data.groupBy(*share).agg(
        *[_whole(how, F.col(src), order).alias(f"_tot_{out}") for out, (how, src) in folds.items()])
    w_carry = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *share, *[_fold(how, F.col(f"_tot_{out}"), w_carry).alias(f"_carry_{out}")
                  for out, (how, _src) in folds.items()])
    joined = inside.join(carry, share, "left")
    return joined.select(
        *df.columns,
        *[_combine(how, F.col(f"_in_{out}"), F.col(f"_carry_{out}")).alias(out)
          for out, (how, _src) in folds.items()],
    )
