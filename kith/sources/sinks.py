"""Text sinks: recommendation lines, word-count lines and adjacency lines, written in order.

Each writer range-partitions and sorts its lines once. The same rows are then written and numbered,
so the part files read in name order give the lines in order, also when written by many tasks.
Per-dataset writers write one folder per dataset (``dataset=<name>``) and replace only the
datasets they write, or all. Each writer returns the numbered lines it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kith.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33

OFFSETS_BROADCAST_LIMIT = 1_000_000


def order_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows on ``keys`` and add ``_row``, an id that rises in this order.

    The result is checkpointed, which fixes the order on retry.
    """
    checkpoint_root(df.sparkSession)
    return (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )


def number_ordered(ordered: DataFrame, partition_by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Replace ``_row`` of ``order_rows`` by ``name`` = 1, 2, ... within each ``partition_by`` group.

    Each task's count per group (one row per task and group) gives the group's offset in that task,
    so numbering needs no single task to see a whole group.
    """
    ranged = ordered.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    per_task = ranged.groupBy("_part", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per task and group: at most the task count plus the group count. Within the limit
    # the offsets are broadcast, so the numbered rows are not shuffled.
    if offsets.count() <= OFFSETS_BROADCAST_LIMIT:
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, ["_part", *partition_by])
    numbered = joined.withColumn(name, F.col("_offset") + (F.col("_row") - F.col("_first")) + 1)
    return numbered.drop("_part", "_row", "_first", "_offset")


def number_rows(
    df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order_by`` order within each ``partition_by`` group."""
    return number_ordered(order_rows(df, [*partition_by, *order_by]), partition_by, name)


def write_ordered_text(
    ordered: DataFrame, path: str, partition_by: Sequence[str] = (), replace_all: bool = False
) -> None:
    """Write the ``line`` column of ``order_rows``' result, one folder per ``partition_by`` group.

    Rows stay in the tasks that hold them, so nothing is shuffled. An existing output is replaced;
    with ``partition_by`` only the groups written are, unless ``replace_all`` is set.
    """
    lines = ordered.sortWithinPartitions(*partition_by, "_row")
    writer = lines.select(*partition_by, "line").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static" if replace_all else "dynamic"
        )
    writer.text(path)


def recommendation_lines(recs: DataFrame) -> DataFrame:
    """``user<TAB>r1,r2,...`` for each row of ``(user_id, recommendations)``."""
    return recs.select(
        "user_id",
        F.concat_ws(
            "\t", F.col("user_id").cast("string"), F.array_join(F.col("recommendations").cast("array<string>"), ",")
        ).alias("line"),
    )


def write_recommendations(recs: DataFrame, path: str) -> DataFrame:
    """Write recommendation lines in numeric user order; returns ``(position, user_id, line)``."""
    ordered = order_rows(recommendation_lines(recs), ["user_id"])
    write_ordered_text(ordered, path)
    return number_ordered(ordered).select("position", "user_id", "line")


def write_adjacency_lines(lists: DataFrame, path: str) -> DataFrame:
    """Write ``(user_id, friends)`` as adjacency text in user order; returns ``(position, line)``.

    Friends are written as listed; a user without friends gives ``user<TAB>``.
    """
    lines = lists.select(
        "user_id",
        F.concat(
            F.col("user_id").cast("string"),
            F.lit("\t"),
            F.array_join(F.col("friends").cast("array<string>"), ","),
        ).alias("line"),
    )
    ordered = order_rows(lines, ["user_id"])
    write_ordered_text(ordered, path)
    return number_ordered(ordered).select("position", "line")


def count_lines(counts: DataFrame, style: str = "tsv") -> DataFrame:
    """``(dataset, word, line)`` in the batch program's (``tsv``) or shell's (``aligned``) format.

    ``tsv`` is ``word<TAB>n``; ``aligned`` is ``n`` right-aligned in seven characters (wider numbers
    in full), a space and the word, as ``uniq -c`` prints.
    """
    if style == "tsv":
        line = F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string"))
    elif style == "aligned":
        line = F.format_string("%7d %s", F.col("n"), F.col("word"))
    else:
        raise ValueError(f"unknown count line style {style!r}; expected 'tsv' or 'aligned'")
    return counts.select("dataset", "word", line.alias("line"))


def write_word_counts(
    counts: DataFrame, path: str, style: str = "tsv", replace_all: bool = False
) -> DataFrame:
    """Write ``(dataset, word, n)`` as one text folder per dataset, lines in word order.

    Words sort in code-point order (Spark compares strings as UTF-8 bytes). Returns
    ``(dataset, position, line)``.
    """
    ordered = order_rows(count_lines(counts, style), ["dataset", "word"])
    write_ordered_text(ordered, path, ["dataset"], replace_all=replace_all)
    return number_ordered(ordered, ["dataset"]).select("dataset", "position", "line")
