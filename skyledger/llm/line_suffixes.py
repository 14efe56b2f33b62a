"""A suffix array over sequences of line ids, with longest common prefixes, in built-in functions alone.

The input has a row per line: its document's key, its index ``at`` there and its ``line_id``. A suffix runs from a line
to the next gap in the indices, so lines that cannot repeat may simply be left out.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.llm.ordering import with_exclusive_prefix_sums
from skyledger.llm.tables import KEY_COLUMNS, staged

POSITION_COLUMNS = [*KEY_COLUMNS, "at"]

_OTHER_KEY = [f"other_{name}" for name in KEY_COLUMNS]
_END_SENTINEL = -1


def _reverse_position_window() -> WindowSpec:
    return Window.partitionBy(*KEY_COLUMNS).orderBy(F.desc("at"))


def with_sparse_rank(distinct: DataFrame, *order: str) -> DataFrame:
    """Stage distinct rows with a ``rank`` that grows in the given order, though not in steps of one."""
    in_order = distinct.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(in_order.withColumn("rank", F.monotonically_increasing_id()))


def _with_rank_pairs(suffixes: DataFrame, width: int) -> DataFrame:
    """Give each suffix the ranks of its ``first`` and ``second`` stretch of ``width`` lines.

    It is still ``needed`` if it is tied, or may be the second half of a suffix that stays tied.
    """
    stride = Window.partitionBy(*KEY_COLUMNS, F.col("at") % width).orderBy("at")
    second = F.when(
        F.col("tied") & (F.col("length") > width), F.lead("rank").over(stride)
    ).otherwise(_END_SENTINEL)
    needed = F.col("tied") | F.lag(
        F.col("tied") & (F.col("length") > width), 1, False
    ).over(stride)
    return staged(
        suffixes.withColumns({"second": second, "needed": needed}).withColumnRenamed(
            "rank", "first"
        )
    )


def suffix_array(lines: DataFrame) -> DataFrame:
    """Add each suffix's ``length``, its ``index`` in sorted order and its ``ranks`` by its first 1, 2, 4, ... lines.

    Each pass doubles the width by ranking the distinct pairs of ranks, so a line that occurs everywhere is ranked
    once. Suffixes whose order is settled leave the passes. Equal suffixes sort by their place.
    """
    at = F.col("at")
    gap_follows = ~F.lag("at").over(_reverse_position_window()).eqNullSafe(at + 1)
    suffixes = (
        lines.withColumn("end", F.when(gap_follows, at + 1))
        .withColumn(
            "length",
            F.last("end", ignorenulls=True).over(_reverse_position_window()) - at,
        )
        .withColumns(
            {"rank": F.col("line_id"), "ranks": F.array("line_id"), "tied": F.lit(True)}
        )
        .drop("end")
    )
    settled, width = [], 1
    while True:
        pairs = _with_rank_pairs(suffixes, width)
        settled.append(pairs.filter(~F.col("needed")))
        width *= 2
        still_tied = ((F.count("*") > 1) & (F.max("length") > width)).alias(
            "still_tied"
        )
        names = with_sparse_rank(
            pairs.filter("needed").groupBy("first", "second").agg(still_tied),
            "first",
            "second",
        )
        ranks = F.when(F.col("tied"), F.array_append("ranks", F.col("rank"))).otherwise(
            F.col("ranks")
        )
        suffixes = (
            pairs.filter("needed")
            .join(names, ["first", "second"])
            .select(
                *lines.columns,
                "length",
                "rank",
                ranks.alias("ranks"),
                F.col("still_tied").alias("tied"),
            )
        )
        if names.filter("still_tied").isEmpty():
            break
    parts = [
        part.select(*lines.columns, "length", "ranks") for part in [*settled, suffixes]
    ]
    return staged(
        with_exclusive_prefix_sums(
            reduce(DataFrame.union, parts),
            ["line_id", "ranks", *POSITION_COLUMNS],
            index=F.lit(1),
        )
    )


def _with_predecessors(suffixes: DataFrame) -> DataFrame:
    """Add the place of the suffix sorted before, and bounds on their common prefix from the ranks that they share.

    Where two passages match, their suffixes are neighbours pair after pair, and all these matches end at the same
    line. Only the last pair, which ``closes`` the chain, has to be compared.
    """
    described = [
        F.col(name).alias(f"other_{name}")
        for name in [*POSITION_COLUMNS, "length", "ranks"]
    ]
    others = suffixes.select((F.col("index") + 1).alias("index"), *described)
    shared_ranks = F.size(
        F.array_remove(
            F.zip_with("ranks", "other_ranks", lambda a, b: a.eqNullSafe(b)), False
        )
    )
    differing_width = F.pow(2, F.greatest(shared_ranks, F.lit(0))).cast("long")
    shorter = F.least("length", "other_length")
    diagonal = F.struct(
        *_OTHER_KEY, F.col("other_at") - F.col("at"), F.col("at") + F.col("length")
    )
    bounded = (
        suffixes.join(others, "index", "left")
        .withColumn("at_least", F.least(F.shiftright(differing_width, 1), shorter))
        .withColumn("at_most", F.least(differing_width - 1, shorter))
    )
    continues = (F.col("at_least") > 1) & F.lag(diagonal).over(
        _reverse_position_window()
    ).eqNullSafe(diagonal)
    return staged(
        bounded.withColumn("closes", ~continues).drop(
            "ranks", "other_ranks", "other_length"
        )
    )


def with_lcp(suffixes: DataFrame) -> DataFrame:
    """Replace a suffix array's ``ranks`` by ``lcp``: the lines that each suffix shares with the one sorted before."""
    neighbours = _with_predecessors(suffixes)
    lines = suffixes.select(*POSITION_COLUMNS, "line_id")
    step = F.col("step")
    mismatches = (
        neighbours.filter(F.col("closes") & (F.col("at_least") < F.col("at_most")))
        .withColumn("step", F.explode(F.sequence("at_least", F.col("at_most") - 1)))
        .withColumns({"here": F.col("at") + step, "there": F.col("other_at") + step})
        .join(lines.toDF(*KEY_COLUMNS, "here", "line_here"), [*KEY_COLUMNS, "here"])
        .join(lines.toDF(*_OTHER_KEY, "there", "line_there"), [*_OTHER_KEY, "there"])
        .filter(F.col("line_here") != F.col("line_there"))
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(step).alias("mismatch"))
    )
    match_end = F.when(F.col("closes"), F.col("at") + F.coalesce("mismatch", "at_most"))
    lcp = F.last(match_end, ignorenulls=True).over(_reverse_position_window()) - F.col(
        "at"
    )
    return neighbours.join(mismatches, POSITION_COLUMNS, "left").select(
        *suffixes.drop("ranks").columns, lcp.alias("lcp")
    )
