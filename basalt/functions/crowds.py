"""Pairs of overlapping boxes by a tree of cells that adapts to crowded places.

The plane is one cell at first.  A cell with many boxes is split into 16, if that
saves about as many comparisons as its copies of boxes cost, or more.  So
clustered boxes end in small cells, a huge box is copied only to cells where others are,
and boxes stacked on one spot stay together; these are compared in blocks, so that a
stack is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basalt.session import stored

#: Boxes up to which a cell isn't split, and the most boxes of a cell compared in one block.
CROWD, BLOCK = 128, 1024
#: A cluster in one corner of its cell is reached by splits that gain nothing yet, but copy large boxes.
ALLOWANCE = 0.05
SIDES = ("min_x", "max_x", "min_y", "max_y")
CELL = ["depth", "gx", "gy"]


def _at(side: str, depth: int) -> Column:
    """Place of a coordinate among cells whose edge is 4 ** depth."""
    return F.shiftright(F.floor(side).cast("long"), 2 * depth)


def _touched(boxes: DataFrame, depth: int, inside: bool) -> DataFrame:
    """A copy of each box for every cell of this depth that it touches, within its cell of the depth above."""
    def places(axis):
        low, high = _at(f"min_{axis}", depth), _at(f"max_{axis}", depth)
        above = F.col(f"g{axis}") * 4 if inside else None
        return F.sequence(F.greatest(low, above), F.least(high, above + 3)) if inside else F.sequence(low, high)

    split = boxes.withColumns({"xs": places("x"), "ys": places("y")}).drop(*CELL)
    return split.withColumn("gx", F.explode("xs")).withColumn("gy", F.explode("ys")).drop("xs", "ys").withColumn("depth", F.lit(depth))


def _cells(boxes: DataFrame, crowd: int) -> DataFrame:
    """Boxes with the final cells they touch, and the number of boxes in each."""
    reach = boxes.agg(F.max(F.greatest(*(F.abs(F.floor(s).cast("double")) for s in SIDES)))).first()[0] or 0
    depth = next(d for d in range(32) if 4.0 ** d > reach or d == 31)
    rows, done = stored(_touched(boxes, depth, False), "cells"), []
    sizes = stored(rows.groupBy(CELL).agg(F.count("*").alias("boxes")), "cell-sizes")
    while depth > 0 and not sizes.where(F.col("boxes") > crowd).isEmpty():
        depth -= 1
        full = sizes.where(F.col("boxes") > crowd)
        parts = stored(_touched(rows.join(full.select(CELL), CELL), depth, True), "cells")
        counts = stored(parts.groupBy(CELL).agg(F.count("*").alias("boxes")), "cell-sizes")
        above = {"depth": F.col("depth") + 1, "gx": F.shiftright("gx", 2), "gy": F.shiftright("gy", 2)}
        cost = lambda n: F.col(n).cast("double") * (F.col(n) + crowd)
        after = counts.withColumns(above).groupBy(CELL).agg(F.sum(cost("boxes")).alias("after"))
        split = stored(full.join(after, CELL).where(F.col("after") <= cost("boxes") * (1 + ALLOWANCE)).select(CELL), "split-cells")
        done.append(rows.join(sizes.join(split, CELL, "left_anti"), CELL))
        below = lambda df: df.withColumns({f"above_{c}": e for c, e in above.items()}).join(
            split.toDF(*(f"above_{c}" for c in CELL)), [f"above_{c}" for c in CELL], "left_semi").drop(*(f"above_{c}" for c in CELL))
        rows, sizes = below(parts), below(counts)
    done.append(rows.join(sizes, CELL))
    return stored(reduce(DataFrame.unionByName, done), "crowds")


def overlapping_boxes(boxes: DataFrame, key: str, carry: list[str], crowd: int = CROWD, block: int = BLOCK) -> DataFrame:
    """Pairs ``(a, b)`` with ``a.key < b.key`` whose boxes overlap strictly on both axes, each once.

    ``boxes`` has ``key``, min_x, max_x, min_y and max_y; rows with a missing side are left
    out.  Output: ``a_`` and ``b_`` copies of these columns and of ``carry``.  A pair is
    found in the cell that holds the lower left corner of what the two boxes share.
    """
    cols = [key, *SIDES, *carry]
    whole = boxes.select(cols).dropna(subset=list(SIDES))
    cells = _cells(whole, crowd).withColumn("blocks", F.ceil(F.col("boxes") / block).cast("int"))
    cells = cells.withColumn("own", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))

    def side(name, mine, other, partners):
        return cells.select(*CELL, F.col("own").alias(mine), F.explode(partners).alias(other), *(F.col(c).alias(f"{name}_{c}") for c in cols))

    # Every two blocks of a cell meet once, whichever of them holds the smaller key.
    left = side("p", "i", "j", F.sequence(F.col("own"), F.col("blocks") - 1))
    right = side("q", "j", "i", F.sequence(F.lit(0), F.col("own")))
    corner = {a: F.floor(F.greatest(f"p_min_{a}", f"q_min_{a}")).cast("long") for a in "xy"}
    home = [F.call_function("shiftright", c, F.col("depth") * 2) == F.col(f"g{a}") for a, c in corner.items()]
    pairs = left.join(right, [*CELL, "i", "j"]).where(
        ((F.col("i") < F.col("j")) | (F.col(f"p_{key}") < F.col(f"q_{key}"))) & (F.col("p_min_x") < F.col("q_max_x")) & (F.col("q_min_x") < F.col("p_max_x"))
        & (F.col("p_min_y") < F.col("q_max_y")) & (F.col("q_min_y") < F.col("p_max_y")) & home[0] & home[1])
    first = F.col(f"p_{key}") < F.col(f"q_{key}")
    return pairs.select(*(F.when(first if n == "a" else ~first, F.col(f"p_{c}")).otherwise(F.col(f"q_{c}")).alias(f"{n}_{c}") for n in "ab" for c in cols))
