"""Sharding along a Hilbert curve, so that each shard covers a small region of the metadata.

Several metadata columns are quantised to ``BITS`` bits each, which gives every
document a cell in a small grid. A Hilbert curve visits the cells so that
neighbours on the curve are neighbours in every dimension. Documents are ordered
by curve index and the order is cut into runs of equal length: readers that
filter on any of the columns can skip most shards by their minima and maxima.

Places in the order come from counts, not from one global sort: documents are
counted by cell and, within large cells, by a hash of the id; a running sum over
these few groups gives each group's first place, and only the order inside a
group is sorted. A cell that holds a third of the corpus is split like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.text import let

BITS = 4
#: Documents that one task sorts.
GROUP_ROWS = 200_000


def hilbert_index(cell: Column, dimensions: int, bits: int) -> Column:
    """Place on the Hilbert curve of an array of ``dimensions`` integers of ``bits`` bits each.

    From the highest bit down, each coordinate flips or swaps the lower bits of
    the first one, which turns the curve inside each half; the Gray code of the
    interleaved bits is then the index.
    """
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(dimensions)])

    def turn(x: Column, step: Column) -> Column:
        low, first, own = step["bit"] - 1, F.get(x, F.lit(0)), F.get(x, step["i"])
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        return F.when(own.bitwiseAND(step["bit"]) != 0, F.transform(
            x, lambda v, i: F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))).otherwise(F.transform(
                x, lambda v, i: F.when((i == 0) != (i == step["i"]), v.bitwiseXOR(swap)).otherwise(v)))

    def interleave(x: Column) -> Column:
        places = [(b, i) for b in range(bits - 1, -1, -1) for i in range(dimensions)]
        return F.array(*[F.shiftright(F.get(x, F.lit(i)), b).bitwiseAND(1) for b, i in places])

    def undo_gray(gray: Column) -> Column:
        return F.aggregate(gray, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("last")), lambda seen, bit: let(
            seen["last"].bitwiseXOR(bit), lambda b: F.struct((seen["n"] * 2 + b).alias("n"), b.alias("last"))))["n"]

    turned = F.aggregate(steps, cell, lambda x, step: turn(x, step)) if bits > 1 else cell
    return let(turned, lambda x: undo_gray(interleave(x)))


def _ordinal(column: str, kind: str) -> Column:
    """A number that orders like the column; strings by their first seven bytes."""
    value = F.col(column)
    if kind != "string":
        return F.coalesce(value.cast("double"), F.lit(-1.0))
    prefix = F.rpad(F.hex(F.substring(F.encode(F.coalesce(value, F.lit("")), "utf-8"), 1, 7)), 14, "0")
    return F.conv(prefix, 16, 10).cast("double")


def curve_order(docs: DataFrame, by: list[str], bits: int = BITS) -> DataFrame:
    """``docs`` with ``curve``: the Hilbert index of the columns in ``by``.

    Each column is cut at its quantiles over the whole table, so cells are as
    evenly filled as its ties allow. Nulls order first.
    """
    kinds = dict(docs.dtypes)
    cuts = [q / (1 << bits) for q in range(1, 1 << bits)]
    ordinals = F.array(*[_ordinal(c, kinds[c]) for c in by])
    quantiles = docs.agg(*[F.percentile_approx(_ordinal(c, kinds[c]), cuts).alias(f"q{i}") for i, c in enumerate(by)])
    rows = docs.select(F.struct("*").alias("doc"), ordinals.alias("ordinals"),
                       quantiles.select(F.array("*")).scalar().alias("cuts"))
    cell = F.zip_with("ordinals", "cuts", lambda v, q: F.size(F.filter(
        F.array_distinct(q), lambda c: c < v)))
    return rows.select("doc.*", hilbert_index(F.transform(cell, lambda v: F.least(v, F.lit((1 << bits) - 1))),
                                              len(by), bits).alias("curve"))


def assign_shards(docs: DataFrame, by: list[str], shards: int, bits: int = BITS,
                  group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0).

    Shard sizes in rows differ by at most one. Ties on the curve are ordered by a
    hash of the id, then the id; repeated rows get slots of their own. Columns named
    ``curve``, ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    own = docs.drop("curve", "shard", "slot")
    rows = curve_order(own, by, bits).select(F.struct(*own.columns).alias("doc"), "curve")
    cells = rows.groupBy("curve").agg(F.ceil(F.count("*") / group_rows).alias("parts"))
    id_hash = F.xxhash64("doc.doc_id")
    split = rows.join(F.broadcast(cells), "curve").withColumn("part", F.pmod(id_hash, F.col("parts")))
    groups = split.groupBy("curve", "part").agg(F.count("*").alias("n"))
    before = Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("curve", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                            F.sum("n").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("curve", "part").orderBy(id_hash, "doc.doc_id")
    place, total = F.col("place"), F.col("total")
    placed = (split.withColumn("row", F.row_number().over(inside) - 1).join(offsets, ["curve", "part"])
              .withColumn("place", F.col("first") + F.col("row"))
              .withColumn("shard", F.floor(place * shards / total).cast("int")))
    first = F.floor((F.col("shard") * total + shards - 1) / shards)
    return placed.select("doc.*", "curve", "shard", (place - first).cast("long").alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Writes one folder per shard, its rows in slot order."""
    (assigned.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
