"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling, in DataFrame operations only.

Each source's documents are cut into blocks. A cycle gives every source a quota of blocks in proportion to its weight;
a source that holds a of the cycle's L blocks releases its i-th at slot floor(i L / a), due before slot
ceil((i + 1) L / a). Running the released block with the earliest deadline at every slot keeps each source less than one
block from its share at any point. Cycles with equal quotas have the same order, so one is worked out for each
combination of quotas (they change only when a source runs out) and all blocks are placed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.graph import saved
from cairn.llm.numbering import document_key, numbered

CYCLE = 400
BLOCK_ROWS = 16

#: Order of one cycle: for each slot, the entry of ``parts`` (quota, blocks left) whose released block is due first. Slots for
#: which none is released, as a source has run out, are left out.
_EARLIEST_DEADLINE = """
aggregate(sequence(0, cast(slots as int) - 1),
  struct(transform(parts, p -> 0) as done, cast(array() as array<int>) as picked),
  (state, t) -> transform(array(array_min(transform(parts, (p, k) -> CASE
      WHEN state.done[k] < p.blocks AND floor(state.done[k] * slots / p.quota) <= t
      THEN struct(cast(ceil((state.done[k] + 1) * slots / p.quota) as int) as due, k as k) END))),
    pick -> struct(transform(state.done, (d, k) -> if(k = pick.k, d + 1, d)) as done,
                   if(pick is null, state.picked, array_append(state.picked, pick.k)) as picked))[0],
  state -> state.picked)
"""


def _quotas(sources: DataFrame, weights: dict[str, float] | None, block_rows: int) -> DataFrame:
    """Per source its first row number, its number of blocks and its blocks per cycle."""
    if weights is None:
        weight = F.sqrt("rows")
    else:
        weight = F.coalesce(*(F.when(F.col("source").eqNullSafe(k), F.lit(float(w))) for k, w in weights.items()), F.lit(0.0))
    whole = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    return (sources.withColumn("weight", weight)
            .withColumn("first_row", F.coalesce(F.sum("rows").over(whole), F.lit(0)))
            .withColumn("blocks", F.ceil(F.col("rows") / block_rows))
            .withColumn("quota", F.greatest(F.lit(1), F.round(CYCLE * F.col("weight") / F.greatest(
                F.sum("weight").over(Window.partitionBy()), F.lit(1e-300)))).cast("bigint")))


def _block_places(quotas: DataFrame) -> DataFrame:
    """Rows (source, block, place): the slot of every block in the whole mixture."""
    full = F.floor(F.col("blocks") / F.col("quota"))
    changes = quotas.select(F.explode(F.array(F.lit(0).cast("bigint"), full, full + 1)).alias("start")).distinct()
    spans = (changes.withColumn("end", F.lead("start").over(Window.orderBy("start"))).where("end is not null")
             .join(quotas, F.col("start") * F.col("quota") < F.col("blocks"))
             .withColumn("blocks", F.least("quota", F.col("blocks") - F.col("start") * F.col("quota")).cast("int"))
             .groupBy("start", "end").agg(F.sort_array(F.collect_list(F.struct("source", "quota", "blocks"))).alias("parts"),
                                          F.sum("quota").alias("slots"), F.sum("blocks").alias("length"))
             .withColumn("before", F.coalesce(F.sum((F.col("end") - F.col("start")) * F.col("length")).over(
                 Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    order = spans.select("start", "end", "before", "length", "parts", F.posexplode(F.expr(_EARLIEST_DEADLINE)).alias("slot", "k"))
    nth = F.row_number().over(Window.partitionBy("start", "k").orderBy("slot")) - 1
    return (order.withColumn("nth", nth).withColumn("part", F.col("parts")[F.col("k")]).drop("parts")
            .withColumn("cycle", F.explode(F.expr("sequence(start, end - 1)")))
            .select("part.source", (F.col("cycle") * F.col("part.quota") + F.col("nth")).alias("block"),
                    (F.col("before") + (F.col("cycle") - F.col("start")) * F.col("length") + F.col("slot")).alias("place")))


def mixture(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The place of every document in the mixture: doc_key, doc_id, source, block, place, row_in_block.

    ``weights`` maps sources to target weights of any scale; by default a source weighs the square root of its number of
    documents, which tempers large sources. Weights are met in steps of 1/400. A source that is not named, or weighs
    nothing, still gets one block per cycle. When a source runs out, the others share its slots in proportion to their
    weights, until every document is placed once. A null source is a source of its own. Rows that repeat a doc_id, and
    rows without doc_id that repeat a text, are placed each. An empty table gives an empty mixture.
    """
    facts = docs.select("source", document_key().alias("doc_key"), "doc_id").withColumn("shuffled", F.xxhash64("doc_key"))
    rows = saved(numbered(facts, ["source", "shuffled", "doc_key"]).select("row.*", F.col("number").alias("row")), "sources")
    quotas = saved(_quotas(rows.groupBy("source").agg(F.count("*").alias("rows")), weights, block_rows), "quotas")
    places = _block_places(quotas)
    first = quotas.select(F.col("source").alias("_source"), "first_row")
    placed = (rows.join(first, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("at", F.col("row") - F.col("first_row"))
              .withColumn("block", F.floor(F.col("at") / block_rows))
              .withColumn("row_in_block", F.pmod("at", F.lit(block_rows)).cast("int")))
    places = places.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "place")
    return (placed.join(places, (F.col("block") == F.col("_block")) & F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_key", "doc_id", "source", "block", "place", "row_in_block"))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, sorted into the mixture's order.

    Written as files, the table reads in that order from the first file to the last. Repeated rows stay together.
    """
    place = (mixture(docs, weights, block_rows).groupBy("doc_key")
             .agg(F.min(F.struct("place", "row_in_block")).alias("_place"))
             .select(F.col("doc_key").alias("_doc_key"), "_place.place", "_place.row_in_block"))
    row = F.struct(*(docs[c] for c in docs.columns)).alias("_row")
    return (docs.select(row, document_key().alias("_key")).join(place, F.col("_key") == F.col("_doc_key"))
            .repartitionByRange("place", "row_in_block").sortWithinPartitions("place", "row_in_block", "_key")
            .select("_row.*"))
