"""Price cuts in a versioned price history, held against the lowest price before them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import c
from .stamps import Validity

#: Bounds of versions that hold since always or until further notice, in microseconds.
ALWAYS, FOREVER = -(2**62), 2**62


def price_cuts(history: DataFrame, keys: list[str], price: str, period: _dt.timedelta, validity: Validity = Validity()) -> DataFrame:
    """One row per key and cut: ``cut_at``, ``old_price``, ``new_price``, ``lowest_before`` and ``genuine``.

    A key has a cut where versions of it end and others start at the same moment,
    the lowest of the starting prices being below the lowest of the ending ones.
    ``lowest_before`` is the lowest price that held at any time in the ``period``
    before; a cut is genuine if its new price is lower still. Versions without a
    price, with a NULL key part, or that hold at no moment do not count, and the
    current flag plays no part.

    Versions meet cuts within blocks of time as long as the period, so the work for
    a key grows with its price changes per period, not with its whole history.
    """
    length = period // _dt.timedelta(microseconds=1)
    bound = {"start": F.coalesce(F.unix_micros(c(validity.effective)), F.lit(ALWAYS)), "end": F.coalesce(F.unix_micros(c(validity.end)), F.lit(FOREVER))}
    present = history.dropna(subset=[*keys, price])
    versions = present.select(*[c(k) for k in keys], c(price).alias("price"), *[v.alias(n) for n, v in bound.items()]).where("start < end")

    moments = F.array(F.struct(F.col("start").alias("at"), F.col("price").alias("new")), F.struct(F.col("end").alias("at"), F.lit(None).alias("new")))
    turns = versions.select(*keys, "price", F.explode(moments).alias("turn")).groupBy(*keys, F.col("turn.at").alias("at")).agg(
        F.min("turn.new").alias("new"), F.min(F.when(F.col("turn.new").isNull(), F.col("price"))).alias("old")
    )
    cuts = turns.where("new < old").withColumn("since", F.col("at") - length)

    def block(at):
        return F.floor(at / F.lit(length)).cast("int")

    # Only the stretch between a key's first and last cut matters.
    reach = cuts.groupBy(*keys).agg(F.min("since").alias("first"), F.max("at").alias("last"))
    near = versions.join(reach, keys).where("start < last and end > first")
    begin, finish = F.greatest("start", "first"), F.least("end", "last")
    cut_up = near.select(*keys, "price", begin.alias("start"), finish.alias("end")).withColumn("block", F.explode(F.sequence(block(F.col("start")), block(F.col("end") - 1))))
    inside = {"start": F.greatest("start", F.col("block") * F.lit(length)), "end": F.least("end", (F.col("block") + 1) * F.lit(length))}
    pieces = cut_up.withColumns(inside).groupBy(*keys, "block", "start", "end").agg(F.min("price").alias("price"))

    asked = cuts.withColumn("block", F.explode(F.sequence(block(F.col("since")), block(F.col("at") - 1))))
    met = asked.join(pieces, [*keys, "block"]).where("start < at and end > since")
    lowest = met.groupBy(*keys, "at", "old", "new").agg(F.min("price").alias("lowest"))
    return lowest.select(
        *keys, F.timestamp_micros("at").alias("cut_at"), F.col("old").alias("old_price"), F.col("new").alias("new_price"),
        F.col("lowest").alias("lowest_before"), (F.col("new") < F.col("lowest")).alias("genuine"),
    )
