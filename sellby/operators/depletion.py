"""First-expired, first-out (FEFO) allocation of orders to receipts, by earliest cutoff.

A receipt's sales depend on the stock remaining in the others, so a listing's receipts must be processed sequentially.
Orders can be processed in parallel: a distributed running total indexes their units, and each receipt maps to the
index range between its arrival and its cutoff. Only the receipts are then replayed, as a sorted stream, so a task
keeps in memory only those that are in stock at the same time.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellby.clock import SECONDS_PER_HOUR
from sellby.keys import LISTING_KEY
from sellby.operators.intervals import range_join
from sellby.operators.running import SlicedWindow, add_running_totals
from sellby.workspace import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEVER_SENTINEL = 2**63 - 1
_ARROW_BATCH_SIZE = 10_000
_SALES_COLUMNS = [*LISTING_KEY, "rec_id", "sold_units", "last_unit"]


def _deplete_receipts(receipts: Iterable[dict]) -> Iterator[dict]:
    """Yield a listing's receipts that have sales, with `sold_units` and `last_unit` added.

    A receipt can fulfill the unit indexes in [`opens`, `closes`). The input must be sorted by `opens`.
    """
    stock_heap, next_unit = [], 0
    for incoming in chain(receipts, [None]):
        next_arrival = incoming["opens"] if incoming else math.inf
        while stock_heap and next_unit < next_arrival:
            current = stock_heap[0][-1]
            allocated = min(
                current["quantity"] - current["sold_units"],
                min(current["closes"], next_arrival) - next_unit,
            )
            if allocated > 0:
                next_unit += allocated
                current.update(
                    sold_units=current["sold_units"] + allocated,
                    last_unit=next_unit - 1,
                )
            else:
                heapq.heappop(stock_heap)
                if current["sold_units"]:
                    yield current
        if incoming:
            next_unit = next_arrival
            heapq.heappush(
                stock_heap,
                (
                    incoming["cutoff_epoch"],
                    incoming["rec_id"],
                    incoming | {"sold_units": 0},
                ),
            )


def _deplete_listings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    receipts = chain.from_iterable(batch.to_pylist() for batch in batches)
    sales = chain.from_iterable(
        _deplete_receipts(group)
        for _, group in groupby(receipts, itemgetter(*LISTING_KEY))
    )
    while rows := list(islice(sales, _ARROW_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema(dict.fromkeys(_SALES_COLUMNS, pa.int64()))
        )


def _build_timeline(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a timeline of orders, receipt arrivals and cutoffs, with each listing's cumulative units in `so_far`."""
    valid_receipts = receipts.fillna(_NEVER_SENTINEL, ["cutoff_epoch"]).filter(
        F.col("received_epoch") < F.col("cutoff_epoch")
    )
    boundaries = valid_receipts.select(
        *LISTING_KEY,
        F.struct("rec_id", "cutoff_epoch", "quantity").alias("receipt"),
        F.explode(F.array("received_epoch", "cutoff_epoch")).alias("second"),
    )
    order_events = orders.groupBy(*LISTING_KEY, "ordered_at").agg(
        F.sum("quantity").alias("units")
    )
    events = boundaries.unionByName(
        order_events.withColumn("second", F.unix_seconds("ordered_at")),
        allowMissingColumns=True,
    )
    boundaries_first = SlicedWindow(
        LISTING_KEY,
        ["second", F.asc_nulls_first("ordered_at")],
        F.floor(F.col("second") / SECONDS_PER_HOUR),
    )
    return add_running_totals(events, boundaries_first, so_far=F.col("units")).drop(
        "second"
    )


def allocate_orders_fefo(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each receipt's `sold_units` and `last_sold_at`, the time of the last order it fulfilled (null if none).

    An order's `quantity`, which must be positive, is allocated to its listing's receipts where `received_epoch <=
    ordered_at < cutoff_epoch`, ordered by cutoff and then by the unique `rec_id`. Receipts with a null cutoff never
    expire and are used last. Unfulfilled units are lost sales, not backorders.
    """
    timeline = materialize(_build_timeline(receipts, orders))
    cumulative_units = F.col("so_far")
    sales = (
        timeline.dropna(subset="receipt")
        .groupBy(*LISTING_KEY, "receipt")
        .agg(
            F.min(cumulative_units).alias("opens"),
            F.max(cumulative_units).alias("closes"),
        )
        .filter(F.col("opens") < F.col("closes"))
        .select(*LISTING_KEY, "receipt.*", "opens", "closes")
        .repartition(*LISTING_KEY)
        .sortWithinPartitions(*LISTING_KEY, "opens")
        .mapInArrow(
            _deplete_listings, ", ".join(f"{name} bigint" for name in _SALES_COLUMNS)
        )
    )
    order_events = timeline.dropna(subset="ordered_at")
    last_orders = range_join(
        sales,
        order_events,
        LISTING_KEY,
        F.col("last_unit"),
        cumulative_units - F.col("units"),
        cumulative_units,
    )
    receipt_sales = last_orders.select(
        "rec_id", "sold_units", F.col("ordered_at").alias("last_sold_at")
    )
    return receipts.join(receipt_sales, "rec_id", "left").fillna(0, ["sold_units"])
