"""Aggregate the slices of many overlapping selections in a single scan of the fact table.

Each row is tagged with a bitmask of the selections it matches. Rows are pre-aggregated by mask before being
exploded to one row per selection, so adding selections does not multiply the fact rows to shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from tillworks.functions.measures import total
from tillworks.functions.numbers import ratio
from tillworks.operators.rollups import alias_columns
from tillworks.plans.dashboard.selections import (
    FILTERS,
    Selection,
    filter_to_selected_years,
)

SELECTIONS_PER_MASK = 63
MEMBERSHIP_COLUMNS = ("_page", "_mask")
SLICE_KEYS = ("selection_id", "is_prior")

_ADDITIVE_AGGREGATES = {
    "lines": "count(*)",
    "revenue": "sum(revenue)",
    "profit": "sum(profit)",
    "units": "sum(quantity)",
    "margin_sum": "sum(margin_pct)",
    "margin_count": "count(margin_pct)",
    "ship_days_sum": "sum(ship_days)",
    "ship_days_count": "count(ship_days)",
}


def rollup(fact: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate sums and counts by the five filter columns and ``keys``. The result can serve any selection."""
    return fact.groupBy(*FILTERS.values(), *keys).agg(
        *alias_columns(additive_aggregates())
    )


def additive_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions a rollup needs to serve :meth:`Slices.totals`."""
    return {name: expr(aggregate) for name, aggregate in _ADDITIVE_AGGREGATES.items()}


def build_order_count_rollup(fact: DataFrame) -> DataFrame:
    """Build a rollup for counting distinct orders by month and filter values, for any selection.

    Orders with the same set of month and filter value combinations contribute equally to every slice. Each such
    group is reduced to one representative order with the group size in ``weight``, so the rollup grows far more
    slowly than the number of orders.
    """
    combinations = sort_array(
        collect_set(struct(*FILTERS.values(), "order_month"))
    ).alias("cells")
    orders_df = fact.dropna(subset="order_id").groupBy("order_id").agg(combinations)
    weighted_orders_df = orders_df.groupBy("cells").agg(
        F.min("order_id").alias("order_id"), count("*").alias("weight")
    )
    return weighted_orders_df.select("order_id", "weight", inline("cells"))


class Slices:
    """Filtered views of the fact table, one per selection.

    Totals are computed from the first of the materialized ``rollups`` (see :func:`rollup`) that has the required
    columns, falling back to the fact table. Distinct order counts are non-additive, so they are computed from the
    fact table or from ``shapes``, the materialized order count rollup (see :func:`build_order_count_rollup`).
    """

    def __init__(
        self,
        fact: DataFrame,
        selections: Sequence[Selection],
        rollups: Sequence[DataFrame] = (),
        shapes: DataFrame | None = None,
    ):
        self.fact = fact
        self.selections = list(selections)
        self.rollups = list(rollups)
        self.shapes = shapes

    def with_prior_years(self) -> "Slices":
        """Return these slices plus their prior-year comparisons, flagged by ``is_prior``."""
        prior_selections = [selection.prior_year() for selection in self.selections]
        return Slices(
            self.fact, self.selections + prior_selections, self.rollups, self.shapes
        )

    def totals(
        self, *keys: str, orders: bool = False, numerous: bool = False
    ) -> DataFrame:
        """Aggregate by slice and ``keys``, returning one row per non-empty group, including groups with null keys.

        Outputs ``lines``, ``revenue``, ``profit``, ``units``, ``mean_margin``, ``mean_ship_days`` and, if requested,
        the distinct count ``orders``. Set ``numerous`` for high-cardinality keys such as customers: rows are then
        repartitioned by key before being exploded per slice, which avoids shuffling the exploded rows.
        """
        partials_df = self.partials(
            {key: col(key) for key in keys}, additive_aggregates()
        )
        measures = list(_ADDITIVE_AGGREGATES)
        if orders:
            partials_df = partials_df.unionByName(
                self._partial_orders(keys), allowMissingColumns=True
            )
            measures.append("orders")
        if numerous:
            partials_df = partials_df.repartition(*keys)
        totals_df = (
            self.spread(partials_df)
            .groupBy(*SLICE_KEYS, *keys)
            .agg(*(total(name).alias(name) for name in measures))
        )
        return totals_df.withColumns(
            {
                "mean_margin": ratio(col("margin_sum"), col("margin_count")),
                "mean_ship_days": ratio(col("ship_days_sum"), col("ship_days_count")),
            }
        )

    def breakdown(
        self, *keys: str, orders: bool = False, numerous: bool = False
    ) -> DataFrame:
        """Return :meth:`totals`, excluding groups with a null key."""
        return self.totals(*keys, orders=orders, numerous=numerous).dropna(subset=keys)

    def partials(
        self, keys: Mapping[str, Column], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Return partial ``aggregates`` by ``MEMBERSHIP_COLUMNS`` and ``keys``, possibly at a finer grain."""
        for rollup_df in self.rollups:
            if {*keys, *aggregates} <= set(rollup_df.columns):
                return self._masked(rollup_df)
        return self.lines.groupBy(*MEMBERSHIP_COLUMNS, *alias_columns(keys)).agg(
            *alias_columns(aggregates)
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The order lines matching at least one selection, with ``MEMBERSHIP_COLUMNS`` added."""
        return self._masked(filter_to_selected_years(self.fact, self.selections))

    def spread(self, masked_df: DataFrame) -> DataFrame:
        """Explode each row into one row per matching slice, replacing ``MEMBERSHIP_COLUMNS`` with ``SLICE_KEYS``."""
        bit_positions = sequence(
            lit(0), lit(min(max(len(self.selections), 1), SELECTIONS_PER_MASK) - 1)
        )
        exploded_df = masked_df.withColumn("_bit", explode(bit_positions)).filter(
            "getbit(_mask, _bit) = 1"
        )
        index = expr(f"_page * {SELECTIONS_PER_MASK} + _bit")
        keyed_df = exploded_df.withColumns(
            {"selection_id": self.ids[index], "is_prior": self._are_prior[index]}
        )
        return keyed_df.drop(*MEMBERSHIP_COLUMNS, "_bit")

    @cached_property
    def ids(self) -> Column:
        """The selection IDs as an array literal."""
        return lit([selection.selection_id for selection in self.selections]).cast(
            "array<bigint>"
        )

    @cached_property
    def _are_prior(self) -> Column:
        return lit([selection.is_prior for selection in self.selections]).cast(
            "array<boolean>"
        )

    @cached_property
    def _masks(self) -> Column:
        """An array with one bitmask per page of 63 selections; usually there is only one page."""
        offsets = range(0, max(len(self.selections), 1), SELECTIONS_PER_MASK)
        return array(
            *(
                _mask(self.selections[offset : offset + SELECTIONS_PER_MASK])
                for offset in offsets
            )
        )

    def _masked(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*", posexplode(self._masks).alias(*MEMBERSHIP_COLUMNS)
        ).filter(col("_mask") != 0)

    def _partial_orders(self, keys: Sequence[str]) -> DataFrame:
        """Count distinct orders by ``MEMBERSHIP_COLUMNS`` and ``keys``.

        An order belongs to every slice containing one of its lines, so the line masks are combined with bitwise OR
        and each order is shuffled once rather than once per slice.
        """
        if self.shapes is not None and set(keys) <= set(self.shapes.columns):
            masked_df = self._masked(self.shapes)
            order_keys = ["order_id", "weight"]
            order_count = F.sum("weight")
        else:
            masked_df = self.lines.dropna(subset="order_id")
            order_keys = ["order_id"]
            order_count = count("*")
        orders_df = masked_df.groupBy("_page", *keys, *order_keys).agg(
            bit_or("_mask").alias("_mask")
        )
        return orders_df.groupBy(*MEMBERSHIP_COLUMNS, *keys).agg(
            order_count.alias("orders")
        )


def _mask(selections: Sequence[Selection]) -> Column:
    """Build a bitmask with bit i set if the row matches selection i, using one lookup per filter, not per selection."""
    selection_filters = [selection.admitted() for selection in selections]
    filter_masks = [lit(2 ** len(selections) - 1).cast("bigint")]
    for column in FILTERS.values():
        unfiltered_mask = sum(
            1 << bit
            for bit, filters in enumerate(selection_filters)
            if column not in filters
        )
        mask_by_value = defaultdict(int)
        for bit, filters in enumerate(selection_filters):
            for value in filters.get(column, ()):
                mask_by_value[value] |= unfiltered_mask | 1 << bit
        mask = lit(unfiltered_mask)
        if mask_by_value:
            lookup = map_from_arrays(
                lit(list(mask_by_value)), lit(list(mask_by_value.values()))
            )
            mask = coalesce(try_element_at(lookup, col(column)), mask)
        filter_masks.append(mask.cast("bigint"))
    return reduce(lambda left, right: left.bitwiseAND(right), filter_masks)
