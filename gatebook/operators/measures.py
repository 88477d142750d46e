"""Evaluate measures across multiple tables with arbitrary grouping columns and value filters.

Columns are referenced as ``table.column``. A filter or grouping applies to the table it names and
propagates from a dimension to the fact tables that reference it; ``fans`` and ``fan_segments`` act
as one dimension. Other measures are unaffected: a city filter limits tickets sold but not capacity.

Groups come from the requested measures' source rows. A measure's grain is the set of grouping
columns that apply to it. A coarser-grained measure is repeated across the finer groups of other
measures. If no finer group exists, it gets its own row, with the columns outside its grain marked
as rolled up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook import labels, scratch
from gatebook.concurrency import map_concurrently
from gatebook.operators.catalogue import MEASURES, Measure, AggregateMeasure
from gatebook.operators.joins import null_safe_isin, lookup, union_by_name
from gatebook.sources import schemas

Tables = Mapping[str, DataFrame]
Filters = Mapping[str, Sequence[Any] | None]

ROLLED_UP = "rolled_up"

_DIMENSION_KEYS = {
    "fans": "fan_id",
    "fan_segments": "fan_id",
    "games": "game_id",
    "campaigns": "campaign_id",
}


class Field(NamedTuple):
    """A table-qualified column reference."""

    table: str
    column: str

    @classmethod
    def named(cls, name: str) -> Field:
        """Parse a ``table.column`` reference."""
        table, _, column = name.partition(".")
        if table not in schemas.PUBLISHED_SCHEMAS or not column:
            raise ValueError(f"{name!r} is not of the form <published table>.<column>")
        return cls(table, column)

    @property
    def alias(self) -> str:
        """A column alias that stays unambiguous when tables are joined."""
        return f"{self.table}__{self.column}"

    def reaches(self, table: str) -> bool:
        """Return whether filtering or grouping by this column applies to ``table``."""
        key = _DIMENSION_KEYS.get(self.table)
        return table == self.table or key in schemas.PUBLISHED_SCHEMAS[table].names


FieldPath = tuple[Field, ...]


def cube_grouping_sets(group_by: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the grouping sets of a cube over ``group_by``, including the grand total."""
    return [
        subset
        for size in range(len(group_by) + 1)
        for subset in combinations(group_by, size)
    ]


@dataclass(frozen=True)
class _MeasureQuery:
    """The tables, grouping columns, filters and aggregates of a single measure query."""

    tables: Tables
    by: tuple[Field, ...]
    filters: Mapping[Field, Sequence[Any]]
    groupings: list[set[Field]]
    known_only: bool
    keep_blank: bool
    totals: Mapping[AggregateMeasure, str]

    def reach(self, table: str) -> FieldPath:
        """Return the table's grain in this query: the grouping columns that apply to it."""
        return tuple(field for field in self.by if field.reaches(table))

    def weight(self, field: Field) -> int:
        """Return the column's bit value in the ``rolled_up`` bitmask."""
        return 1 << (len(self.by) - 1 - self.by.index(field))

    def _labels(self, table: str) -> list[Column]:
        fields = dict.fromkeys([*self.by, *self.filters])
        return [
            F.col(field.column).alias(field.alias)
            for field in fields
            if field.table == table
        ]

    def _filtered(self, rows: DataFrame, table: str) -> DataFrame:
        for field, values in self.filters.items():
            if field.table == table:
                rows = rows.filter(null_safe_isin(field.alias, values))
        return rows

    def labelled_rows(self, table: str) -> DataFrame:
        """Return a table's filtered aggregate inputs with the applicable grouping columns."""
        table_aggs = {
            agg: name for agg, name in self.totals.items() if agg.table == table
        }
        related = [
            field.table for field in [*self.filters, *self.by] if field.reaches(table)
        ]
        dimensions = {
            other: _DIMENSION_KEYS[other] for other in related if other != table
        }
        values = [
            F.expr(agg.expression).alias(name) for agg, name in table_aggs.items()
        ]
        join_keys = sorted(set(dimensions.values()))
        rows = self.tables[table].select(*join_keys, *self._labels(table), *values)
        rows = self._filtered(rows, table)

        if dimensions and table not in _DIMENSION_KEYS:
            sum_cols = [name for agg, name in table_aggs.items() if not agg.distinct]
            rows = rows.groupBy(
                *[name for name in rows.columns if name not in sum_cols]
            ).agg(
                F.count("*").alias("_rows"),
                *[F.sum(name).alias(name) for name in sum_cols],
            )
        how = "inner" if self.known_only else "left"
        # Join fan dimensions first with a plain join, so the published bucketing avoids a shuffle.
        # The pre-aggregation above has already reduced skew from very large accounts.
        for dimension, key in sorted(
            dimensions.items(), key=lambda item: item[1] != "fan_id"
        ):
            dimension_df = self.tables[dimension].select(key, *self._labels(dimension))
            if key == "fan_id":
                rows = rows.join(dimension_df, key, how)
            else:
                rows = lookup(rows, dimension_df, [key], how)
            rows = self._filtered(rows, dimension)
        return rows.select(
            *[field.alias for field in self.reach(table)], *table_aggs.values()
        )

    def aggregate(self, grain: FieldPath, sources: Sequence[str]) -> DataFrame:
        """Aggregate tables that share a grain, using a union to avoid join fan-out."""
        rows = union_by_name(self.labelled_rows(table) for table in sources)
        agg_exprs = [F.count("*").alias("_rows")] + [
            (
                F.nullifzero(F.count_distinct(name)) if agg.distinct else F.sum(name)
            ).alias(name)
            for agg, name in self.totals.items()
            if agg.table in sources
        ]
        keys = [field.alias for field in grain]
        rollup_mask = F.lit(self.unreached(grain))
        grouped = rows.groupBy(*keys)
        if self.groupings and grain:
            sets = {
                tuple(f.alias for f in grain if f in grouping)
                for grouping in self.groupings
            }
            rollup_mask += sum(
                F.grouping(field.alias) * self.weight(field) for field in grain
            )
            grouped = rows.groupingSets(sorted(sets), *keys)
        return grouped.agg(rollup_mask.alias(ROLLED_UP), *agg_exprs).drop("_rows")

    def unreached(self, grain: FieldPath) -> int:
        """Return the ``rolled_up`` bitmask for the grouping columns outside ``grain``."""
        return sum(self.weight(field) for field in self.by if field not in grain)

    def _group_key(self, grain: FieldPath) -> Column:
        """Build the join key that identifies a row's group at ``grain``."""
        level = F.col(ROLLED_UP).bitwiseOR(self.unreached(grain)).alias("level")
        return F.struct(level, *[field.alias for field in grain]).alias("_group")

    def finest_groups(
        self, grain: FieldPath, totals: Mapping[FieldPath, DataFrame]
    ) -> DataFrame:
        """Return the groups at ``grain`` that have no matching group at a finer grain."""
        groups = totals[grain].select(ROLLED_UP, *[field.alias for field in grain])
        key = self._group_key(grain)
        if finer := [
            df.select(key) for other, df in totals.items() if set(other) > set(grain)
        ]:
            covered = union_by_name(finer).distinct()
            return lookup(
                groups.select("*", key), covered, ["_group"], "left_anti"
            ).drop("_group")
        return groups

    def attach(
        self, result: DataFrame, grain: FieldPath, totals: DataFrame
    ) -> DataFrame:
        """Join the aggregates at ``grain`` onto ``result``, repeating them across finer groups."""
        key = self._group_key(grain)
        values = totals.select(
            key, *[col for col in totals.columns if col in self.totals.values()]
        )
        return lookup(result.select("*", key), values, ["_group"]).drop("_group")

    @cached_property
    def sources(self) -> dict[FieldPath, list[str]]:
        """The source table names, grouped by grain."""
        tables = [agg.table for agg in self.totals]
        if self.keep_blank:
            tables += [
                field.table for field in self.by if self.reach(field.table) == self.by
            ][:1]
        tables_by_grain: dict[FieldPath, list[str]] = {}
        for table in dict.fromkeys(tables):
            tables_by_grain.setdefault(self.reach(table), []).append(table)
        return tables_by_grain

    def evaluate(self) -> DataFrame:
        """Compute every aggregate for every group."""
        result, *others = (
            self.aggregate(grain, tables) for grain, tables in self.sources.items()
        )
        if others:
            staged = map_concurrently(
                result.sparkSession, scratch.stage, [result, *others]
            )
            totals = dict(zip(self.sources, staged, strict=True))
            result = union_by_name(
                self.finest_groups(grain, totals) for grain in totals
            ).distinct()
            for grain, rows in totals.items():
                result = self.attach(result, grain, rows)
        for field in self.by:
            if field.alias not in result.columns:
                data_type = self.tables[field.table].schema[field.column].dataType
                result = result.withColumn(field.alias, F.lit(None).cast(data_type))
        return result

    def group_columns(self, taken: Iterable[str]) -> list[Column]:
        """Return the output grouping columns, table-qualified only where names collide."""
        name_counts = Counter([*taken, *(field.column for field in self.by)])
        columns = [
            F.col(field.alias).alias(
                field.column if name_counts[field.column] == 1 else field.alias
            )
            for field in self.by
        ]
        has_rollup = (self.groupings and self.by) or any(
            map(self.unreached, self.sources)
        )
        return [F.col(ROLLED_UP), *columns] if has_rollup else columns


def _fields(names: Iterable[str]) -> tuple[Field, ...]:
    return tuple(Field.named(name) for name in names)


def _resolve_measures(
    measures: Sequence[str] | Mapping[str, Measure],
) -> Mapping[str, Measure]:
    if isinstance(measures, Mapping):
        return measures
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"Unknown measures: {', '.join(unknown)}")
    return {name: MEASURES[name] for name in measures}


def evaluate_measures(
    tables: Tables,
    measures: Sequence[str] | Mapping[str, Measure],
    group_by: Sequence[str] = (),
    filters: Filters | None = None,
    *,
    groupings: Sequence[Sequence[str]] = (),
    known_only: bool = False,
    keep_blank: bool = False,
) -> DataFrame:
    """Evaluate measures for each group, or as a single row if ``group_by`` is empty.

    With ``groupings``, or if a grouping column does not apply to every measure, the first output
    column is ``rolled_up``: a bitmask of the columns aggregated away in that row, with the last
    grouping column as the least significant bit.

    Args:
        tables: Published tables by name; only those the query uses are required.
        measures: Catalogue measure names, or a mapping of output names to custom measures.
        group_by: The columns to group by.
        filters: Allowed values for each column. ``None`` instead of a list allows all values.
        groupings: Grouping sets, each a subset of ``group_by``; see :func:`cube_grouping_sets`.
        known_only: Drop fact rows whose foreign key is null or missing from a joined dimension.
            Otherwise they are aggregated under null dimension values.
        keep_blank: Keep groups in which every measure is null, including groups that appear only
            in the grouping columns' own table.
    """
    definitions = _resolve_measures(measures)
    aggregates = dict.fromkeys(
        agg for measure in definitions.values() for agg in measure.totals()
    )
    query = _MeasureQuery(
        tables=tables,
        by=_fields(group_by),
        filters={
            Field.named(name): values
            for name, values in (filters or {}).items()
            if values is not None
        },
        groupings=[set(_fields(grouping)) for grouping in groupings],
        known_only=known_only,
        keep_blank=keep_blank,
        totals={agg: f"total_{index}" for index, agg in enumerate(aggregates)},
    )
    result = query.evaluate().select(
        *query.group_columns(taken=definitions),
        *[
            measure.evaluate(query.totals).alias(name)
            for name, measure in definitions.items()
        ],
    )
    return (
        result
        if keep_blank or not group_by
        else result.dropna("all", subset=list(definitions))
    )


def _get_pivot_values(tables: Tables, field: Field) -> dict[str, Any]:
    """Map headings to pivot values in display order, enforcing ``spark.sql.pivotMaxValues``."""
    if field.column == "day_type":
        return {day_type: day_type for day_type in (labels.WEEKDAY, labels.WEEKEND)}
    rows = tables[field.table]
    max_values = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    sort_key = F.col("month_sort" if field.column == "month_label" else field.column)
    if field.column in ("weekday", "day_name"):
        sort_key = F.nullifzero(
            F.array_position(F.lit(list(labels.WEEKDAYS)), sort_key)
        )
    values = rows.groupBy(field.column).agg(F.min(sort_key).alias("_order"))
    sorted_values = values.orderBy(F.asc_nulls_last("_order"), field.column).take(
        max_values + 1
    )
    if len(sorted_values) > max_values:
        raise ValueError(
            f"{field.column} has too many values to be spread over columns"
        )
    return {
        "(blank)" if value is None else str(value): value for value, _ in sorted_values
    }


def pivot_measure(
    tables: Tables,
    measure: str,
    row_fields: Sequence[str],
    pivot_col: str,
    filters: Filters | None = None,
    *,
    headings: Mapping[str, Any] | None = None,
    total: str = "total",
    known_only: bool = False,
    keep_blank: bool = False,
) -> DataFrame:
    """Pivot a measure on ``pivot_col``, with the row total as the last column.

    ``headings`` maps output column names to pivot values and defaults to all values. The total is
    computed separately because ratios and distinct counts are non-additive. If ``pivot_col`` does
    not apply to the measure, every cell repeats the total. Unless all ``row_fields`` apply to all
    of its source tables, the first column is ``rolled_up``, as in :func:`evaluate_measures`.
    """
    group_by = [*row_fields, pivot_col]
    cells = evaluate_measures(
        tables,
        [measure],
        group_by,
        filters,
        groupings=[group_by, row_fields],
        known_only=known_only,
        keep_blank=keep_blank,
    )
    _, *row_labels, column_label, _ = cells.columns
    sources = [agg.table for agg in MEASURES[measure].totals()]
    if not all(
        field.reaches(table) for field in _fields(row_fields) for table in sources
    ):
        row_labels.insert(0, F.shiftright(ROLLED_UP, 1).alias(ROLLED_UP))
    pivot_field = Field.named(pivot_col)
    is_total = F.col(ROLLED_UP) % 2 == 1
    pivot_applies = any(map(pivot_field.reaches, sources))
    conditions = {
        name: (
            ~is_total & F.col(column_label).eqNullSafe(value)
            if pivot_applies
            else is_total
        )
        for name, value in (headings or _get_pivot_values(tables, pivot_field)).items()
    }
    return cells.groupBy(*row_labels).agg(
        *[
            F.max(F.when(condition, F.col(measure))).alias(name)
            for name, condition in {**conditions, total: is_total}.items()
        ]
    )
