"""Warehouse table definitions and checks for their constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    format_string,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from filmstrata.functions.lists import format_key
from filmstrata.operators.frames import union_by_name
from filmstrata.operators.joins import flag_orphans, lookup_join, find_missing_keys
from filmstrata.session import materialize


@dataclass(frozen=True)
class Attribute:
    """A table column and its constraints. Setting ``parent`` makes it a foreign key with cascading deletes."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    between: tuple[int, int] | None = None
    parent: Table | None = None


class RowRule(NamedTuple):
    """A row-level constraint. ``broken`` is true for rows that violate it and is never null."""

    column: str
    name: str
    broken: Column

    @property
    def label(self) -> str:
        return rule_label(self.name, [self.column])


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    If ``checked_whole`` is set, loads validate both existing and incoming rows against the row-level rules.
    """

    name: str
    attributes: tuple[Attribute, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    checked_whole: bool = False

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{attribute.name} {attribute.type}" for attribute in self.attributes
        )

    @property
    def foreign_keys(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.parent]

    def row_rules(self) -> list[RowRule]:
        """Return the not-null, length and range rules. Null values violate only not-null rules."""
        rules = []
        for attribute in self.attributes:
            name = attribute.name
            value = col(attribute.name)
            if attribute.required:
                rules.append(RowRule(name, "not_null", value.isNull()))
            if attribute.max_length is not None:
                rules.append(
                    RowRule(
                        name,
                        "max_length",
                        value.isNotNull() & (length(value) > attribute.max_length),
                    )
                )
            if attribute.between is not None:
                rules.append(
                    RowRule(
                        name,
                        "range",
                        value.isNotNull() & ~value.between(*attribute.between),
                    )
                )
        return rules


def rule_label(rule_type: str, columns: Sequence[str]) -> str:
    """How reports name a rule, for example "unique(title release_date)"."""
    return f"{rule_type}({' '.join(columns)})"


def parent_keys(attribute: Attribute, parent_df: DataFrame) -> DataFrame:
    """Select the parent table's primary key, aliased to the name of the foreign key column."""
    (key,) = attribute.parent.key
    return parent_df.select(col(key).alias(attribute.name))


def dependency_levels(tables: Iterable[Table]) -> Iterator[list[Table]]:
    """Yield the tables grouped by dependency level, so that each level references only earlier ones."""
    graph = {
        table: [attribute.parent for attribute in table.foreign_keys]
        for table in tables
    }
    sorter = TopologicalSorter(graph)
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [table for table in graph if table in ready]
        sorter.done(*ready)


def sort_topologically(tables: Iterable[Table]) -> list[Table]:
    """Sort the tables so that each comes after the tables it references."""
    return [table for level in dependency_levels(tables) for table in level]


def count_rule_violations(
    df: DataFrame, table: Table, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows checked and the violations per group and row-level rule, in a single pass."""
    rule_metrics = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            count_if(rule.broken).alias("violations"),
        )
        for rule in table.row_rules()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*rule_metrics).alias("findings"))
        .select(*by, inline("findings"))
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated values of ``columns`` with their ``group_size``. Nulls never count as duplicates."""
    groups = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("group_size"))
    )
    return groups.filter("group_size > 1")


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the duplicated non-null keys with their ``row_count`` and distinct ``version_count``.

    Duplicates are detected from the key columns alone, so values are compared only for the few matching rows.
    """
    duplicate_keys = materialize(
        find_duplicate_values(df, key_columns), "repeated-keys"
    )
    versions = (
        lookup_join(df, duplicate_keys, key_columns, "left_semi")
        .groupBy(*key_columns, *value_columns)
        .count()
    )
    return versions.groupBy(*key_columns).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )


def find_violating_keys(
    table: Table, df: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the ``row_count`` of violating rows in ``df`` for each ``row_key`` and violated rule type.

    Foreign keys are checked only against the tables provided in ``parents``.
    """
    key = struct(*table.key)
    conditions_by_rule = defaultdict(list)
    for rule in table.row_rules():
        conditions_by_rule[rule.name].append(rule.broken)
    flagged = df
    for index, columns in enumerate(table.unique):
        value_groups = (
            df.dropna(subset=list(columns))
            .groupBy(*columns)
            .agg((F.min(key) != F.max(key)).alias("clash"))
        )
        flagged = lookup_join(
            flagged,
            value_groups.filter("clash").toDF(*columns, f"_clash_{index}"),
            columns,
            "left",
        )
        conditions_by_rule["unique"].append(col(f"_clash_{index}"))
    for attribute in table.foreign_keys:
        if attribute.parent in parents:
            flagged = flag_orphans(
                flagged,
                parent_keys(attribute, parents[attribute.parent]),
                [attribute.name],
            )
            flagged = flagged.withColumnRenamed(
                "is_orphan", f"_orphan_{attribute.name}"
            )
            conditions_by_rule["foreign_key"].append(col(f"_orphan_{attribute.name}"))

    is_invalid_key = reduce(
        or_, map(isnull, table.key), (F.count("*") > 1) & lit(bool(table.value_columns))
    )
    counts = {
        name: count_if(reduce(or_, conditions))
        for name, conditions in conditions_by_rule.items()
    }
    counts["primary_key"] = when(is_invalid_key, F.count("*"))
    counts_by_key = flagged.groupBy(*table.key).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    violating_keys = counts_by_key.filter(
        reduce(or_, (col(name) > 0 for name in counts))
    )
    violations = violating_keys.unpivot(
        list(table.key), list(counts), "rule_name", "row_count"
    ).filter("row_count > 0")
    return violations.select(
        "rule_name", format_key(table.key).alias("row_key"), "row_count"
    )


def audit_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the stored rows that violate each declared constraint of the given tables."""
    return union_by_name(
        result.select(lit(table.name).alias("table_name"), "rule", "violations")
        for table in tables
        for result in _audit_table(table, tables)
    )


def _audit_table(
    table: Table, tables: Mapping[Table, DataFrame]
) -> Iterator[DataFrame]:
    def sum_violations(
        rule_type: str, columns: Sequence[str], groups: DataFrame, count_column: str
    ) -> DataFrame:
        violations = coalesce(F.sum(count_column), lit(0)).alias("violations")
        return groups.agg(lit(rule_label(rule_type, columns)).alias("rule"), violations)

    df = tables[table]
    yield count_rule_violations(df, table).withColumn(
        "rule", format_string("%s(%s)", "rule_name", "column_name")
    )
    is_invalid_key = reduce(or_, map(isnull, table.key), col("count") > 1)
    yield sum_violations(
        "primary_key",
        table.key,
        df.groupBy(*table.key).count().filter(is_invalid_key),
        "count",
    )
    for columns in table.unique:
        yield sum_violations(
            "unique", columns, find_duplicate_values(df, columns), "group_size"
        )
    for foreign_key in table.foreign_keys:
        orphans = find_missing_keys(
            df, parent_keys(foreign_key, tables[foreign_key.parent]), [foreign_key.name]
        )
        yield sum_violations("foreign_key", [foreign_key.name], orphans, "child_rows")
