"""Null imputation using the group mean, the group mode or a constant label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from rentlens.operators.columns import array_of
from rentlens.operators.joins import lookup_join
from rentlens.operators.ranking import value_counts
from rentlens.scratch import materialize


@dataclass(frozen=True)
class FillRules:
    """Imputation strategy for each column: group mean, group mode or constant label."""

    means: Sequence[str] = ()
    modes: Sequence[str] = ()
    labels: Mapping[str, str] = field(default_factory=dict)

    def limited_to(self, columns: Sequence[str]) -> "FillRules":
        return FillRules(
            [name for name in self.means if name in columns],
            [name for name in self.modes if name in columns],
            {name: label for name, label in self.labels.items() if name in columns},
        )


def impute_nulls(
    df: DataFrame, group_cols: Sequence[str], rules: FillRules, spread_by: Sequence[str]
) -> DataFrame:
    """Impute nulls according to ``rules``. An all-null group has no mean or mode and stays null.

    Fill statistics are materialized so their actual size determines whether they are broadcast.
    """
    joined_df = df
    fill_cols = _fill_statistic_columns(rules)
    if fill_cols:
        joined_df = lookup_join(
            df,
            materialize(_compute_fill_statistics(df, group_cols, rules), "fills"),
            group_cols,
            spread_by,
            "left",
        )
    imputed_df = joined_df.selectExpr(
        *[
            (
                f"coalesce(`{name}`, {fill_cols[name]}) AS `{name}`"
                if name in fill_cols
                else f"`{name}`"
            )
            for name in df.columns
        ]
    )
    return imputed_df.fillna(dict(rules.labels)) if rules.labels else imputed_df


def describe_imputation(
    df: DataFrame, group_cols: Sequence[str], rules: FillRules
) -> DataFrame:
    """Report the null count (``gaps``) and fill_number or fill_text per group and imputed column."""
    label_cols = {
        f"label_{i}": lit(label) for i, label in enumerate(rules.labels.values())
    }
    fill_cols = {
        **_fill_statistic_columns(rules),
        **dict(zip(rules.labels, label_cols)),
    }
    null_count_exprs = [
        f"count(*) - count(`{name}`) AS gaps_{i}" for i, name in enumerate(fill_cols)
    ]
    summary_structs = array_of(
        f"struct('{name}' AS column_name, gaps_{i} AS gaps,"
        f" double({fill_col if name in rules.means else 'NULL'}) AS fill_number,"
        f" string({'NULL' if name in rules.means else fill_col}) AS fill_text)"
        for i, (name, fill_col) in enumerate(fill_cols.items())
    )
    return (
        _compute_fill_statistics(df, group_cols, rules, null_count_exprs)
        .withColumns(label_cols)
        .select(*group_cols, inline(summary_structs))
    )


def _fill_statistic_columns(rules: FillRules) -> dict[str, str]:
    """Map each mean- or mode-imputed column to its ``_compute_fill_statistics`` output column."""
    return {name: f"fill_{i}" for i, name in enumerate([*rules.means, *rules.modes])}


def _compute_fill_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    rules: FillRules,
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    fill_cols = _fill_statistic_columns(rules)
    agg_exprs = [
        *extra_exprs,
        *[f"avg(`{name}`) AS {fill_cols[name]}" for name in rules.means],
    ]
    stats_dfs = (
        [df.groupBy(*group_cols).agg(*map(expr, agg_exprs))] if agg_exprs else []
    )
    if rules.modes:
        counts_df = value_counts(df, group_cols, rules.modes).filter(
            "value IS NOT NULL"
        )
        mode_exprs = [
            f"min(if(column_name = '{name}', struct(-n, value), NULL)).value AS {fill_cols[name]}"
            for name in rules.modes
        ]
        stats_dfs.append(counts_df.groupBy(*group_cols).agg(*map(expr, mode_exprs)))
    return reduce(
        lambda means_df, modes_df: means_df.join(modes_df, list(group_cols), "left"),
        stats_dfs,
    )
