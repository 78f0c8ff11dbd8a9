"""Reusable DataFrame operators: columns, cleaning, sampling, profiling,
aggregates, ranking, joins and star schemas."""

from cleanlens.operators.columns import (
    project,
    snake_name,
    standardise_columns,
    drop_columns,
    merge_case_variants,
    cast_columns,
    filter_rows,
    filter_in,
    filter_missing,
    hour_in_range,
    filter_hours,
    any_rule,
    drop_outliers,
)
from cleanlens.operators.cleaning import (
    drop_duplicates,
    normalise_yes_no,
    fix_negatives,
    fill_constants,
    numeric_columns,
    mode_expr,
    scalars,
    impute_median,
    fill_with,
    impute_positive_median,
    impute_mode,
    impute_group_median,
    replace_invalid_code,
    coerce_int_codes,
)
from cleanlens.operators.sampling import (
    stratified_sample,
    sample_rows,
)
from cleanlens.operators.profiling import (
    rank_by,
    table_overview,
    null_profile,
    numeric_fields,
    negative_counts,
    describe_columns,
    range_profile,
    value_counts,
    box_stats,
)
from cleanlens.operators.aggregates import (
    aggregate,
    group_aggregate,
    distinct_values,
    count_distinct,
    conditional_rate,
    mean_of_totals,
    mode_value,
    exact_quantiles,
    approx_median,
    pearson,
    correlation,
    pivot_table,
    compare_cohorts,
)
from cleanlens.operators.ranking import (
    top_per_group,
    share_of_total,
    sort_rows,
    top_k,
    arg_max,
    domain_position,
    sort_by_domain,
    preview,
)
from cleanlens.operators.joins import (
    lookup_join,
    attach_metrics,
    outer_join_counts,
    keep_top_keys,
    domain_frame,
    densify,
)
from cleanlens.operators.star import (
    natural_key_id,
    build_dimension,
    duplicate_ids,
    assert_unique_ids,
    build_star,
)

__all__ = [
    "aggregate",
    "any_rule",
    "approx_median",
    "arg_max",
    "assert_unique_ids",
    "attach_metrics",
    "box_stats",
    "build_dimension",
    "build_star",
    "cast_columns",
    "coerce_int_codes",
    "compare_cohorts",
    "conditional_rate",
    "correlation",
    "count_distinct",
    "densify",
    "describe_columns",
    "distinct_values",
    "domain_frame",
    "domain_position",
    "drop_columns",
    "drop_duplicates",
    "drop_outliers",
    "duplicate_ids",
    "exact_quantiles",
    "fill_constants",
    "fill_with",
    "filter_hours",
    "filter_in",
    "filter_missing",
    "filter_rows",
    "fix_negatives",
    "group_aggregate",
    "hour_in_range",
    "impute_group_median",
    "impute_median",
    "impute_mode",
    "impute_positive_median",
    "keep_top_keys",
    "lookup_join",
    "mean_of_totals",
    "merge_case_variants",
    "mode_expr",
    "mode_value",
    "natural_key_id",
    "negative_counts",
    "normalise_yes_no",
    "null_profile",
    "numeric_columns",
    "numeric_fields",
    "outer_join_counts",
    "pearson",
    "pivot_table",
    "preview",
    "project",
    "range_profile",
    "rank_by",
    "replace_invalid_code",
    "sample_rows",
    "scalars",
    "share_of_total",
    "snake_name",
    "sort_by_domain",
    "sort_rows",
    "standardise_columns",
    "stratified_sample",
    "table_overview",
    "top_k",
    "top_per_group",
    "value_counts",
]
