"""Generic DataFrame operators that take column names, so they work on any
table: schema conforming, top value per group, top-k with ties, grid
completion and exact quantiles."""

from civicflow.operators.conform import conform_schema, union_pages
from civicflow.operators.ranking import top_value_per_group, top_k_with_ties
from civicflow.operators.grid import complete_grid
from civicflow.operators.quantiles import exact_median

__all__ = ["conform_schema", "union_pages", "top_value_per_group", "top_k_with_ties",
           "complete_grid", "exact_median"]
