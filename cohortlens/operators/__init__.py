"""Reusable DataFrame operators: fills, ties, densification, summaries and grids."""

from cohortlens.operators.best_rows import keep_group_max
from cohortlens.operators.fill import fill_within
from cohortlens.operators.gap_fill import densify_days
from cohortlens.operators.grid import complete_grid
from cohortlens.operators.stats import summary_stats

__all__ = ["keep_group_max", "fill_within", "densify_days", "complete_grid", "summary_stats"]
