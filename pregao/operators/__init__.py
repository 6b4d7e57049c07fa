"""Generic operators: first-row picks, distributed ranks, exact quantiles,
box statistics, upserts, top-k and rule evaluation."""
