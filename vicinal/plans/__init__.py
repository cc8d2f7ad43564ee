"""Query plan building blocks shared by operators: global ordering, skew-safe joins and tiling."""
