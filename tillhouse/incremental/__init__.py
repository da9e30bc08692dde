"""Update stored tables incrementally as new sales batches arrive, without a full refresh."""
