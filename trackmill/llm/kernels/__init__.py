"""Array algorithms that the operators run on one bounded batch, shard or histogram at a time."""
