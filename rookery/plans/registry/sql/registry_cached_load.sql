SELECT *, true AS from_cache FROM player_registry
