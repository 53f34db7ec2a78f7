"""Loading, querying and incrementally updating the games star schema."""
