"""Query plans over the feed: current state, star schema, views, reports, checks and loads."""
