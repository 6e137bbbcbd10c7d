"""Jobs that change the layers: incremental runs, backfills, rebuilds and replays."""
