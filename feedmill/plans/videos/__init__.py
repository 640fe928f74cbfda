"""Jobs that process the daily trending videos chart and its JSON feed."""
