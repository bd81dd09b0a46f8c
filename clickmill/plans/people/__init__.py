"""Extract names and ages from person records in JSON Lines format and infer their schema."""
