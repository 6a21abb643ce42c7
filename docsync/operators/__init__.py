"""DataFrame operators of the order job: validation, upsert, sequencing, index actions."""
