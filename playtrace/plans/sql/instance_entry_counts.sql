SELECT instance_id, entries, actors, is_team FROM instance_counts
