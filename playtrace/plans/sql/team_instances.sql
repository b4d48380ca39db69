SELECT instance_id, entries FROM team_inst
