SELECT * FROM stage_created
