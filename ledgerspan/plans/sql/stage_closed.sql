SELECT * FROM stage_closed
