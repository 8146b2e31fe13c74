SELECT * FROM stage_reopened
