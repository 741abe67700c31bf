SELECT * FROM stage_sessions
