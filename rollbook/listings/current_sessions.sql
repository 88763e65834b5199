SELECT * FROM schedule_sessions SEMI JOIN ${latest_offerings} USING (offering_id)
