SELECT * FROM daily_silver
