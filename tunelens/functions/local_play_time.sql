(timezone('UTC', played_at) + INTERVAL 330 MINUTES)
