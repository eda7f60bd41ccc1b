SELECT user_id FROM user_universe
