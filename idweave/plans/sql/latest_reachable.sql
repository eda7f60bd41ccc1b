SELECT * FROM latest_reachable
