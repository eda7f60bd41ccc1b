SELECT * FROM identity_history_by_value
