SELECT * FROM terminal_identities
