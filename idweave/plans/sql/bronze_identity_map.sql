SELECT * FROM bronze_identity_map
