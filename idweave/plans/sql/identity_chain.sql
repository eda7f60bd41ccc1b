SELECT old_user_id, new_user_id, effective_from, hops FROM identity_chain
