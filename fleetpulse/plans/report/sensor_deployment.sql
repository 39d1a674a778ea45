SELECT position_id, activated_by, user_profile, user_representative, deployed_by FROM described
