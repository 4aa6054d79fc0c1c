SELECT skill_id, skills AS skill_name, type AS skill_type FROM skills_dim
