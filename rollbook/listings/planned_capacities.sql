SELECT DISTINCT plan_id, term_name, course_code, coalesce(capacity, 25) AS capacity FROM term_plans
