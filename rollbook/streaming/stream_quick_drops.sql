SELECT DISTINCT taken.change_id AS enroll_change_id, freed.change_id AS drop_change_id,
       offering_id, student_id, taken.changed_at AS enrolled_at, freed.changed_at AS dropped_at
FROM enrollment_changes taken JOIN enrollment_changes freed USING (offering_id, student_id)
WHERE taken.status = 'enrolled' AND freed.status = 'dropped'
  AND freed.changed_at BETWEEN taken.changed_at AND taken.changed_at + INTERVAL 24 HOURS
