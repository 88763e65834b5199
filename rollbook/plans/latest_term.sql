-- The term that starts last; the greater id settles a tie.
SELECT * FROM terms
QUALIFY row_number() OVER (ORDER BY start_date DESC, term_id DESC) = 1
