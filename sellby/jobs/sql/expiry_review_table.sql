-- uses: previous_run_expiry_review_rows expiry_review_rows
SELECT * FROM previous_run_expiry_review_rows
UNION ALL
SELECT * FROM expiry_review_rows
