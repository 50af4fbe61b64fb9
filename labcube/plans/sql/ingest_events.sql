-- Every raw event row with its issue: missing date, date after entry, or none.
SELECT *, CASE WHEN executiondate IS NULL THEN 'missing_date'
               WHEN executiondate > created THEN 'date_after_entry' END AS issue
FROM programstageinstance
