-- The stream ends with the rows of the batch job.
SELECT * FROM activity_counters
