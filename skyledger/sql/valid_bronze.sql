-- The flat bronze rows that break no rule.
SELECT * EXCLUDE (broken) FROM (${checked_bronze}) WHERE len(broken) = 0
