SELECT * EXCLUDE (broken), array_to_string(broken, ',') AS failed_rules FROM (${checked_bronze}) WHERE len(broken) > 0
