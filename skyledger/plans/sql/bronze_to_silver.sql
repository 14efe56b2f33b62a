WITH candidates AS (${valid_bronze}) FROM (${merged_silver})
